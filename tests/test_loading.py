import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldforce.plans import cleaning, refresh
from fieldforce.sources.csvfiles import write_csv
from fieldforce.sources.exports import read_export
from fieldforce.sources.tables import load_table
from fieldforce.streaming import ingest

from tests.oracle import data_dir


def _land_batches(src: str, name: str, dest: str, batches: int | None = None) -> list[str]:
    """Copy an export into one file per export batch, in batch order."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    stamps = sorted(set(table.column("exported_at").to_pylist()))[:batches]
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i, ts in enumerate(stamps):
        part = table.filter(pc.equal(table.column("exported_at"), ts))
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_full_refresh_replaces_tables(spark, scratch_dir):
    src = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "tables")
    first = sorted(tuple(r) for r in refresh.etl_full_refresh(spark, src, root).collect())
    second = sorted(tuple(r) for r in refresh.etl_full_refresh(spark, src, root).collect())
    assert first == second
    calls = load_table(spark, root, "calls")
    assert calls.schema.simpleString() == "struct<call_id:bigint,rep_id:bigint,hcp_id:bigint,call_date:date,channel:string>"
    expected = cleaning.clean_calls(read_export(spark, src, "call_export"))
    assert sorted(calls.collect(), key=str) == sorted(expected.collect(), key=str)


def test_incremental_load_resumes_without_loss(spark, scratch_dir):
    src = data_dir("sf0.01")
    export = read_export(spark, src, "call_export")
    root = os.path.join(scratch_dir, "incremental")
    stamps = [r[0] for r in export.select("exported_at").distinct().orderBy("exported_at").collect()]
    # a first run that stops after five batches
    partial = refresh.incremental_calls_load(spark, export.where(F.col("exported_at") <= stamps[4]), root)
    expected_partial = cleaning.clean_calls(export.where(F.col("exported_at") <= stamps[4]))
    assert sorted(partial.collect(), key=str) == sorted(expected_partial.collect(), key=str)
    full = refresh.incremental_calls_load(spark, export, root)
    assert sorted(full.collect(), key=str) == sorted(cleaning.clean_calls(export).collect(), key=str)


def test_stream_ingest_over_batches_and_restart(spark, scratch_dir):
    src = data_dir("sf0.01")
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "stream")
    _land_batches(src, "call_export", landing, batches=6)
    stream = ingest.read_export_stream(spark, landing, "call_export", files_per_trigger=2)
    ingest.ingest_calls(spark, stream, root, count_deltas=True)
    _land_batches(src, "call_export", landing)
    stream = ingest.read_export_stream(spark, landing, "call_export", files_per_trigger=3)
    got = ingest.ingest_calls(spark, stream, root, count_deltas=True)
    expected = cleaning.clean_calls(read_export(spark, src, "call_export"))
    assert got.count() == expected.count()
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)
    counts = ingest.monthly_call_counts(spark, root)
    want = expected.groupBy("hcp_id", F.trunc("call_date", "month").alias("month"), "channel").count()
    assert sorted(tuple(r) for r in counts.collect()) == sorted(tuple(r) for r in want.collect())


def test_csv_round_trip(spark, scratch_dir):
    src = data_dir("sf0.001")
    calls = cleaning.clean_calls(read_export(spark, src, "call_export"))
    folder = os.path.join(scratch_dir, "out")
    n = write_csv(calls, os.path.join(folder, "call_export.csv"))
    assert n == calls.count()
    header = open(next(p for p in (os.path.join(folder, "call_export.csv", f) for f in os.listdir(os.path.join(folder, "call_export.csv"))) if p.endswith(".csv"))).readline().strip()
    assert header == "call_id,rep_id,hcp_id,call_date,channel"
    back = cleaning.clean_calls(read_export(spark, folder, "call_export"))
    assert sorted(back.collect(), key=str) == sorted(calls.collect(), key=str)


def test_tables_are_never_written_into_a_foreign_folder(spark, scratch_dir):
    import pytest

    foreign = os.path.join(scratch_dir, "someone_elses")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as fh:
        fh.write("keep me")
    with pytest.raises(ValueError):
        refresh.etl_full_refresh(spark, data_dir("sf0.001"), foreign)
    assert os.listdir(foreign) == ["notes.txt"]


def test_define_tables_creates_empty_typed_tables(spark, scratch_dir):
    from fieldforce.model import SCHEMAS
    from fieldforce.sources.tables import define_tables, load_tables

    root = os.path.join(scratch_dir, "defined")
    define_tables(spark, root)
    for name, df in load_tables(spark, root).items():
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in SCHEMAS[name]]


def test_rerunning_a_batch_replaces_it(spark, scratch_dir):
    src = data_dir("sf0.001")
    export = read_export(spark, src, "call_export")
    root = os.path.join(scratch_dir, "rerun")
    first_batch = export.select("exported_at").distinct().orderBy("exported_at").first()[0]
    lines = export.where(F.col("exported_at") == first_batch)
    once = refresh.load_batch(lines, 0, root, "calls").collect()
    again = refresh.load_batch(lines, 0, root, "calls").collect()
    stored = refresh.stored_rows(spark, root, "calls").collect()
    assert sorted(once, key=str) == sorted(again, key=str) == sorted(stored, key=str)
    assert len(stored) == cleaning.clean_calls(lines).count()


def test_running_ingest_service_picks_up_new_files(spark, scratch_dir):
    src = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "service")
    _land_batches(src, "call_export", landing, batches=3)
    stream = ingest.read_export_stream(spark, landing, "call_export")
    query = ingest.start_calls_ingest(spark, stream, root, every="1 second")
    try:
        query.processAllAvailable()
        _land_batches(src, "call_export", landing)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = cleaning.clean_calls(read_export(spark, src, "call_export"))
    assert sorted(refresh.stored_rows(spark, root, "calls").collect(), key=str) == sorted(expected.collect(), key=str)


def test_reading_a_landing_moves_no_rows(spark):
    for name in ("rx_export", "call_export"):
        plan = read_export(spark, data_dir("sf0.001"), name)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
