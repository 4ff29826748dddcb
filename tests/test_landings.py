"""Exports as they really land: quoted CSV, URIs, folders of part files, batches without usable rows."""

import datetime as dt

from fieldforce import jobs
from fieldforce.plans import cleaning, refresh
from fieldforce.sources.csvfiles import write_csv
from fieldforce.sources.exports import read_export
from fieldforce.sources.tables import save_table
from fieldforce.streaming import ingest

from tests.helpers import export_frame, table

HEADER = "rep_id,rep_name,region,quarterly_quota\n"


def test_csv_quotes_and_line_order_by_file(spark, tmp_path):
    folder = tmp_path / "with space"
    (folder / "rep_export.csv").mkdir(parents=True)
    # Invented names, one with quotes and a comma, one with a line break.
    (folder / "rep_export.csv" / "b.csv").write_text(HEADER + '2,"Cleo\nRay",East,NA\n')
    (folder / "rep_export.csv" / "a.csv").write_text(HEADER + '1,"Ann ""AJ"" Lee, Jr",North,41.0\n1,Ann,North,50.0\n')
    for path in (str(folder), f"file:{folder}"):
        rows = read_export(spark, path, "rep_export").orderBy("line_no").collect()
        assert [tuple(r)[1:] for r in rows] == [("1", 'Ann "AJ" Lee, Jr', "North", "41.0"), ("1", "Ann", "North", "50.0"), ("2", "Cleo\nRay", "East", "NA")]
        assert len({r.line_no for r in rows}) == 3


def test_written_csv_reads_back_with_quotes_and_line_breaks(spark, scratch_dir):
    rows = [(1, 1, 2, dt.date(2025, 1, 1), 'a "b", c\nd'), (2, 1, 2, dt.date(2025, 1, 2), " email ")]
    assert write_csv(table(spark, "calls", rows), f"{scratch_dir}/call_export.csv") == 2
    back = cleaning.clean_calls(read_export(spark, scratch_dir, "call_export"))
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_csv_export_without_batch_times_loads_as_one_batch(spark, scratch_dir):
    write_csv(table(spark, "calls", [(1, 1, 2, dt.date(2025, 1, 1), "email")]), f"{scratch_dir}/call_export.csv")
    export = read_export(spark, scratch_dir, "call_export")
    for _ in range(2):
        assert refresh.incremental_calls_load(spark, export, f"{scratch_dir}/tables").count() == 1


def test_batches_load_in_one_pass_and_unusable_first_lines_hold_their_key(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    undated = export_frame(spark, "call_export", [("7", "1", "2", "TBD", "email")], dt.datetime(2025, 2, 3, 2))
    later = export_frame(spark, "call_export", [("7", "1", "2", "2025-01-01", "email"), ("8", "1", "2", "2025-01-02", "email")], dt.datetime(2025, 3, 3, 2))
    later = later.withColumn("line_no", later.line_no + 10)
    assert refresh.incremental_calls_load(spark, undated, root).count() == 0
    both = undated.union(later)
    assert [r.call_id for r in refresh.incremental_calls_load(spark, both, root).collect()] == [8]
    assert [r.call_id for r in refresh.incremental_calls_load(spark, both, f"{scratch_dir}/other").collect()] == [8]


def test_stream_reads_a_folder_of_part_files(spark, scratch_dir):
    lines = export_frame(spark, "call_export", [(str(i), "1", "2", "2025-01-01" if i else "TBD", "email") for i in range(9)])
    lines.repartition(3).write.parquet(f"{scratch_dir}/landing/call_export.parquet")
    stream = ingest.read_export_stream(spark, f"{scratch_dir}/landing", "call_export")
    assert ingest.ingest_calls(spark, stream, f"{scratch_dir}/tables").count() == 8


def test_a_table_name_follows_the_latest_load(spark, scratch_dir):
    for root, key in (("one", 1), ("two", 2)):
        save_table(table(spark, "reps", [(key, "Rep", "North", 1)]), f"{scratch_dir}/{root}", "reps", "landings")
        assert [r.rep_id for r in spark.sql("SELECT rep_id FROM landings.reps").collect()] == [key]


def test_numbers_end_with_their_digits(spark):
    from fieldforce.functions.values import integer_value

    rows = spark.createDataFrame([("41",), ("41\n",), ("41.5",)], "n string")
    assert [r[0] for r in rows.select(integer_value("n")).collect()] == [41, None, 41]


def test_streams_agree_with_the_batch_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert jobs.stream_channel_lift(spark, folder).collect() == jobs.channel_lift(spark, folder).collect()
