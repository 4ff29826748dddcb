"""Publishing tables as versions: all at once, and never over tables of others. All rows are made up for the tests."""

import pytest

from fieldforce.plans import refresh
from fieldforce.sources.tables import load_table, load_tables, publish_tables, save_table, versions

from tests.helpers import small_tables
from tests.oracle import data_dir


def test_a_stopped_load_leaves_the_former_tables(spark, scratch_dir):
    old, new = spark.range(3), spark.range(5)
    publish_tables(spark, scratch_dir + "/t", {"a": old, "b": old})
    broken = spark.range(9).selectExpr("assert_true(id < 4, 'stopped')", "id")
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, scratch_dir + "/t", {"a": new, "b": broken})

    def refuse(stored):
        assert stored["a"].count() == 5
        raise ValueError("incomplete")

    with pytest.raises(ValueError, match="incomplete"):
        publish_tables(spark, scratch_dir + "/t", {"a": new, "b": new}, check=refuse)
    assert [load_table(spark, scratch_dir + "/t", name).count() for name in "ab"] == [3, 3]
    reader = load_table(spark, scratch_dir + "/t", "a")
    publish_tables(spark, scratch_dir + "/t", {"a": new, "b": new})
    assert [load_table(spark, scratch_dir + "/t", name).count() for name in "ab"] == [5, 5]
    assert reader.count() == 3 and len(versions(spark, scratch_dir + "/t")) == 2


def test_one_table_may_be_published_alone(spark, scratch_dir):
    publish_tables(spark, scratch_dir + "/t", {"a": spark.range(3), "b": spark.range(3)})
    save_table(spark.range(7), scratch_dir + "/t", "a")
    assert [load_table(spark, scratch_dir + "/t", name).count() for name in "ab"] == [7, 3]
    with pytest.raises(ValueError, match="no table c"):
        load_table(spark, scratch_dir + "/t", "c")


def test_tables_of_others_keep_their_names(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS shared_names")
    spark.sql(f"CREATE TABLE shared_names.calls USING parquet LOCATION '{scratch_dir}/theirs' AS SELECT 'theirs' AS owner")
    with pytest.raises(ValueError, match="shared_names.calls"):
        refresh.etl_full_refresh(spark, data_dir("sf0.001"), scratch_dir + "/ours", database="shared_names")
    assert [r.owner for r in spark.table("shared_names.calls").collect()] == ["theirs"]
    assert not spark.catalog.tableExists("shared_names.reps") and versions(spark, scratch_dir + "/ours") == []


def test_analysis_report_publishes_its_results(spark, scratch_dir):
    tables = dict(zip(("reps", "hcps", "calls", "rx"), small_tables(spark)))
    publish_tables(spark, scratch_dir + "/tables", tables)
    for _ in range(2):
        counts = refresh.analysis_report(spark, scratch_dir + "/tables", scratch_dir + "/out").collect()
    assert {tuple(r) for r in counts} == {("hcp_segmentation", 5), ("call_plan_gap", 5), ("incentive_payout", 4), ("channel_lift", 3)}
    payouts = load_table(spark, scratch_dir + "/out", "incentive_payout").select("rep_id", "actual_trx", "attainment_pct").collect()
    assert {tuple(r) for r in payouts} == {(1, 122, 122.0), (2, 180, 90.0), (3, 0, 0.0), (4, 0, None)}
    top = load_table(spark, scratch_dir + "/out", "top_reps_by_attainment").collect()
    assert [(r.rank_no, r.rep_id) for r in top] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert set(load_tables(spark, scratch_dir + "/tables")) == set(tables)


def test_added_rows_join_the_published_ones(spark, scratch_dir):
    root = scratch_dir + "/t"
    publish_tables(spark, root, {"a": spark.range(3), "b": spark.range(3)})
    for end in (5, 6):
        publish_tables(spark, root, {"a": spark.range(end - 1, end), "b": spark.range(end)}, added=["a"])
    assert sorted(r.id for r in load_table(spark, root, "a").collect()) == [0, 1, 2, 4, 5] and load_table(spark, root, "b").count() == 6
    publish_tables(spark, root, {"a": spark.range(2)})
    assert load_table(spark, root, "a").count() == 2
