"""Plan properties: no Python in the data path, pruned scans, SQL over stored tables."""

import pytest

from fieldforce import jobs
from fieldforce.plans import cleaning, refresh
from fieldforce.sources.exports import read_exports
from fieldforce.sources.tables import load_tables, register_views

from tests.oracle import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

ANALYSES = [
    "hcp_segmentation", "call_plan_gap", "incentive_payout", "channel_lift", "rep_scorecard",
    "export_missing_profile", "key_integrity_report", "assign_territories", "shuffle_rows", "hcp_product_month_grid",
]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_plan(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark):
    df = jobs.channel_lift(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    call_scan = [s for s in schemas if "call_export" in s][0]
    assert "rep_id" not in call_scan.split("ReadSchema")[1]
    rx_scan = [s for s in schemas if "rx_export" in s][0]
    assert "nrx" not in rx_scan.split("ReadSchema")[1] and "product" not in rx_scan.split("ReadSchema")[1]


def test_sql_over_stored_tables(spark, scratch_dir):
    src = data_dir("sf0.001")
    root = f"{scratch_dir}/tables"
    refresh.etl_full_refresh(spark, src, root).collect()
    register_views(load_tables(spark, root))
    n = spark.sql("SELECT COUNT(*) AS n FROM calls c JOIN hcps h ON h.hcp_id = c.hcp_id").collect()[0].n
    clean = cleaning.clean_all(read_exports(spark, src))
    assert n == clean["calls"].join(clean["hcps"], "hcp_id").count()
