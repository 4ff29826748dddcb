"""The approximate jobs against exact computations on the sf0.01 exports."""

from pyspark.sql import functions as F

from fieldforce import jobs
from fieldforce.functions.values import number_value
from fieldforce.operators.dedup import first_per_key
from fieldforce.functions.values import integer_value
from fieldforce.sources.exports import read_export

from tests.oracle import data_dir


def test_distinct_hcps_per_rep_within_tolerance(spark):
    folder = data_dir("sf0.01")
    approx = {r.rep_id: r.hcps_called for r in jobs.approx_distinct_hcps_per_rep(spark, folder).collect()}
    calls = jobs.clean_calls(spark, folder)
    exact = {r.rep_id: r.n for r in calls.groupBy("rep_id").agg(F.countDistinct("hcp_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for rep, n in exact.items():
        if n <= 100:
            assert approx[rep] == n
        else:
            assert abs(approx[rep] - n) <= 0.05 * n


def test_approximate_median_fill(spark):
    folder = data_dir("sf0.01")
    approx = {r.hcp_id: tuple(r) for r in jobs.approx_median_fill(spark, folder).collect()}
    exact = {r.hcp_id: tuple(r) for r in jobs.clean_hcps(spark, folder).collect()}
    assert set(approx) == set(exact)
    raw = read_export(spark, folder, "hcp_export")
    first = first_per_key(
        raw.select("line_no", integer_value("hcp_id").alias("__key"), number_value("potential_score").alias("v")),
        ["__key"],
        ["line_no"],
    )
    known = {r["__key"]: r["v"] for r in first.collect()}
    values = [v for v in known.values() if v is not None]
    filled = {approx[k][3] for k, v in known.items() if v is None}
    assert len(filled) == 1
    m = filled.pop()
    assert sum(v < m for v in values) / len(values) <= 0.51
    assert sum(v > m + 1 for v in values) / len(values) <= 0.51
    for k, v in known.items():
        if v is not None:
            assert approx[k] == exact[k]
