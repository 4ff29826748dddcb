import datetime as dt

from fieldforce.plans.planning import assign_territories, set_quotas

from tests.helpers import table


def test_territories_stay_in_region_or_fall_back(spark):
    reps = table(spark, "reps", [(1, "a", "North", 1), (2, "b", "North", 1), (3, "c", "South", 1), (4, "d", " South", 1)])
    hcps = table(
        spark,
        "hcps",
        [(10, "x", "North", 5, None), (11, "x", "South", 5, 9), (12, "x", "West", 5, None), (13, "x", None, 5, None), (14, "x", " South", 5, None)],
    )
    got = {r.hcp_id: r.assigned_rep_id for r in assign_territories(hcps, reps, 3).collect()}
    assert got[10] in (1, 2) and got[11] == 3 and got[14] == 4
    assert got[12] in (1, 2, 3, 4) and got[13] in (1, 2, 3, 4)
    assert got == {r.hcp_id: r.assigned_rep_id for r in assign_territories(hcps.repartition(3), reps, 3).collect()}
    none = assign_territories(hcps, reps.limit(0), 3).collect()
    assert len(none) == 5 and all(r.assigned_rep_id is None for r in none)


def test_quotas_with_a_fixed_factor(spark):
    reps = table(spark, "reps", [(1, "a", "N", None), (2, "b", "N", None), (3, "c", "N", None)])
    hcps = table(spark, "hcps", [(10, "x", "N", 5, 1), (11, "x", "N", 5, 2)])
    rx = table(spark, "rx", [(1, 10, "ProductA", dt.date(2025, 1, 1), 1000, 0), (2, 10, "ProductB", dt.date(2025, 2, 1), 299, 0)])
    got = {r.rep_id: (r.panel_trx, r.quarterly_quota) for r in set_quotas(reps, hcps, rx, factor_range=(1.0, 1.0)).collect()}
    assert got == {1: (1299, 1200), 2: (0, 0), 3: (4000, 4000)}


def test_quotas_within_factor_bounds(spark):
    reps = spark.range(300).selectExpr("id as rep_id", "'r' as rep_name", "'N' as region", "cast(null as bigint) as quarterly_quota")
    hcps = spark.range(300).selectExpr("id + 1000 as hcp_id", "'x' as specialty", "'N' as region", "5L as potential_score", "id as assigned_rep_id")
    rx = spark.range(300).selectExpr("id as rx_id", "id + 1000 as hcp_id", "'ProductA' as product", "date'2025-01-01' as month", "id * 37 as trx", "0L as nrx")
    for r in set_quotas(reps, hcps, rx, seed=9).collect():
        lo, hi = (int(0.75 * r.panel_trx / 100) * 100, int(1.30 * r.panel_trx / 100) * 100)
        assert r.quarterly_quota % 100 == 0 and lo <= r.quarterly_quota <= hi
