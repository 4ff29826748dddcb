import datetime as dt

import pytest

from fieldforce.plans import  scorecard

from tests.helpers import small_tables, table


@pytest.fixture()
def small(spark):
    return small_tables(spark)


def test_rep_scorecard_keeps_rep_and_hcp_ids_apart(spark):
    d = dt.date(2025, 3, 4)
    reps = table(spark, "reps", [(7, "A", "North", 100), (8, "B", "South", 100)])
    # HCP 7 is owned by rep 8 and HCP 8 by rep 7, so ids of both kinds collide.
    hcps = table(
        spark,
        "hcps",
        [(7, "Oncology", "North", 90, 8), (8, "Oncology", "North", 10, 7), (9, "Cardiology", "South", 50, None)],
    )
    calls = table(
        spark,
        "calls",
        [
            (1, 7, 7, d, "email"),
            (2, 7, 7, d, "email"),
            (3, 7, 7, d, "virtual"),
            (4, 8, 9, d, "email"),
            (5, 99, 8, d, "email"),
            (6, 8, None, d, "email"),
        ],
    )
    rx = table(spark, "rx", [(1, 7, "ProductA", dt.date(2025, 1, 1), 50, 0)])
    got = sorted(
        (r.rep_id, r.panel_hcps, r.calls_made, r.under_served_hcps)
        for r in scorecard.rep_scorecard(reps, hcps, calls, rx).collect()
    )
    assert got == [(7, 1, 3, 1), (8, 1, 2, 1)]
