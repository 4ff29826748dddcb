"""Payment runs, channel effects, realigned territories and rejected lines against plain Python. All rows are made up for the tests, unless read from the samples."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldforce import jobs
from fieldforce.operators.hotkeys import running_sum, salted_join
from fieldforce.plans import effects, planning, quarantine

from tests.helpers import D, export_frame, table
from tests.oracle import diff

JAN, FEB, MAR = (dt.datetime(2025, m, 3, 2) for m in (1, 2, 3))


def test_channel_effects_equal_a_direct_solution(spark, data_root):
    folder = f"{data_root}/sf0.01"
    calls, rx = jobs.clean_calls(spark, folder), jobs.clean_rx(spark, folder)
    called = defaultdict(set)
    for c in calls.collect():
        called[c.hcp_id, c.call_date.replace(day=1)].add(c.channel if c.channel in effects.CHANNELS else "other")
    changes = [r for r in jobs.monthly_rx_change(spark, folder).collect() if r.prev_trx is not None]
    months = sorted({r.month.replace(day=1) for r in changes})
    groups = [*effects.CHANNELS, "other"]
    x = np.array([[*(r.month.replace(day=1) == m for m in months), *(g in called[r.hcp_id, r.month.replace(day=1)] for g in groups)] for r in changes], float)
    y = np.array([r.trx - r.prev_trx for r in changes], float)
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(((y - x @ beta) ** 2).sum() / (len(y) - rank) * np.diag(np.linalg.inv(x.T @ x)))
    found = {r.channel: r for r in effects.channel_effects(calls, rx).collect()}
    assert list(found) == groups
    for i, g in enumerate(groups, len(months)):
        assert (found[g].hcp_months, found[g].effect, found[g].std_error) == (x[:, i].sum(), pytest.approx(beta[i]), pytest.approx(errors[i]))


def test_effects_that_the_data_does_not_decide_are_null(spark):
    rx = table(spark, "rx", [(i, h, "ProductA", D(2025, m, 1), t, 0) for i, (h, m, t) in enumerate([(1, 1, 5), (1, 2, 9), (2, 1, 4), (2, 2, 4), (3, 1, 1), (3, 2, 8)])])
    calls = table(spark, "calls", [(1, 1, 1, D(2025, 2, 3), "email"), (2, 1, 1, D(2025, 2, 4), "virtual"), (3, 1, 3, D(2025, 2, 9), "in-person"), (4, 1, 3, D(2025, 2, 9), None)])
    found = {r.channel: tuple(r)[1:] for r in effects.channel_effects(calls, rx).collect()}
    assert found == {"in-person": (1, 7.0, None), "virtual": (1, None, None), "email": (1, None, None), "other": (0, None, None)}
    none = effects.channel_effects(calls.limit(0), rx.limit(0)).collect()
    assert [tuple(r)[1:] for r in none] == [(0, None, None)] * 4


def check_alignment(hcps, reps, rows):
    region = {r.rep_id: r.region for r in reps if r.rep_id is not None and r.region is not None}
    assert sorted((r.hcp_id for r in rows), key=str) == sorted((h.hcp_id for h in hcps), key=str)
    moves, home = {r.hcp_id: r for r in rows}, {h.hcp_id: h.region for h in hcps}
    old, new, total, staff = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(list)
    for rep, name in region.items():
        staff[name].append(rep)
    for h, r in moves.items():
        if home[h] not in staff:
            assert r.new_rep_id == r.old_rep_id
            continue
        assert region[r.new_rep_id] == home[h]
        total[home[h]] += r.target_calls
        new[r.new_rep_id] += r.target_calls
        if region.get(r.old_rep_id) == home[h]:
            old[r.old_rep_id] += r.target_calls
    for name, members in staff.items():
        mean = total[name] / len(members)
        assert all(abs(new[rep] - mean) <= 12 for rep in members)
        light = {rep for rep in members if old[rep] <= mean}
        assert all(r.new_rep_id == r.old_rep_id for h, r in moves.items() if home[h] == name and r.old_rep_id in light)
    return sum(r.new_rep_id != r.old_rep_id for r in rows)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_realigned_workloads_lie_near_the_mean(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    hcps, reps = jobs.clean_hcps(spark, folder), jobs.clean_reps(spark, folder)
    rows = planning.realign_territories(hcps, reps).collect()
    assert check_alignment(hcps.collect(), reps.collect(), rows) < len(rows)


def test_realigning_a_crowded_rep_and_lonely_regions(spark):
    r = random.Random(1)
    reps = table(spark, "reps", [(i, "Rep", "A" if i < 9 else "B", 1) for i in range(10)] + [(20, "Rep", None, 1), (None, "Rep", "A", 1)])
    owner = [0] * 300 + [1, None, 20, 77, 9] * 20
    hcps = table(spark, "hcps", [(i, "X", r.choice(["A", "A", "A", "B", None, "C"]), r.randint(1, 9), o) for i, o in enumerate(owner)] + [(None, "X", "A", 3, 0)])
    rows = planning.realign_territories(hcps, reps).collect()
    assert check_alignment(hcps.collect(), reps.collect(), rows) > 0
    assert planning.realign_territories(hcps.limit(0), reps).count() == 0
    assert {r.new_rep_id == r.old_rep_id for r in planning.realign_territories(hcps, reps.limit(0)).collect()} == {True}


def test_rejected_lines_have_reasons(spark):
    lines = [
        ("1", "7", "9", "2025-01-05", "email"),
        ("1.0", "7", "9", "2025-01-05", "email"),
        ("1", "7", "9", "2025-01-05", "email"),
        ("2", "7", "9", "TBD", "email"),
        ("2", "7", "9", "2025-01-05", "email"),
        (None, "7", "9", "2025-01-05", None),
        (None, "7", "9", "2025-01-05", None),
        ("n/a", "8", "9", "2025-01-05", None),
    ]
    export = export_frame(spark, "call_export", lines)
    found = quarantine.rejected_lines(export.unionByName(export), "call_export")
    assert {(r.line_no, r.reason, r.first_line_no, r.call_date) for r in found.collect()} == {
        (2, "changed", 1, "2025-01-05"),
        (3, "copy", 1, "2025-01-05"),
        (4, "no date", 4, "TBD"),
        (5, "changed", 4, "2025-01-05"),
        (7, "missing key", 6, "2025-01-05"),
        (8, "missing key", 6, "2025-01-05"),
    }
    assert found.count() == 6 and quarantine.rejected_lines(export.limit(0), "call_export").count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_rejected_lines_match_their_sql(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    assert diff(jobs.rejected_export_lines(spark, folder), quarantine.REJECTED_EXPORT_LINES_SQL, folder) is None


def test_running_sums_and_salted_joins_on_a_hot_key(spark):
    rows = [(g, i, i % 7) for i, g in enumerate(["hot"] * 500 + ["a", "b", "b"])]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    sizes = df.groupBy("g").count()
    summed = running_sum(salted_join(df, sizes, ["g"], ["id"]), ["g"], "v", "id", "before", F.col("count"), part_rows=50).collect()
    assert len(summed) == len(rows)
    for g in ("hot", "a", "b"):
        at = 0
        for r in sorted((r for r in summed if r.g == g), key=lambda r: (r.before, r.v)):
            assert r.before == at
            at += r.v
    assert salted_join(df, sizes.where("g = 'hot'"), ["g"], ["id"], "left_anti").count() == 3
