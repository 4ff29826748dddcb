"""Headlines per batch, the visit plan, shared credit and forecasts. Rows are made up for the tests, unless read from the samples."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fieldforce import jobs
from fieldforce.plans import forecasting, headlines, visits

from tests.helpers import D, small_tables, table


def month(day):
    return day.replace(day=1)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_shared_credit_adds_up(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    reps, hcps, calls, rx = (getattr(jobs, f"clean_{name}")(spark, folder) for name in ("reps", "hcps", "calls", "rx"))
    known, owner = {r.rep_id for r in reps.collect()}, {r.hcp_id: r.assigned_rep_id for r in hcps.collect()}
    called, trx = defaultdict(Counter), Counter()
    for c in calls.collect():
        if c.rep_id in known:
            called[c.hcp_id, month(c.call_date)][c.rep_id] += 1
    for r in rx.collect():
        trx[r.hcp_id, month(r.month)] += r.trx
    credit = defaultdict(Fraction)
    for (hcp, at), n in trx.items():
        if hcp in owner:
            callers = called[hcp, at] or {owner[hcp]: 1}
            for rep, times in callers.items():
                credit[rep] += Fraction(n * times, sum(callers.values()))
    found = {r.rep_id: r for r in jobs.shared_credit_payout(spark, folder).collect()}
    assert found.keys() == known
    for rep, row in found.items():
        assert row.shared_trx == pytest.approx(float(credit[rep]), abs=1e-6)
    plain = {r.rep_id: (r.actual_trx, r.payout_inr) for r in jobs.incentive_payout(spark, folder).collect()}
    assert {rep: (r.actual_trx, r.payout_inr) for rep, r in found.items()} == plain


@pytest.mark.parametrize("sizes", [(1, 0, 0), (3, 5, 7), (2, 1, 1), (40, 61, 100), (0, 3, 8), (0, 0, 1), (1, 1, 4), (25, 0, 5)])
def test_visits_are_even_over_the_year(spark, monkeypatch, sizes):
    targets = [n for n, count in zip((12, 6, 2), sizes, strict=True) for _ in range(count)]
    hcps = table(spark, "hcps", [(i, "Unknown", None, 50, 7) for i in range(len(targets))] + [(-1, "Unknown", None, 50, None)])
    # A decile stands for each target: 1 for 12 calls, 3 for 6 and 9 for 2.
    decile = {12: 1, 6: 3, 2: 9}
    given = spark.createDataFrame([(i, decile[n]) for i, n in enumerate(targets)] + [(-1, 1)], "hcp_id long, potential_decile long")
    monkeypatch.setattr(visits, "potential_deciles", lambda rows: rows.join(given, "hcp_id"))
    check_calendar(visits.visit_calendar(hcps).collect(), dict(enumerate(targets)))


def check_calendar(rows, targets):
    by_hcp, by_rep = defaultdict(dict), defaultdict(list)
    for r in rows:
        by_hcp[r.hcp_id][r.visit_no] = r.visit_date
        by_rep[r.rep_id].append(r.visit_date)
    assert len(rows) == sum(targets.values()) and {h: len(v) for h, v in by_hcp.items()} == targets
    for hcp, dates in by_hcp.items():
        for number, date in dates.items():
            assert date.year == 2027 and date.weekday() < 5 and (date.month - 1) * targets[hcp] // 12 + 1 == number
            assert number == 1 or (date - dates[number - 1]).days >= 14
    working = [d for d in (dt.date(2027, 1, 1) + dt.timedelta(i) for i in range(365)) if d.weekday() < 5]
    for dates in by_rep.values():
        months, days = Counter(d.month for d in dates), Counter(dates)
        assert max(months[m] for m in range(1, 13)) - min(months[m] for m in range(1, 13)) <= 1
        for m in range(1, 13):
            counts = [days[d] for d in working if d.month == m]
            assert max(counts) - min(counts) <= 1


def test_forecast_beats_the_last_quarter_and_sees_no_later_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    hcps, rx = jobs.clean_hcps(spark, folder), jobs.clean_rx(spark, folder)
    found = {(r.hcp_id, r.quarter_start): r for r in forecasting.hcp_trx_forecast(hcps, rx).collect()}
    assert len(found) == 2 * hcps.count() and all(r.forecast_trx is not None for r in found.values())
    trx = Counter()
    for r in rx.collect():
        trx[r.hcp_id, (r.month.year, (r.month.month - 1) // 3)] += r.trx
    ours = plain = 0.0
    for (hcp, start), row in found.items():
        assert row.actual_trx == (trx[hcp, (2025, 3)] if start == D(2025, 10, 1) else None)
        if start == D(2025, 10, 1):
            a = row.actual_trx
            ours, plain = (total + abs(f - a) / (abs(f) + abs(a) + 1) for total, f in ((ours, row.forecast_trx), (plain, trx[hcp, (2025, 2)])))
    assert ours <= 0.95 * plain
    early = forecasting.hcp_trx_forecast(hcps, rx.where(F.col("month") < F.lit(D(2025, 10, 1)))).where(F.col("quarter_start") == F.lit(D(2025, 10, 1)))
    assert {r.hcp_id: r.forecast_trx for r in early.collect()} == pytest.approx({hcp: r.forecast_trx for (hcp, start), r in found.items() if start == D(2025, 10, 1)})


def test_headlines_write_each_row_once(spark, scratch_dir):
    """Three made-up batches of calls and rx; a later run adds its rows to those published before."""
    tables = dict(zip(("reps", "hcps", "calls", "rx"), small_tables(spark)))
    for name, key in (("calls", "call_id"), ("rx", "rx_id")):
        tables[name] = tables[name].withColumn("exported_at", F.timestamp_seconds(F.col(key) % 3))
    assert headlines.batch_headlines(spark, tables, tables["calls"], scratch_dir + "/t").count() == 3
    written = [spark.read.parquet(f"{scratch_dir}/t/*/{name}*").count() for name in ("calls", "rx")]
    assert written == [tables["calls"].count(), tables["rx"].count()]


def test_headlines_of_empty_tables(spark):
    reps, hcps, calls, rx = (t.limit(0) for t in small_tables(spark))
    assert tuple(headlines.headlines({"reps": reps, "hcps": hcps, "calls": calls, "rx": rx}).first()) == (0, None, None, None, None)
