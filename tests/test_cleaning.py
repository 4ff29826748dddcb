import datetime as dt

from fieldforce.operators.dedup import first_per_key
from fieldforce.model import export_schema
from fieldforce.plans import cleaning, profiling

from tests.helpers import export_frame, small_tables, table


def test_first_line_per_key_collapses_null_keys(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (2, None, "b"), (3, 1, "c"), (4, None, "d"), (5, 2, "e")], "line_no long, k long, v string"
    )
    got = sorted(r.line_no for r in first_per_key(df, ["k"], ["line_no"]).collect())
    assert got == [1, 2, 5]
    kept = sorted(r.line_no for r in first_per_key(df, ["k"], ["line_no"], "keep", ["k", "v"]).collect())
    assert kept == [1, 2, 4, 5]


def test_clean_reps_median_after_dedup(spark):
    # made-up rep lines, with a repeated line and a missing quota
    raw = export_frame(
        spark,
        "rep_export",
        [("1", "Ann", "North", "10.0"), ("1", "Ann", "North", "10.0"), ("2", " BOB ", None, "21.0"), ("3.0", None, "East", "NA")],
    )
    got = {r.rep_id: r.quarterly_quota for r in cleaning.clean_reps(raw).collect()}
    assert got == {1: 10, 2: 21, 3: 15}


def test_clean_reps_keeps_text_and_null_quota_when_none_known(spark):
    # made-up names with padding and Unicode
    raw = export_frame(spark, "rep_export", [("7", " Zoë  ", "west ", None), ("8", None, None, "n/a")])
    rows = sorted(cleaning.clean_reps(raw).collect())
    assert [tuple(r) for r in rows] == [(7, " Zoë  ", "west ", None), (8, None, None, None)]


def test_clean_hcps_median_truncates_and_labels(spark):
    raw = export_frame(
        spark,
        "hcp_export",
        [
            ("100", "Oncology", "North", "50.0", "10.0"),
            ("101", None, "South", "51.0", None),
            ("102", "NA", None, "abc", "999"),
            ("100", "Cardiology", "West", "99.0", "11.0"),
            ("103", " oncology", "East", "-1.5", "x"),
        ],
    )
    got = {r.hcp_id: tuple(r)[1:] for r in cleaning.clean_hcps(raw).collect()}
    # known scores 50, 51, -1.5: median 50, so the unknown score becomes 50
    assert got == {
        100: ("Oncology", "North", 50, 10),
        101: ("Unknown", "South", 51, None),
        102: ("Unknown", None, 50, 999),
        103: (" oncology", "East", -1, None),
    }


def test_clean_calls_first_line_wins_even_when_undated(spark):
    # made-up call lines with deliberately dirty ids, dates and channels
    raw = export_frame(
        spark,
        "call_export",
        [
            ("7.0", "1", "10", None, "email"),
            ("7", "1", "10", "2025-03-01", "email"),
            (None, "1", "10", "06/08/2025", None),
            (None, "2", "11", "2025-01-01", "virtual"),
            ("8", "2", "11", "13/01/2025", " EMAIL"),
        ],
    )
    got = {r.call_id: tuple(r) for r in cleaning.clean_calls(raw).collect()}
    # id 7's first line has no date, so id 7 is lost; only the first line without an id counts
    assert got == {
        None: (None, 1, 10, dt.date(2025, 6, 8), "unknown"),
        8: (8, 2, 11, dt.date(2025, 1, 13), " EMAIL"),
    }
    kept = sorted((r.rep_id, r.call_date) for r in cleaning.clean_calls(raw, null_keys="keep").collect())
    assert kept == [(1, dt.date(2025, 6, 8)), (2, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 13))]


def test_clean_rx_keeps_month_as_stored_and_zero_fills(spark):
    raw = export_frame(
        spark,
        "rx_export",
        [
            ("1.0", "5", "ProductA", "2025-03-31", None, "2.0"),
            ("2.0", "5", None, "03/01/2025", "-3.0", None),
            ("3.0", "5", "ProductB", "Q3 2025", "9.0", "1.0"),
            ("1.0", "5", "ProductA", "2025-03-01", "99.0", "9.0"),
        ],
    )
    got = sorted(tuple(r) for r in cleaning.clean_rx(raw).collect())
    assert got == [(1, 5, "ProductA", dt.date(2025, 3, 31), 0, 2), (2, 5, None, dt.date(2025, 3, 1), -3, 0)]


def test_cleaning_is_idempotent_on_its_own_output(spark):
    raw = export_frame(spark, "rep_export", [("1", "A", "North", "10.0"), ("2", "B", "South", None), ("3", "C", None, "30.0")])
    once = cleaning.clean_reps(raw)
    as_text = once.selectExpr("cast(rep_id as string) rep_id", "rep_name", "region", "cast(quarterly_quota as string) quarterly_quota")
    again = cleaning.clean_reps(export_frame(spark, "rep_export", [tuple(r) for r in as_text.orderBy("rep_id").collect()]))
    assert sorted(once.collect()) == sorted(again.collect())


def test_rx_restatement_report_counts_changes_to_stored_rows(spark):
    # Made-up export lines over three batches: corrections, a double landing,
    # a repeat of the stored value, a missing TRx, an id never stored, no id.
    b1, b2, b3 = (dt.datetime(2025, m, 3, 2, 0) for m in (2, 3, 4))
    lines = [
        (1, b1, "5.0", "100", "ProductA", "2025-01-01", "10.0", "1.0"),
        (2, b1, "6", "100", "ProductB", "2025-01-01", "NA", "0"),
        (3, b1, "7.0", "101", "ProductA", "Q3 2025", "4.0", "0"),
        (4, b1, None, "101", "ProductA", "2025-01-01", "9.0", "0"),
        (5, b2, "5", "100", "ProductA", "2025-01-01", "12.0", "1.0"),
        (5, b2, "5", "100", "ProductA", "2025-01-01", "12.0", "1.0"),
        (6, b2, "5.0", "100", "ProductA", "2025-01-01", "10.0", "1.0"),
        (7, b2, "6.0", "100", "ProductB", "01/01/2025", "3.0", "0"),
        (8, b3, "5", "100", "ProductA", "2025-01-01", "n/a", "0"),
        (9, b3, "7", "101", "ProductA", "2025-02-01", "6.0", "0"),
        (10, b3, "5", "100", "ProductA", "2025-01-01", "8.0", "0"),
    ]
    raw = spark.createDataFrame(lines, export_schema("rx_export"))
    got = sorted(tuple(r) for r in profiling.rx_restatement_report(raw).collect())
    jan = dt.date(2025, 1, 1)
    assert got == [(b2, 2, 2, 5, jan, jan), (b3, 1, 1, -2, jan, jan)]


def test_key_integrity_report_keeps_few_counters_per_key(spark):
    reps, hcps, calls, rx = small_tables(spark)
    report = profiling.key_integrity_report({"reps": reps, "hcps": hcps, "calls": calls, "rx": rx})
    per_key = [line for line in report._jdf.queryExecution().analyzed().toString().splitlines() if "Aggregate [domain" in line]
    assert len(per_key) == 1 and per_key[0].count("count_if(") <= 3


def test_key_integrity_report_on_hand_built_tables(spark):
    d = dt.date(2025, 3, 4)
    tables = {
        "reps": table(spark, "reps", [(1, "A", "North", 100), (1, "A2", "North", 90), (None, "C", "East", 80)]),
        "hcps": table(spark, "hcps", [(1, "Oncology", "North", 50, 2), (2, "Oncology", "North", 40, 1)]),
        "calls": table(spark, "calls", [(1, 3, 1, d, "email"), (2, 1, 5, d, "email")]),
        "rx": table(spark, "rx", [(1, 2, "ProductA", d, 4, 0), (2, 9, "ProductA", d, 3, 0)]),
    }
    got = {(r.table_name, r.column_name, r.check_name): r.bad_rows for r in profiling.key_integrity_report(tables).collect()}
    assert got == {
        ("reps", "rep_id", "null"): 1,
        ("reps", "rep_id", "repeated"): 2,
        ("hcps", "hcp_id", "null"): 0,
        ("hcps", "hcp_id", "repeated"): 0,
        ("calls", "call_id", "null"): 0,
        ("calls", "call_id", "repeated"): 0,
        ("rx", "rx_id", "null"): 0,
        ("rx", "rx_id", "repeated"): 0,
        ("hcps", "assigned_rep_id", "orphan"): 1,
        ("calls", "rep_id", "orphan"): 1,
        ("calls", "hcp_id", "orphan"): 1,
        ("rx", "hcp_id", "orphan"): 1,
    }
