"""Each job against its DuckDB statement, on the sf0.01 exports and the odd copy."""

import pytest

from fieldforce import jobs
from fieldforce.plans import cleaning, profiling, refresh

from tests.oracle import data_dir, diff

CASES = {
    "clean_reps": cleaning.CLEAN_REPS_SQL,
    "clean_hcps": cleaning.CLEAN_HCPS_SQL,
    "clean_calls": cleaning.CLEAN_CALLS_SQL,
    "clean_rx": cleaning.CLEAN_RX_SQL,
    "median_fill_values": profiling.MEDIAN_FILL_VALUES_SQL,
    "parse_call_dates": profiling.PARSE_CALL_DATES_SQL,
    "cast_integer_values": profiling.CAST_INTEGER_VALUES_SQL,
    "export_duplicate_profile": profiling.EXPORT_DUPLICATE_PROFILE_SQL,
    "export_missing_profile": profiling.EXPORT_MISSING_PROFILE_SQL,
    "late_arrivals_report": profiling.LATE_ARRIVALS_REPORT_SQL,
    "key_integrity_report": profiling.KEY_INTEGRITY_REPORT_SQL,
    "rx_restatement_report": profiling.RX_RESTATEMENT_REPORT_SQL,
    "dedup_calls_keep_null_ids": cleaning.CLEAN_CALLS_KEEP_NULL_IDS_SQL,
}

# Jobs that write tables, compared by their returned summary.
WRITING_CASES = {
    "etl_full_refresh": refresh.ETL_FULL_REFRESH_SQL,
    "csv_export": refresh.CSV_EXPORT_SQL,
    "incremental_calls_load": cleaning.CLEAN_CALLS_SQL,
    "stream_calls_ingest": cleaning.CLEAN_CALLS_SQL,
    "stream_rx_ingest": cleaning.CLEAN_RX_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name):
    folder = data_dir("sf0.01")
    assert diff(getattr(jobs, name)(spark, folder), CASES[name], folder) is None


@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_writing_job_matches_its_sql(spark, name):
    folder = data_dir("sf0.001")
    assert diff(getattr(jobs, name)(spark, folder), WRITING_CASES[name], folder) is None


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    assert diff(getattr(jobs, name)(spark, folder), CASES[name], folder) is None


def test_order_of_ordered_results(spark):
    folder = data_dir("sf0.01")
    gap = [r.decile for r in jobs.call_plan_gap(spark, folder).collect()]
    assert gap == sorted(gap)
    att = [r.attainment_pct for r in jobs.quota_attainment(spark, folder).collect()]
    known = [a for a in att if a is not None]
    assert known == sorted(known, reverse=True) and att[len(known):] == [None] * (len(att) - len(known))
    lift = [r.avg_trx_change_after_call for r in jobs.channel_lift(spark, folder).collect()]
    assert lift == sorted(lift, reverse=True)
