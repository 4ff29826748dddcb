"""Runnable jobs: each reads the raw exports of a folder and returns a DataFrame.

Every job takes `(spark, export_dir)`, where `export_dir` holds
`rep_export`, `hcp_export`, `call_export` and `rx_export` (Parquet, or CSV with a
header). Jobs that need only clean tables also take a folder in which
`etl_full_refresh` has published them, and then clean nothing again. Analyses are lazy: the caller decides the action. Exact deciles
checkpoint their ranked rows when the plan is built, and jobs that load or
write tables do so when called and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.functions.dates import utc_day
from fieldforce.functions.values import integer_value
from fieldforce.model import EXPORT_OF_TABLE
from fieldforce.operators import faults
from fieldforce.plans import callplan, cleaning, coverage, effects, forecasting, headlines, incentives, profiling, refresh, rxtrends, segmentation, visits
from fieldforce.plans.planning import assign_territories as _assign_territories
from fieldforce.plans.planning import realign_territories as _realign_territories
from fieldforce.plans.planning import set_quotas as _set_quotas
from fieldforce.plans.quarantine import quarantine
from fieldforce.plans.scorecard import rep_scorecard as _rep_scorecard
from fieldforce.sources.csvfiles import write_csv
from fieldforce.sources.exports import CSV_OPTIONS, read_export, read_exports
from fieldforce.sources.tables import claim_root, holds_tables, job_root, load_table, publish_tables, save_table, table_path
from fieldforce.streaming import ingest

# Seed of the repeatable draws of the planning and fault-injection jobs.
SEED = 42

PLAN_YEAR = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def _clean(spark: SparkSession, d: str, name: str) -> DataFrame:
    """Clean table `name`: as published in folder `d`, or made from the export that `d` holds."""
    if holds_tables(spark, d):
        return load_table(spark, d, name)
    return refresh.CLEANERS[name](read_export(spark, d, EXPORT_OF_TABLE[name]))


def _reps(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d, "reps")


def _hcps(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d, "hcps")


def _calls(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d, "calls")


def _rx(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d, "rx")


# Cleaning


def clean_reps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Typed reps: one row per rep, quota median-filled."""
    return _reps(spark, export_dir)


def clean_hcps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Typed HCPs: one row per HCP, score median-filled, specialty labelled."""
    return _hcps(spark, export_dir)


def clean_calls(spark: SparkSession, export_dir: str) -> DataFrame:
    """Typed calls: first line per call id, dates parsed, undated calls dropped."""
    return _calls(spark, export_dir)


def clean_rx(spark: SparkSession, export_dir: str) -> DataFrame:
    """Typed monthly prescriptions: first line per rx id, month parsed, counts zero-filled."""
    return _rx(spark, export_dir)


def dedup_calls_keep_null_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """clean_calls keeping distinct calls that lack an id."""
    return cleaning.clean_calls(read_export(spark, export_dir, "call_export"), null_keys="keep")


def approx_median_fill(spark: SparkSession, export_dir: str) -> DataFrame:
    """clean_hcps with an approximate median fill, for very large HCP tables."""
    return cleaning.clean_hcps(read_export(spark, export_dir, "hcp_export"), median_method="approx")


# Segmentation


def hcp_segmentation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every HCP with total TRx, potential decile and actual decile."""
    return segmentation.hcp_segmentation(_hcps(spark, export_dir), _rx(spark, export_dir))


def segment_labels(spark: SparkSession, export_dir: str) -> DataFrame:
    """Segmentation with the maintain / grow / other label."""
    return segmentation.segment_labels(hcp_segmentation(spark, export_dir))


def segment_matrix(spark: SparkSession, export_dir: str) -> DataFrame:
    """HCPs and TRx per potential-by-actual decile cell."""
    return segmentation.segment_matrix(hcp_segmentation(spark, export_dir))


def segment_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """HCPs and TRx per segment and region."""
    return segmentation.segment_summary(segment_labels(spark, export_dir))


# Call planning


def segment_call_gap(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per segment (maintain, grow, other): HCPs, calls and the under-served share."""
    labelled = segmentation.segment_labels(hcp_segmentation(spark, export_dir))
    return coverage.segment_call_gap(labelled, _calls(spark, export_dir))


def channel_mix_by_decile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per potential decile and channel: calls and share of the decile's calls."""
    return coverage.channel_mix_by_decile(_hcps(spark, export_dir), _calls(spark, export_dir))


def rep_call_plan_coverage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per owning rep and potential decile: panel HCPs, those under target in the
    plan year 2025, and the calls still missing."""
    return coverage.rep_call_plan_coverage(_hcps(spark, export_dir), _calls(spark, export_dir), period=PLAN_YEAR)


def visit_calendar(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every visit of 2027 with its date, so that call targets are met evenly over the year."""
    return visits.visit_calendar(_hcps(spark, export_dir))


def rep_channel_trend(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per calling rep and month, the calls and the in-person share, to see reps shifting to remote channels."""
    return callplan.rep_channel_trend(_calls(spark, export_dir))


def channel_lift_by_specialty(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per specialty and channel: HCP-months with a call and their mean TRx change."""
    return coverage.channel_lift_by_specialty(
        _hcps(spark, export_dir), _calls(spark, export_dir), _rx(spark, export_dir)
    )


def call_plan_gap(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per potential decile, HCPs called fewer times than the decile's target."""
    return callplan.call_plan_gap(_hcps(spark, export_dir), _calls(spark, export_dir))


def call_plan_gap_period(spark: SparkSession, export_dir: str) -> DataFrame:
    """call_plan_gap counting only calls of the plan year 2025."""
    return callplan.call_plan_gap(_hcps(spark, export_dir), _calls(spark, export_dir), period=PLAN_YEAR)


def under_served_hcps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every under-served HCP with target, calls and calls short."""
    return callplan.under_served_hcps(_hcps(spark, export_dir), _calls(spark, export_dir))


def lapsed_panel_hcps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Top-potential panel HCPs without a call in the 90 days before the latest export batch."""
    older = read_export(spark, export_dir, "call_export")
    recent = read_export(spark, export_dir, "call_export", landing="recent_call_export")
    # Both count as one export in which the recent lines follow the older ones.
    lines = older.unionByName(recent.withColumn("line_no", F.col("line_no") + F.lit(1 << 62)))
    as_of = older.select("exported_at").unionByName(recent.select("exported_at")).agg(F.max("exported_at").alias("last")).select(utc_day("last").alias("day"))
    return coverage.lapsed_panel_hcps(_hcps(spark, export_dir), cleaning.clean_calls(lines), as_of)


def call_frequency_by_decile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per potential decile: HCPs, calls, mean calls and HCPs never called."""
    return callplan.call_frequency_by_decile(_hcps(spark, export_dir), _calls(spark, export_dir))


def cross_territory_calls(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per calling rep, calls to HCPs outside its panel."""
    return callplan.cross_territory_calls(_hcps(spark, export_dir), _calls(spark, export_dir))


def hcp_call_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per called HCP: calls by channel, first and last call, distinct reps."""
    return callplan.hcp_call_profile(_calls(spark, export_dir))


def monthly_channel_calls(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per month and channel: calls and distinct HCPs."""
    return callplan.monthly_channel_calls(_calls(spark, export_dir))


def approx_distinct_hcps_per_rep(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per calling rep, approximately how many distinct HCPs it called."""
    return callplan.approx_distinct_hcps_per_rep(_calls(spark, export_dir))


# Incentives


def quota_attainment(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per rep: credited panel TRx and attainment against quota."""
    return incentives.quota_attainment(_reps(spark, export_dir), _hcps(spark, export_dir), _rx(spark, export_dir))


def incentive_payout(spark: SparkSession, export_dir: str) -> DataFrame:
    """quota_attainment plus the tiered payout in INR."""
    return incentives.incentive_payout(_reps(spark, export_dir), _hcps(spark, export_dir), _rx(spark, export_dir))


def incentive_payment_runs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per rep and export batch: the payout on the prescriptions known by then, and the payment that settles it."""
    export = read_export(spark, export_dir, "rx_export")
    rx = cleaning.clean_rx(export, also=("exported_at",))
    return incentives.incentive_payment_runs(_reps(spark, export_dir), _hcps(spark, export_dir), rx, export.select("exported_at"))


def shared_credit_payout(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per rep: TRx and payout by territory, and with each HCP's TRx shared among the reps who called."""
    return incentives.shared_credit_payout(_reps(spark, export_dir), _hcps(spark, export_dir), _calls(spark, export_dir), _rx(spark, export_dir))


def top_reps_by_attainment(spark: SparkSession, export_dir: str) -> DataFrame:
    """The five reps with the highest attainment, with payout."""
    return incentives.top_reps_by_attainment(incentive_payout(spark, export_dir))


def quarterly_attainment(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per rep and quarter of 2025, panel TRx against the quarterly quota."""
    return incentives.quarterly_attainment(_reps(spark, export_dir), _hcps(spark, export_dir), _rx(spark, export_dir))


def restated_trx_by_rep(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per owning rep and quarter, the TRx change that later correction lines would make."""
    lines = read_export(spark, export_dir, "rx_export").select(integer_value("rx_id").alias("rx_id"), "line_no", integer_value("trx").alias("trx"))
    return incentives.restated_trx_by_rep(_reps(spark, export_dir), _hcps(spark, export_dir), _rx(spark, export_dir), lines)


def rep_panel_trx(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per owner id: panel HCPs and their TRx."""
    return incentives.rep_panel_trx(_hcps(spark, export_dir), _rx(spark, export_dir))


def rep_monthly_trx(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per owning rep and month, the TRx of its panel."""
    return incentives.rep_monthly_trx(_hcps(spark, export_dir), _rx(spark, export_dir))


def unowned_trx(spark: SparkSession, export_dir: str) -> DataFrame:
    """All TRx split into credited, no owner, orphan owner and unknown HCP."""
    return incentives.unowned_trx(_reps(spark, export_dir), _hcps(spark, export_dir), _rx(spark, export_dir))


def territory_balance(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per rep: panel size and summed and mean potential."""
    return incentives.territory_balance(_reps(spark, export_dir), _hcps(spark, export_dir))


# Prescription trends


def monthly_rx_change(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each HCP-month's TRx beside the previous stored month's."""
    return rxtrends.monthly_rx_change(_rx(spark, export_dir))


def monthly_rx_change_consecutive(spark: SparkSession, export_dir: str) -> DataFrame:
    """monthly_rx_change counting only the immediately preceding calendar month."""
    return rxtrends.monthly_rx_change(_rx(spark, export_dir), consecutive_only=True)


def channel_lift(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per channel, the mean TRx change in HCP-months with a call on it."""
    return rxtrends.channel_lift(_calls(spark, export_dir), _rx(spark, export_dir))


def channel_lift_consecutive(spark: SparkSession, export_dir: str) -> DataFrame:
    """channel_lift from calendar-consecutive month pairs only."""
    return rxtrends.channel_lift(_calls(spark, export_dir), _rx(spark, export_dir), consecutive_only=True)


def channel_effect_model(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per channel, its effect on the monthly TRx change with the other channels and the month held equal."""
    return effects.channel_effects(_calls(spark, export_dir), _rx(spark, export_dir))


def hcp_trx_forecast(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each HCP's expected TRx of the next quarter, and of the one before it beside the actual TRx."""
    return forecasting.hcp_trx_forecast(_hcps(spark, export_dir), _rx(spark, export_dir))


def hcp_month_call_flag(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each HCP-month of TRx flagged when it had a call."""
    return rxtrends.hcp_month_call_flag(_calls(spark, export_dir), _rx(spark, export_dir))


def hcp_product_month_grid(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every HCP on a dense product-by-month grid of 2025 with its TRx."""
    return rxtrends.hcp_product_month_grid(_hcps(spark, export_dir), _rx(spark, export_dir))


def product_monthly_trx(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per product and month: TRx, NRx and prescribing HCPs."""
    return rxtrends.product_monthly_trx(_rx(spark, export_dir))


def rep_scorecard(spark: SparkSession, export_dir: str) -> DataFrame:
    """One line per rep: panel, calls made, TRx, attainment, payout, under-served HCPs."""
    return _rep_scorecard(_reps(spark, export_dir), _hcps(spark, export_dir), _calls(spark, export_dir), _rx(spark, export_dir))


# Export validation


def median_fill_values(spark: SparkSession, export_dir: str) -> DataFrame:
    """The medians the cleaning fills in, with known and filled row counts."""
    return profiling.median_fill_values(read_export(spark, export_dir, "rep_export"), read_export(spark, export_dir, "hcp_export"))


def parse_call_dates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every distinct raw call date text with its line count and parsed day."""
    return profiling.parse_call_dates(read_export(spark, export_dir, "call_export"))


def cast_integer_values(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every distinct raw score and quota text with its integer value."""
    return profiling.cast_integer_values(read_export(spark, export_dir, "hcp_export"), read_export(spark, export_dir, "rep_export"))


def export_duplicate_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Exact repeats, conflicting repeats and missing keys per raw export."""
    return profiling.export_duplicate_profile(read_exports(spark, export_dir))


def export_missing_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Null, token and present values per raw export column."""
    return profiling.export_missing_profile(read_exports(spark, export_dir))


def late_arrivals_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per export batch, call lines whose call lies long before the batch."""
    return profiling.late_arrivals_report(read_export(spark, export_dir, "call_export"))


def rx_restatement_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per export batch, later rx lines that change the TRx of a stored rx row."""
    return profiling.rx_restatement_report(read_export(spark, export_dir, "rx_export"))


def key_integrity_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Null, repeated and orphan keys of the four clean tables."""
    return profiling.key_integrity_report({name: _clean(spark, export_dir, name) for name in EXPORT_OF_TABLE})


def rejected_export_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store every export line that the load leaves out, with the reason; returns the lines' numbers."""
    return quarantine(spark, export_dir, job_root(spark, export_dir, "rejected_lines"))


# Planning


def assign_territories(spark: SparkSession, export_dir: str) -> DataFrame:
    """A fresh owning rep for every HCP, from its own region where possible."""
    return _assign_territories(_hcps(spark, export_dir), _reps(spark, export_dir), seed=SEED)


def realign_territories(spark: SparkSession, export_dir: str) -> DataFrame:
    """Owners that even out the call targets of each region's reps, moving as few HCPs as needed."""
    return _realign_territories(_hcps(spark, export_dir), _reps(spark, export_dir))


def set_quotas(spark: SparkSession, export_dir: str) -> DataFrame:
    """Quotas from panel TRx times a repeatable random factor, floored to hundreds."""
    return _set_quotas(_reps(spark, export_dir), _hcps(spark, export_dir), _rx(spark, export_dir), seed=SEED)


# Fault injection, for testing loaders


def inject_nulls(spark: SparkSession, export_dir: str) -> DataFrame:
    """The clean HCP table with 5% of non-id cells nulled."""
    return faults.inject_nulls(_hcps(spark, export_dir), 0.05, SEED, spare=("hcp_id",))


def corrupt_dates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Clean call dates rewritten as text, a tenth of them month-first."""
    calls = _calls(spark, export_dir)
    return faults.corrupt_dates(calls, "call_date", "call_date_text", 0.1, SEED).select(
        "call_id", "call_date", "call_date_text"
    )


def sample_exact(spark: SparkSession, export_dir: str) -> DataFrame:
    """Exactly 1000 clean calls (or all, if fewer), drawn repeatably."""
    return faults.sample_exact(_calls(spark, export_dir), 1000, SEED)


def inject_duplicates(spark: SparkSession, export_dir: str) -> DataFrame:
    """The clean reps plus exact copies of one in twenty of them."""
    return faults.inject_duplicates(_reps(spark, export_dir), SEED)


def shuffle_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """The clean rx rows with a repeatable random position."""
    return faults.shuffle_rows(_rx(spark, export_dir), SEED)


def dirty_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """The clean calls damaged like a CRM export and written as CSV; returns the written
    rows as read back from the CSV folder. Table `rows_written` beside it holds their count."""
    damaged = faults.dirty_export(_calls(spark, export_dir), SEED, date_col="call_date")
    root = claim_root(spark, job_root(spark, export_dir, "dirty_export"))
    path = table_path(root, "call_export.csv")
    written = write_csv(damaged.drop("position"), path)
    save_table(spark.range(1).select(F.lit(written).cast("long").alias("rows_written")), root, "rows_written")
    return spark.read.options(**CSV_OPTIONS).schema(
        "call_id string, rep_id string, hcp_id string, call_date string, channel string"
    ).csv(path)


def csv_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the clean calls as a CSV folder with a header; one row, rows_written."""
    path = table_path(claim_root(spark, job_root(spark, export_dir, "csv_export")), "call_export.csv")
    n = write_csv(_calls(spark, export_dir), path)
    return spark.range(1).select(F.lit(n).cast("long").alias("rows_written"))


# Loading


def etl_full_refresh(spark: SparkSession, export_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Replace the tables reps, hcps, calls and rx from the four exports.

    They are published in `tables_dir`, by default in a folder of the warehouse.
    """
    return refresh.etl_full_refresh(spark, export_dir, tables_dir or job_root(spark, export_dir, "tables"))


def regional_sales_review(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the exports as SQL tables reps, hcps, calls and rx of the current database; review sales per region from them."""
    database = spark.catalog.currentDatabase()
    refresh.etl_full_refresh(spark, export_dir, job_root(spark, export_dir, "named_tables"), database=database)
    # With its database, as a temporary view of the same name would come first.
    return incentives.regional_sales_review(*[spark.table(f"{database}.{name}") for name in ("reps", "hcps", "calls", "rx")])


def analysis_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Refresh the clean tables, then write the four analyses as tables."""
    tables = export_dir
    if not holds_tables(spark, export_dir):
        tables = job_root(spark, export_dir, "tables")
        refresh.etl_full_refresh(spark, export_dir, tables).collect()
    return refresh.analysis_report(spark, tables, job_root(spark, export_dir, "analysis"))


def incremental_calls_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load call_export batch by batch into the calls table; returns the table."""
    return refresh.incremental_calls_load(
        spark, read_export(spark, export_dir, "call_export"), job_root(spark, export_dir, "incremental")
    )


def batch_headlines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish the tables as of every export batch; one row of headline results per batch."""
    raw = read_exports(spark, export_dir)
    batch = ("exported_at",)
    cleaned = cleaning.clean_calls(raw["call_export"], also=batch), cleaning.clean_rx(raw["rx_export"], also=batch)
    tables = {"reps": cleaning.clean_reps(raw["rep_export"]), "hcps": cleaning.clean_hcps(raw["hcp_export"]), "calls": cleaned[0], "rx": cleaned[1]}
    stored = publish_tables(spark, job_root(spark, export_dir, "batch_rows"), tables)
    runs = raw["call_export"].select(*batch).union(raw["rx_export"].select(*batch))
    return headlines.batch_headlines(spark, stored, runs, job_root(spark, export_dir, "batch_tables"))


# Streaming


def stream_calls_ingest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream call_export into the clean calls table; returns the table."""
    stream = ingest.read_export_stream(spark, export_dir, "call_export")
    return ingest.ingest_calls(spark, stream, job_root(spark, export_dir, "stream_calls"))


def stream_rx_ingest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream rx_export into the clean rx table; returns the table."""
    stream = ingest.read_export_stream(spark, export_dir, "rx_export")
    return ingest.ingest_rx(spark, stream, job_root(spark, export_dir, "stream_rx"))


def stream_monthly_call_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Calls per HCP, month and channel, kept current from the call stream."""
    root = job_root(spark, export_dir, "stream_counts")
    stream = ingest.read_export_stream(spark, export_dir, "call_export")
    ingest.ingest_calls(spark, stream, root, count_deltas=True)
    return save_table(ingest.monthly_call_counts(spark, root), root, "monthly_call_counts")


def stream_channel_lift(spark: SparkSession, export_dir: str) -> DataFrame:
    """Channel lift kept current while calls and rx arrive as streams."""
    calls = ingest.read_export_stream(spark, export_dir, "call_export")
    rx = ingest.read_export_stream(spark, export_dir, "rx_export")
    return ingest.ingest_for_lift(spark, calls, rx, job_root(spark, export_dir, "stream_lift"))
