"""The state of the business in one row, from the loaded tables, run by run."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.plans.callplan import call_counts, target_calls
from fieldforce.plans.effects import CHANNELS
from fieldforce.plans.incentives import quota_attainment
from fieldforce.plans.rxtrends import channel_lift
from fieldforce.plans.segmentation import hcp_segmentation, segment_labels
from fieldforce.sources.tables import conform, load_tables, publish_tables, save_table

#: Potential deciles whose HCPs matter most.
TOP_DECILES = 2
SCHEMA = "exported_at timestamp, grow_hcps long, top_under_served_pct double, min_attainment_pct double, max_attainment_pct double, best_channel string"


def headlines(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: HCPs to grow, the under-served share of the top deciles, the range of
    attainment and the channel with the highest lift; null where nothing is known."""
    reps, hcps, calls, rx = (tables[name] for name in ("reps", "hcps", "calls", "rx"))
    segments = segment_labels(hcp_segmentation(hcps, rx))
    per_hcp = segments.join(call_counts(calls), "hcp_id", "left")
    top = F.col("potential_decile") <= TOP_DECILES
    under_served = F.coalesce("call_count", F.lit(0)) < target_calls(F.col("potential_decile"))
    planning = per_hcp.agg(
        F.count_if(F.col("segment") == "grow").alias("grow_hcps"),
        F.try_divide(F.lit(100.0) * F.count_if(top & under_served), F.count_if(top)).alias("top_under_served_pct"),
    )
    # Attainment needs an HCP's total only, which the segmentation has stored.
    attainment = quota_attainment(reps, hcps, segments.select("hcp_id", F.col("total_trx").alias("trx"))).agg(F.min("attainment_pct").alias("min_attainment_pct"), F.max("attainment_pct").alias("max_attainment_pct"))
    place = F.array_position(F.array(*map(F.lit, CHANNELS)), F.col("channel"))
    lift = channel_lift(calls, rx).where(place > 0)
    best = lift.agg(F.max(F.struct("avg_trx_change_after_call", -place, "channel"))["channel"].alias("best_channel"))
    return planning.crossJoin(attainment).crossJoin(best)


def batch_headlines(spark: SparkSession, tables: dict[str, DataFrame], runs: DataFrame, root: str, side_by_side: int = 4) -> DataFrame:
    """Publish the tables under `root` as each run knew them, and return the headlines of every run.

    The rows of calls and rx carry the `exported_at` of the batch that brought them. A batch
    only adds rows, as an id keeps its first line, so a run publishes just the new rows and
    its tables are those brought so far. Analyses read the published tables; those of
    several runs go on side by side. The result is stored as table `headlines`.
    """
    times = [r.exported_at for r in runs.select("exported_at").distinct().orderBy("exported_at").collect()]  # one per batch
    batched = [name for name, t in tables.items() if "exported_at" in t.columns]
    found: list[Future] = []
    with ThreadPoolExecutor(side_by_side) as pool:
        for before, time in zip([None, *times], times):
            new = (F.col("exported_at") <= F.lit(time)) & ~F.coalesce(F.col("exported_at") <= F.lit(before), F.lit(False))
            known = {name: conform(t.where(new) if name in batched else t, name) for name, t in tables.items()}
            publish_tables(spark, root, known, added=batched if found else ())
            found.append(pool.submit(headlines(load_tables(spark, root)).first))
        rows = [(time, *result.result()) for time, result in zip(times, found, strict=True)]
    return save_table(spark.createDataFrame(rows, SCHEMA).coalesce(1), root, "headlines")
