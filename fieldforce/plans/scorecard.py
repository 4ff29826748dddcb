"""The rep scorecard: one line per rep across panel, calls, TRx and pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.plans.callplan import target_calls
from fieldforce.plans.incentives import incentive_payout
from fieldforce.plans.segmentation import potential_deciles


def rep_scorecard(reps: DataFrame, hcps: DataFrame, calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Per rep: panel HCPs, calls made, TRx, attainment, payout and under-served panel HCPs.

    Under-served follows the call plan rule, counting every call of the HCP by any rep.

    The call table is read and shuffled once: each call yields one keyed row for
    its rep and one for its HCP, and a single aggregation counts both, with
    map-side partial counts absorbing a hot account. The HCP counts meet the
    owned HCPs and their deciles in one full outer join on the same keys, and
    every row then credits one rep: the owner with a panel HCP, or the caller
    with its calls.
    """
    pay = incentive_payout(reps, hcps, rx).select("rep_id", "rep_name", "actual_trx", "attainment_pct", "payout_inr")
    keyed = calls.select(
        F.inline(
            F.array(
                F.struct(F.lit("rep").alias("__kind"), F.col("rep_id").alias("__id")),
                F.struct(F.lit("hcp").alias("__kind"), F.col("hcp_id").alias("__id")),
            )
        )
    )
    counts = keyed.groupBy("__kind", "__id").agg(F.count(F.lit(1)).alias("__n"))
    owned = (
        potential_deciles(hcps.select("hcp_id", "potential_score", "assigned_rep_id"))
        .where(F.col("assigned_rep_id").isNotNull())
        .select(F.lit("hcp").alias("__kind"), F.col("hcp_id").alias("__id"), "assigned_rep_id", "potential_decile")
    )
    zero = F.lit(0).cast("long")
    owner = F.col("assigned_rep_id").isNotNull()
    caller = F.col("__kind") == F.lit("rep")
    calls_of_hcp = F.coalesce(F.col("__n"), zero)
    per_rep = (
        owned.join(counts, ["__kind", "__id"], "full")
        .select(
            F.when(owner, F.col("assigned_rep_id")).when(caller, F.col("__id")).alias("rep_id"),
            F.when(owner, F.lit(1)).otherwise(F.lit(0)).alias("__panel"),
            (owner & (calls_of_hcp < target_calls(F.col("potential_decile")))).alias("__under"),
            F.when(caller, F.col("__n")).otherwise(zero).alias("__made"),
        )
        .where(F.col("rep_id").isNotNull())
        .groupBy("rep_id")
        .agg(
            F.sum("__panel").cast("long").alias("panel_hcps"),
            F.count_if("__under").alias("under_served_hcps"),
            F.sum("__made").alias("calls_made"),
        )
    )
    return pay.join(per_rep, "rep_id", "left").select(
        "rep_id",
        "rep_name",
        F.coalesce(F.col("panel_hcps"), zero).alias("panel_hcps"),
        F.coalesce(F.col("calls_made"), zero).alias("calls_made"),
        "actual_trx",
        "attainment_pct",
        "payout_inr",
        F.coalesce(F.col("under_served_hcps"), zero).alias("under_served_hcps"),
    )
