"""Territory and quota planning over the clean tables.

Random choices are hashes of a seed and the row's key, so a plan is repeatable
and does not depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.draws import hash_order, uniform
from fieldforce.operators.hotkeys import running_sum, salted_join
from fieldforce.operators.ranking import with_global_rank
from fieldforce.plans.callplan import target_calls
from fieldforce.plans.segmentation import hcp_trx, potential_deciles
from fieldforce.session import reliable_checkpoint


def assign_territories(hcps: DataFrame, reps: DataFrame, seed: int = 42) -> DataFrame:
    """Give each HCP one rep of its own region, or any rep when none matches.

    Regions compare exactly, case and spaces included. Reps are numbered in one
    distributed rank ordered by (region, hash), so each region's reps take a
    contiguous block; an HCP then picks block position `hash mod size` by an
    equi-join. Both joins spread the HCPs of a key over many tasks, so neither a
    large region nor the only rep of one is gathered into one task. Panel sizes are
    not balanced; `realign_territories` does that. With no reps every owner is null.
    """
    rep_keys = reps.select("rep_id", "region").where(F.col("rep_id").isNotNull()).distinct()
    ranked = with_global_rank(
        rep_keys.withColumn("__h", hash_order(seed, "rep", "rep_id")),
        [F.col("region").asc_nulls_last(), F.col("__h"), F.col("rep_id")],
        rank_col="__rank",
        total_col="__total",
    )
    blocks = (
        ranked.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.min("__rank").alias("__first"), F.count(F.lit(1)).alias("__size"))
    )
    total = ranked.agg(F.count(F.lit(1)).alias("__all"))
    pick = hash_order(seed, "territory", "hcp_id")
    chosen = (
        salted_join(hcps.select("hcp_id", "region"), blocks, ["region"], ["hcp_id"], "left")
        .crossJoin(F.broadcast(total))
        .withColumn(
            "__rank",
            F.when(F.col("__size").isNotNull(), F.col("__first") + F.pmod(pick, F.col("__size"))).when(
                F.col("__all") > 0, F.pmod(pick, F.col("__all")) + F.lit(1)
            ),
        )
    )
    owners = ranked.select("__rank", F.col("rep_id").alias("assigned_rep_id"))
    return salted_join(chosen, owners, ["__rank"], ["hcp_id"], "left").select("hcp_id", "assigned_rep_id")


def set_quotas(
    reps: DataFrame,
    hcps: DataFrame,
    rx: DataFrame,
    seed: int = 42,
    factor_range: tuple[float, float] = (0.75, 1.30),
    no_panel_trx: int = 4000,
    step: int = 100,
) -> DataFrame:
    """Quota = panel TRx times a per-rep factor in `factor_range`, floored to `step`.

    Panel TRx sums the total TRx of the rep's assigned HCPs (0 for an HCP without
    rx); a rep with no assigned HCP uses `no_panel_trx`.
    """
    lo, hi = factor_range
    owned = hcps.where(F.col("assigned_rep_id").isNotNull()).select("hcp_id", "assigned_rep_id")
    panels = (
        owned.join(hcp_trx(rx), "hcp_id", "left")
        .groupBy(F.col("assigned_rep_id").alias("rep_id"))
        .agg(F.coalesce(F.sum("total_trx"), F.lit(0).cast("long")).alias("panel_trx"))
    )
    factor = F.lit(lo) + F.lit(hi - lo) * uniform(seed, "quota", "rep_id")
    return (
        reps.select("rep_id")
        .join(panels, "rep_id", "left")
        .withColumn("panel_trx", F.coalesce(F.col("panel_trx"), F.lit(no_panel_trx).cast("long")))
        .withColumn(
            "quarterly_quota",
            (F.floor(F.col("panel_trx") * factor / F.lit(step)) * F.lit(step)).cast("long"),
        )
    )


def realign_territories(hcps: DataFrame, reps: DataFrame) -> DataFrame:
    """Even out the yearly call targets that the reps of each region work through.

    A rep's workload is the sum of `target_calls` over its HCPs of its own region. Reps at
    or below the region's mean keep them all. The others keep HCPs up to the mean; the
    rest, and HCPs without an owner in their region, fill what each rep lacks. Laid end to
    end, these HCPs and the reps' gaps cover the same length, and an HCP goes to the gap in
    which it starts, so every workload ends within one HCP's calls of the mean. HCPs
    without a region, or in one without reps, keep their owner.

    Workloads are multiplied by the region's number of reps, which keeps the mean whole.
    """
    planned = potential_deciles(hcps.select("hcp_id", "region", "potential_score", "assigned_rep_id")).select(
        "hcp_id", "region", F.col("assigned_rep_id").alias("old_rep_id"), target_calls(F.col("potential_decile")).alias("target_calls")
    )
    staff = reps.where(F.col("rep_id").isNotNull() & F.col("region").isNotNull()).select("region", "rep_id").distinct()
    totals = planned.groupBy("region").agg(F.sum("target_calls").alias("total"), F.count(F.lit(1)).alias("region_hcps"))
    regions = staff.groupBy("region").agg(F.count(F.lit(1)).alias("reps")).join(totals, "region")
    panels = planned.groupBy("region", F.col("old_rep_id").alias("rep_id")).agg(F.sum("target_calls").alias("load"), F.count(F.lit(1)).alias("panel_hcps"))
    loads = reliable_checkpoint(salted_join(staff.join(panels, ["region", "rep_id"], "left"), regions, ["region"], ["rep_id"]))
    above = F.coalesce(F.col("load") * F.col("reps") > F.col("total"), F.lit(False))

    placed = salted_join(planned, regions, ["region"], ["hcp_id"], "left")
    owners = loads.where(F.col("load").isNotNull()).select("region", F.col("rep_id").alias("old_rep_id"), above.alias("above"), "panel_hcps")
    owned = reliable_checkpoint(salted_join(placed, owners, ["region", "old_rep_id"], ["hcp_id"], "left"))
    crowded = running_sum(owned.where("above"), ["region", "old_rep_id"], "target_calls", "hcp_id", "before", F.col("panel_hcps"))
    fits = (F.col("before") + F.col("target_calls")) * F.col("reps") <= F.col("total")
    columns = ["hcp_id", "region", "old_rep_id", "target_calls", "reps", "region_hcps"]
    kept = crowded.where(fits).select(*columns)
    free = reliable_checkpoint(crowded.where(~fits).select(*columns).unionByName(owned.where("reps IS NOT NULL AND above IS NULL").select(*columns)))

    # What each rep lacks, as stretches of the region's line of free HCPs.
    kept_load = kept.groupBy("region", F.col("old_rep_id").alias("rep_id")).agg(F.sum("target_calls").alias("kept"))
    held = F.when(above, F.coalesce("kept", F.lit(0))).otherwise(F.coalesce("load", F.lit(0)))
    gaps = loads.join(kept_load, ["region", "rep_id"], "left").withColumn("gap", F.col("total") - held * F.col("reps"))
    stretches = running_sum(gaps, ["region"], "gap", "rep_id", "start", F.col("reps")).where("gap > 0")
    # Both sides meet in cells as long as a few HCPs.
    cell = F.col("reps") * F.lit(64)
    last = F.col("start") + F.col("gap") - 1
    cells = F.explode(F.sequence(F.floor(F.col("start") / cell), F.floor(last / cell))).alias("cell")
    stretches = stretches.select("region", F.col("rep_id").alias("new_rep_id"), "start", last.alias("last"), cells)
    line = running_sum(free, ["region"], "target_calls", "hcp_id", "before", F.col("region_hcps")).withColumn("at", F.col("before") * F.col("reps"))
    moved = line.withColumn("cell", F.floor(F.col("at") / cell)).join(stretches, ["region", "cell"]).where("at BETWEEN start AND last")
    result = ["hcp_id", "old_rep_id", "new_rep_id", "target_calls"]
    stay = owned.where("reps IS NULL OR NOT above").select(*columns).unionByName(kept).withColumn("new_rep_id", F.col("old_rep_id"))
    return stay.select(*result).unionByName(moved.select(*result))
