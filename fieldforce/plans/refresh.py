"""Loading: full refresh of the clean tables, incremental batch loads, and the
analysis report written from the loaded tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldforce.model import EXPORT_OF_TABLE, SCHEMAS
from fieldforce.operators.dedup import first_per_key
from fieldforce.plans import callplan, cleaning, incentives, rxtrends, segmentation
from fieldforce.sources.exports import read_exports
from fieldforce.sources.tables import claim_root, conform, load_tables, path_exists, publish_tables, same_place, table_path

CLEANERS = {
    "reps": cleaning.clean_reps,
    "hcps": cleaning.clean_hcps,
    "calls": cleaning.clean_calls,
    "rx": cleaning.clean_rx,
}


def etl_full_refresh(
    spark: SparkSession, export_dir: str, root: str, database: str | None = None, parallel: bool = True
) -> DataFrame:
    """Read the four exports as text, clean each and replace tables reps, hcps,
    calls and rx under `root`. Returns lines read and rows written per table.

    The tables replace the former ones together, once all four are written, so a load
    that stops halfway leaves the former tables and a rerun gives the same ones. The
    exports are never a target.
    """
    if same_place(export_dir, root):
        raise ValueError("the table root must differ from the export folder")
    raw = read_exports(spark, export_dir)
    clean = {name: conform(cleaner(raw[EXPORT_OF_TABLE[name]]), name) for name, cleaner in CLEANERS.items()}
    stored = publish_tables(spark, root, clean, database, parallel=parallel)
    rows = [
        raw[EXPORT_OF_TABLE[name]]
        .agg(F.count(F.lit(1)).alias("lines_read"))
        .crossJoin(table.agg(F.count(F.lit(1)).alias("rows_written")))
        .select(F.lit(name).alias("table_name"), "lines_read", "rows_written")
        for name, table in stored.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)


def analysis_report(spark: SparkSession, tables_root: str, out_root: str, parallel: bool = True) -> DataFrame:
    """Compute segmentation, call-plan gap, incentive payout and channel lift from the
    clean tables under `tables_root`, publish them together under `out_root` with the
    top five reps beside them, and return the row count of each analysis."""
    t = load_tables(spark, tables_root)
    payouts = incentives.incentive_payout(t["reps"], t["hcps"], t["rx"])
    analyses = {
        "hcp_segmentation": segmentation.hcp_segmentation(t["hcps"], t["rx"]),
        "call_plan_gap": callplan.call_plan_gap(t["hcps"], t["calls"]),
        "incentive_payout": payouts,
        "channel_lift": rxtrends.channel_lift(t["calls"], t["rx"]),
        "top_reps_by_attainment": incentives.top_reps_by_attainment(payouts),
    }
    written = publish_tables(spark, out_root, analyses, parallel=parallel)
    rows = [
        written[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("analysis"), "rows")
        for name in analyses
        if name != "top_reps_by_attainment"
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)


# Incremental loading, batch by batch.

LOADED = "loaded_batches"

Part = Callable[[DataFrame], DataFrame]


def load_first_lines(lines: DataFrame, root: str, table: str, typed_lines: Callable[..., DataFrame], table_rows: Part, earlier: Part, new: Part) -> None:
    """Load new lines, each with its `batch`, into `table` under `root`, first line per key.

    The first line per key (smallest `line_no`; null keys are one key) is kept only
    when no earlier batch had that key. It goes to a state table even when it is
    unusable, so a later line never revives the key; its typed row goes to `table`.
    `earlier` and `new` pick the rows of earlier and of new batches from either.
    Both tables are partitioned by batch and overwrite the new batches' partitions,
    so a rerun after a stop replaces them instead of adding to them.
    """
    spark = lines.sparkSession
    first = first_per_key(typed_lines(lines, also=("batch",)), ["__key"], ["line_no"])
    state_path = table_path(claim_root(spark, root), f"{table}_first_lines")
    if path_exists(spark, state_path):
        seen = earlier(spark.read.schema("__key long, batch long").parquet(state_path)).select(F.col("__key").alias("__seen"))
        first = first.join(seen, first["__key"].eqNullSafe(seen["__seen"]), "left_anti")

    def write(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)

    write(first, state_path)
    stored = new(spark.read.schema(first.schema).parquet(state_path))
    write(table_rows(stored, also=("batch",)), table_path(root, table))


TABLE_LINES = {
    "calls": (cleaning.typed_call_lines, cleaning.calls_from_first_lines),
    "rx": (cleaning.typed_rx_lines, cleaning.rx_from_first_lines),
}


def load_batch(lines: DataFrame, batch: int, root: str, table: str) -> DataFrame:
    """Load one numbered batch of lines into table `calls` or `rx`; returns the batch's new rows."""
    load_first_lines(
        lines.withColumn("batch", F.lit(batch).cast("long")), root, table, *TABLE_LINES[table], lambda t: t.where(F.col("batch") < batch), lambda t: t.where(F.col("batch") == batch)
    )
    return stored_rows(lines.sparkSession, root, table, batches=True).where(F.col("batch") == batch).drop("batch")


def incremental_calls_load(spark: SparkSession, call_export: DataFrame, root: str) -> DataFrame:
    """Load every not yet loaded batch of `call_export` in one pass, then return the calls table.

    The table then equals a full clean of all batches loaded so far, as the first
    line of a key lies in its earliest batch. An export without batch times is one
    batch. Batches are recorded in `loaded_batches` after their partitions are
    written, so a stopped run is repeated whole.
    """
    loaded_path = table_path(claim_root(spark, root), LOADED)

    def loaded() -> DataFrame:
        if not path_exists(spark, loaded_path):
            return spark.createDataFrame([], "batch long")
        return spark.read.schema("batch long").parquet(loaded_path).distinct()

    lines = call_export.withColumn("batch", F.coalesce(F.unix_micros("exported_at"), F.lit(0)))
    new = lines.join(loaded(), "batch", "left_anti")
    load_first_lines(new, root, "calls", *TABLE_LINES["calls"], lambda t: t.join(loaded(), "batch", "left_semi"), lambda t: t.join(loaded(), "batch", "left_anti"))
    new.select("batch").distinct().write.mode("append").parquet(loaded_path)
    return stored_rows(spark, root, "calls")


def stored_rows(spark: SparkSession, root: str, table: str, batches: bool = False) -> DataFrame:
    """A table loaded by batch, in its declared schema; with `batches` also each row's batch."""
    schema = StructType([*SCHEMAS[table].fields, StructField("batch", LongType())])
    rows = spark.read.schema(schema).parquet(table_path(root, table))
    return rows if batches else rows.drop("batch")


# The same results stated in DuckDB SQL over views named like the exports;
# the tests compare each job with its statement.
ETL_FULL_REFRESH_SQL = f"""WITH {cleaning.CLEAN_TABLES_CTES}
SELECT 'reps' AS table_name, (SELECT COUNT(*) FROM rep_export) AS lines_read, (SELECT COUNT(*) FROM reps) AS rows_written
UNION ALL SELECT 'hcps', (SELECT COUNT(*) FROM hcp_export), (SELECT COUNT(*) FROM hcps)
UNION ALL SELECT 'calls', (SELECT COUNT(*) FROM call_export), (SELECT COUNT(*) FROM calls)
UNION ALL SELECT 'rx', (SELECT COUNT(*) FROM rx_export), (SELECT COUNT(*) FROM rx)"""

CSV_EXPORT_SQL = f"WITH {cleaning.CLEAN_TABLES_CTES}\nSELECT COUNT(*) AS rows_written FROM calls"
