"""Streaming ingest of call and rx exports into the clean tables.

Each micro-batch is handled by `foreachBatch`: first line per key against the
keys of all earlier micro-batches, typed rows into the batch's own partition.
The micro-batch id is the partition, and Spark replays an unfinished
micro-batch with the same id and the same files after a restart, so the
partition is overwritten rather than appended twice: no call is lost or
emitted twice across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.functions.dates import month_start

from fieldforce.model import export_schema
from fieldforce.plans import refresh, rxtrends
from fieldforce.sources.tables import claim_root, path_exists, table_path

COUNT_DELTAS = "call_count_deltas"


def read_export_stream(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """The files of export `name` landing in `folder` (`<name>*.parquet`, each a file
    or a folder of part files) as a stream of lines with the export schema. Files are taken oldest first, so
    lines arrive in export order when each batch lands as its own file."""
    reader = spark.readStream.schema(export_schema(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, every: str | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = _start(stream, handler, checkpoint, None)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _call_handler(spark: SparkSession, root: str, count_deltas: bool) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        new = refresh.load_batch(batch, epoch, root, "calls")
        if count_deltas:
            delta = new.groupBy("hcp_id", month_start("call_date").alias("month"), "channel").agg(
                F.count(F.lit(1)).alias("calls")
            )
            delta.withColumn("batch", F.lit(epoch)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch").parquet(table_path(root, COUNT_DELTAS))

    return handle


def ingest_calls(spark: SparkSession, stream: DataFrame, root: str, count_deltas: bool = False) -> DataFrame:
    """Run the call stream until it has read everything available; return table calls.

    With `count_deltas`, each micro-batch also writes the number of its new
    calls per (HCP, month, channel) into its partition of `call_count_deltas`;
    the counts are additive, so a late call updates its month whenever it
    arrives.
    """
    _run(stream, _call_handler(spark, root, count_deltas), table_path(claim_root(spark, root), "_checkpoint_calls"))
    return refresh.stored_rows(spark, root, "calls")


def start_calls_ingest(
    spark: SparkSession, stream: DataFrame, root: str, every: str = "1 minute", count_deltas: bool = False
):
    """Start the call ingest as a running service that looks for new files every
    `every`; returns the `StreamingQuery`. Table `calls` under `root` is the same
    as with `ingest_calls`, and a restart resumes from the checkpoint."""
    checkpoint = table_path(claim_root(spark, root), "_checkpoint_calls")
    return _start(stream, _call_handler(spark, root, count_deltas), checkpoint, every)


def ingest_rx(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the rx stream until it has read everything available; return table rx."""

    def handle(batch: DataFrame, epoch: int) -> None:
        refresh.load_batch(batch, epoch, root, "rx")

    _run(stream, handle, table_path(claim_root(spark, root), "_checkpoint_rx"))
    return refresh.stored_rows(spark, root, "rx")


def monthly_call_counts(spark: SparkSession, root: str) -> DataFrame:
    """Calls per (HCP, month, channel) from the stored per-batch deltas."""
    if not path_exists(spark, table_path(root, COUNT_DELTAS)):
        return spark.createDataFrame([], "hcp_id long, month date, channel string, calls long")
    return (
        spark.read.schema("hcp_id long, month date, channel string, calls long, batch long").parquet(table_path(root, COUNT_DELTAS))
        .groupBy("hcp_id", "month", "channel")
        .agg(F.sum("calls").cast("long").alias("calls"))
    )


LIFT_BUCKETS = 64
LIFT_PARTS = "lift_parts"
LIFT_PROGRESS = "lift_progress"


def _bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LIFT_BUCKETS))


def _batches(spark: SparkSession, path: str) -> set[int]:
    if not path_exists(spark, path):
        return set()
    return {r["batch"] for r in spark.read.schema("hcp_id long, batch long").parquet(path).select("batch").distinct().collect()}


def refresh_lift_parts(spark: SparkSession, root: str) -> None:
    """Recompute the lift contributions of HCPs touched by lines loaded since the
    last refresh.

    Contributions (sum of TRx change and matched months per HCP and channel)
    live in `lift_parts`, partitioned by a hash bucket of the HCP. A late rx
    month changes the previous value of the month after it, and a late call adds
    a call month, but only for its own HCP; so only the buckets of HCPs in new
    lines are recomputed and overwritten. Which batches are already reflected is
    recorded after the write, so a stop in between only repeats the work.
    Only batch ids and bucket numbers reach the driver.
    """
    calls_path, rx_path = table_path(root, "calls"), table_path(root, "rx")
    progress_path = table_path(root, LIFT_PROGRESS)
    done = set()
    if path_exists(spark, progress_path):
        done = {(r["stream"], r["batch"]) for r in spark.read.parquet(progress_path).collect()}
    new = {("calls", b) for b in _batches(spark, calls_path)} | {("rx", b) for b in _batches(spark, rx_path)}
    pending = sorted(new - done)
    if not pending:
        return
    touched = None
    for stream, path in (("calls", calls_path), ("rx", rx_path)):
        ids = [b for s_, b in pending if s_ == stream]
        if ids and path_exists(spark, path):
            part = spark.read.schema("hcp_id long, batch long").parquet(path).where(F.col("batch").isin(ids)).select(_bucket("hcp_id").alias("b"))
            touched = part if touched is None else touched.unionByName(part)
    buckets = [r["b"] for r in touched.distinct().collect()] if touched is not None else []
    if buckets:
        calls = refresh.stored_rows(spark, root, "calls").where(_bucket("hcp_id").isin(buckets))
        rx = refresh.stored_rows(spark, root, "rx").where(_bucket("hcp_id").isin(buckets))
        changes = rxtrends.monthly_rx_change(rx).where(F.col("prev_trx").isNotNull())
        parts = (
            rxtrends.call_months(calls)
            .join(changes, ["hcp_id", "month"])
            .groupBy("hcp_id", "channel")
            .agg(F.sum(F.col("trx") - F.col("prev_trx")).alias("change"), F.count(F.lit(1)).alias("months"))
            .withColumn("bucket", _bucket("hcp_id"))
        )
        parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
            table_path(root, LIFT_PARTS)
        )
    spark.createDataFrame(pending, "stream string, batch long").write.mode("append").parquet(progress_path)


def lift_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Channel lift from the stored per-HCP contributions: the mean change over all
    matched HCP-months, rounded to two places, highest first."""
    path = table_path(root, LIFT_PARTS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "channel string, avg_trx_change_after_call double")
    return (
        spark.read.schema("channel string, change long, months long").parquet(path)
        .groupBy("channel")
        .agg(F.round(F.sum("change") / F.sum("months"), 2).alias("avg_trx_change_after_call"))
        .orderBy(F.col("avg_trx_change_after_call").desc_nulls_last(), "channel")
    )


def ingest_for_lift(spark: SparkSession, calls: DataFrame, rx: DataFrame, root: str) -> DataFrame:
    """Ingest both streams, refresh the contributions of touched HCPs, and replace
    table `channel_lift`; returns it."""
    ingest_calls(spark, calls, root)
    ingest_rx(spark, rx, root)
    refresh_lift_parts(spark, root)
    lift_from_parts(spark, root).write.mode("overwrite").parquet(table_path(root, "channel_lift"))
    return spark.read.parquet(table_path(root, "channel_lift")).orderBy(
        F.col("avg_trx_change_after_call").desc_nulls_last(), "channel"
    )
