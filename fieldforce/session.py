"""Session helpers: building a session for local runs and finding shared folders."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """A local session configured like the cluster: UTC, AQE on, no UI.

    Local runs work on small exports, so adaptive execution may merge shuffle
    partitions only down to 256 KB instead of 1 MB, which keeps every core busy
    on the small shuffles of a sample.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fieldforce")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256KB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, which driver and executors share.

    A session takes it from `spark.checkpoint.dir`. Only a local session without one
    gets a new temporary folder; on a cluster executors could not reach it.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not context.master.split("[")[0] == "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="fieldforce-checkpoints-"))
    return context.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where two later steps must see exactly the same rows, for example the
    sampled bounds of a range partitioning; a lost executor then rereads the
    checkpoint instead of recomputing different rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession) -> str:
    """The session's table folder, `spark.sql.warehouse.dir`."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def full_path(path: str) -> str:
    """A path that doesn't depend on the working directory; one with a scheme is taken as it is."""
    path = re.sub("^file:/+", "/", path)
    return path.rstrip("/") if re.match("[a-zA-Z][a-zA-Z0-9+.-]*:", path) else os.path.abspath(path)


def source_tag(path: str) -> str:
    """A short stable name for a source folder and library version, so that job
    state is resumed only by the same code over the same source."""
    from fieldforce import __version__

    return hashlib.sha1(f"{full_path(path)}|{__version__}".encode()).hexdigest()[:12]
