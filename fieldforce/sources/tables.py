"""The typed tables on shared storage: define, publish and read them.

A load writes its tables into a new version folder under a root and publishes them
with one small file, all at once. Until then, and after a load that stops halfway,
readers see the tables of the version before. Publishing replaces tables in full, so
a rerun is idempotent. Tables may also be registered in the session catalog.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.model import SCHEMAS
from fieldforce.session import full_path, source_tag, warehouse_root


def job_root(spark: SparkSession, export_dir: str, job: str) -> str:
    """Default folder for a job's tables: under the session warehouse, per source."""
    return f"{warehouse_root(spark)}/fieldforce/{source_tag(export_dir)}/{job}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


ROOT_MARKER = "_fieldforce_root"


def _fs_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the file system the session uses for it."""
    jpath, fs = _fs_path(spark, path)
    return fs.exists(jpath)


def claim_root(spark: SparkSession, root: str) -> str:
    """Make `root` a folder of fieldforce tables, or check that it already is.

    Replacing a table deletes what is stored at its path, so tables are only
    written under a root that carries the library's marker. A folder that
    already exists without the marker is never written into.
    """
    marker = table_path(root, ROOT_MARKER)
    if path_exists(spark, marker):
        return root
    jroot, fs = _fs_path(spark, root)
    if fs.exists(jroot) and len(fs.listStatus(jroot)) > 0:
        raise ValueError(f"{root} exists and holds no fieldforce tables; choose an empty or new folder")
    jmarker, _ = _fs_path(spark, marker)
    fs.mkdirs(jroot)
    fs.create(jmarker, True).close()
    return root


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a frame to the declared schema of table `name`."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


PUBLISHED = "_published"
#: Ends the folder name of rows that a version adds to a table of the versions before it.
ADDED = "_added"
#: Catalog property of the tables that this library registers; no others are changed.
OWN_PROPERTY = "fieldforce.version"


def versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the published versions under `root`, newest first.

    A table is read from the first one that holds it whole and from newer ones that add
    rows to it. Older ones stay for readers that are still at work.
    """
    jpath, fs = _fs_path(spark, table_path(root, PUBLISHED))
    if not fs.exists(jpath):
        return []
    names = sorted((f.getPath().getName() for f in fs.listStatus(jpath)), reverse=True)
    return [table_path(root, name.partition("-")[2]) for name in names]


def _check_names(spark: SparkSession, database: str, names: list[str]) -> None:
    """Refuse names that the catalog already gives to tables or views of others."""
    for name in names:
        if spark.catalog.tableExists(f"`{database}`.`{name}`"):
            if OWN_PROPERTY not in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}:
                raise ValueError(f"{database}.{name} exists and isn't a fieldforce table; choose another database")


def _register(spark: SparkSession, database: str, name: str, path: str, version: str) -> None:
    table = f"`{database}`.`{name}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}' TBLPROPERTIES ('{OWN_PROPERTY}' = '{version}')")
    # The name may still stand for an earlier version.
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{OWN_PROPERTY}' = '{version}')")
    spark.sql(f"REFRESH TABLE {table}")


def publish_tables(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    database: str | None = None,
    check: Callable[[dict[str, DataFrame]], None] | None = None,
    parallel: bool = True,
    added: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Write `tables` as a new version under `root`, then switch readers to all of them at once.

    `check` sees the written tables first; if it or a write fails, the new version is
    deleted and the former tables stay. With `database`, the catalog names follow. A
    name that belongs to a table of someone else is refused before anything is written.
    The writes are independent, so with `parallel` Spark runs their stages side by side.
    The rows of tables named in `added` join those published before, which aren't written
    again; a catalog name can't follow such a table.
    """
    if database and added:
        raise ValueError("tables in a database are replaced, not added to")
    claim_root(spark, root)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        _check_names(spark, database, list(tables))
    version = uuid.uuid4().hex
    folder = table_path(root, version)

    def write(name: str) -> DataFrame:
        path = table_path(folder, name + ADDED if name in added else name)
        tables[name].write.parquet(path)
        return spark.read.parquet(path)

    try:
        with ThreadPoolExecutor(len(tables) if parallel else 1) as pool:
            stored = dict(zip(tables, pool.map(write, tables)))
        if check:
            check(stored)
    except BaseException:
        jfolder, fs = _fs_path(spark, folder)
        fs.delete(jfolder, True)
        raise
    marks, fs = _fs_path(spark, table_path(root, PUBLISHED))
    latest = max((int(f.getPath().getName().partition("-")[0]) for f in fs.listStatus(marks)), default=0) if fs.exists(marks) else 0
    mark, _ = _fs_path(spark, table_path(root, f"{PUBLISHED}/{max(latest + 1, time.time_ns() // 1000):020d}-{version}"))
    fs.create(mark, False).close()
    if database:
        for name in tables:
            _register(spark, database, name, table_path(folder, name), version)
    return stored


def save_table(df: DataFrame, root: str, name: str, database: str | None = None) -> DataFrame:
    """Publish one table under `root` in place of the former one; returns the stored table."""
    return publish_tables(df.sparkSession, root, {name: df}, database)[name]


def define_tables(spark: SparkSession, root: str, database: str | None = None) -> None:
    """Publish the four clean tables empty with their declared types, in place of any."""
    publish_tables(spark, root, {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}, database)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` as published last under `root`."""
    parts: list[str] = []
    for folder in versions(spark, root):
        if path_exists(spark, table_path(folder, name)):
            return spark.read.parquet(table_path(folder, name), *parts)
        if path_exists(spark, table_path(folder, name + ADDED)):
            parts.append(table_path(folder, name + ADDED))
    raise ValueError(f"no table {name} has been published under {root}")


def load_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four clean tables stored under `root`."""
    return {name: load_table(spark, root, name) for name in SCHEMAS}


def holds_tables(spark: SparkSession, root: str) -> bool:
    """Whether `root` is a folder of tables that this library has published."""
    return path_exists(spark, table_path(root, PUBLISHED))


def same_place(a: str, b: str) -> bool:
    """Whether two paths name one folder; `file:` and no scheme mean the same."""
    return full_path(a) == full_path(b)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name, for ad-hoc SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
