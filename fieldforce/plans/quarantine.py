"""Export lines that the load leaves out, kept with their text so that they can be repaired."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.functions.dates import parse_date
from fieldforce.functions.values import integer_value
from fieldforce.model import EXPORT_COLUMNS, EXPORT_OF_TABLE, PRIMARY_KEYS
from fieldforce.plans.cleaning import _sql_date, _sql_int
from fieldforce.plans.refresh import CLEANERS
from fieldforce.sources.exports import read_export
from fieldforce.sources.tables import publish_tables

#: The date without which a line gives no row.
NEEDED_DATES = {"call_export": "call_date", "rx_export": "month"}


def rejected_lines(export: DataFrame, name: str) -> DataFrame:
    """The lines of export `name` that give no row of its clean table, with `reason` and `first_line_no`.

    `first_line_no` is the first line with the same key; lines without a usable key share
    one. A first line is rejected for `no date` only. A later one is a `copy` if it equals
    the first in every export column, else `changed`, or has a `missing key`. Lines landed
    twice count once. First lines are found with one row per key and task; the join with
    all lines carries no order, so adaptive execution splits a key that many lines share.
    """
    text = list(EXPORT_COLUMNS[name])
    key = integer_value(PRIMARY_KEYS[next(t for t, e in EXPORT_OF_TABLE.items() if e == name)])
    lines = export.withColumns({"__missing": key.isNull(), "__key": F.coalesce(key, F.lit(0)), "__text": F.struct(*text)})
    keys = ["__missing", "__key"]
    firsts = lines.groupBy(*keys).agg(F.min("line_no").alias("first_line_no"), F.min_by("__text", "line_no").alias("__first_text"))
    date = NEEDED_DATES.get(name)
    undated = parse_date(date).isNull() if date else F.lit(False)
    reason = (
        F.when(F.col("line_no") == F.col("first_line_no"), F.when(undated, "no date"))
        .when(F.col("__missing"), "missing key")
        .when(F.col("__text").eqNullSafe(F.col("__first_text")), "copy")
        .otherwise("changed")
    )
    judged = lines.join(firsts, keys).withColumn("reason", reason)
    return judged.where(F.col("reason").isNotNull()).dropDuplicates(["line_no"]).select(*export.columns, "reason", "first_line_no")


def quarantine(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """Store the rejected lines of the four exports with all their columns under `root`, one table per export.

    The lines loaded and rejected must add up to the lines read; if they don't, nothing is
    published and a ValueError names the export. Returns all rejected lines by `table_name`.
    """
    tables = publish_tables(spark, root, {name: rejected_lines(read_export(spark, export_dir, name), name) for name in EXPORT_COLUMNS}, check=lambda stored: _reconcile(spark, export_dir, stored))
    parts = [df.select(F.lit(name).alias("table_name"), "line_no", "reason", "first_line_no") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _reconcile(spark: SparkSession, export_dir: str, rejected: dict[str, DataFrame]) -> None:
    def counted(table: str) -> tuple[str, int, int, int]:
        name = EXPORT_OF_TABLE[table]
        export = read_export(spark, export_dir, name)
        return name, export.select("line_no").distinct().count(), CLEANERS[table](export).count(), rejected[name].count()

    with ThreadPoolExecutor(len(CLEANERS)) as pool:
        for name, read, loaded, left_out in pool.map(counted, CLEANERS):
            if read != loaded + left_out:
                raise ValueError(f"{name}: {read} lines read, but {loaded} loaded and {left_out} rejected")


def _rejected_sql(name: str, key: str) -> str:
    columns, date = EXPORT_COLUMNS[name], NEEDED_DATES.get(name)
    undated = f"{_sql_date(date)} IS NULL" if date else "false"
    same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM f.{c}" for c in columns)
    return f"""
SELECT DISTINCT '{name}' AS table_name, l.line_no,
       CASE WHEN l.line_no = f.line_no THEN 'no date' WHEN l.k IS NULL THEN 'missing key' WHEN {same} THEN 'copy' ELSE 'changed' END AS reason,
       f.line_no AS first_line_no
FROM (SELECT *, {_sql_int(key)} AS k, {undated} AS undated FROM {name}) l
JOIN (SELECT *, {_sql_int(key)} AS k FROM {name} QUALIFY row_number() OVER (PARTITION BY {_sql_int(key)} ORDER BY line_no) = 1) f
  ON l.k IS NOT DISTINCT FROM f.k
WHERE l.line_no <> f.line_no OR l.undated"""


#: The same result in DuckDB SQL over views named like the exports; the tests compare both.
REJECTED_EXPORT_LINES_SQL = "\nUNION ALL".join(_rejected_sql(export, PRIMARY_KEYS[table]) for table, export in EXPORT_OF_TABLE.items())
