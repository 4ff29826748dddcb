"""Reading the landed CRM exports, every export column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.model import EXPORT_COLUMNS, export_schema
from fieldforce.sources.tables import path_exists


#: Standard CSV: quotes inside a quoted field are doubled, and it may hold line breaks.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of export `name` in `folder`: `<name>.parquet`, else `<name>.csv`, on whatever store holds it."""
    parquet, csv = (f"{folder.rstrip('/')}/{name}.{kind}" for kind in ("parquet", "csv"))
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def read_export(spark: SparkSession, folder: str, name: str, landing: str | None = None) -> DataFrame:
    """One raw export with its export columns as strings; `landing` names its file if that differs.

    Parquet landings are read as they are; a CSV export is read with a header and no
    type inference, so `41.0` and `NA` arrive as written. A CSV file has no landing
    columns: `line_no` is made from the file's place by name and the line's place in
    the file, so it follows file order with gaps, and there is no batch time.
    """
    if name not in EXPORT_COLUMNS:
        raise KeyError(f"unknown export {name!r}")
    path = export_path(spark, folder, landing or name)
    if not path.endswith(".csv"):
        return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in export_schema(name).fields])
    text = spark.read.options(**CSV_OPTIONS).csv(path)
    files = spark.createDataFrame([(file, i) for i, file in enumerate(sorted(text.inputFiles()))], "__file string, __place long")
    placed = text.withColumns({"__file": F.input_file_name(), "__line": F.monotonically_increasing_id()}).join(F.broadcast(files), "__file")
    # The low 33 bits count the rows of a task, which reads a file from start to end.
    made = {"line_no": F.shiftleft("__place", 33) + F.col("__line").bitwiseAND((1 << 33) - 1) + 1, "exported_at": F.lit(None).cast("timestamp")}
    return placed.withColumns(made).select(*[F.col(f.name).cast(f.dataType) for f in export_schema(name).fields])


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four exports of a folder, by export name."""
    return {name: read_export(spark, folder, name) for name in EXPORT_COLUMNS}
