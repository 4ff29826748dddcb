"""Writing tables as CSV folders with a header, counting rows as they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def export_text(df: DataFrame) -> DataFrame:
    """Columns as export text: dates ISO, integers without a fraction, nulls kept."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> int:
    """Replace the CSV folder at `path` with `df` and return the data lines written.

    Nulls become empty fields and spaces around values are kept, so a read with
    the export rules gives the same rows back. The count is an observed metric
    of the write itself, so the data is computed once.
    """
    seen = Observation("csv_rows")
    observed = export_text(df).observe(seen, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(seen.get["rows"])
