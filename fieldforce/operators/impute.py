"""Statistics used to fill missing measures: the median of the known values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def median_of(df: DataFrame, value: Column | str, method: str = "exact", accuracy: int = 10000) -> Column:
    """The median of the non-null values of `value`, as a scalar subquery.

    The subquery runs once per query that uses the column, and a query that
    prunes the column never runs it, so a step that only needs the keys of a
    cleaned table pays nothing for its fill value.

    `exact` interpolates between the two middle values. Spark keeps one count
    per distinct value, which suits scores and quotas. `approx` uses
    `percentile_approx`, whose memory is fixed by `accuracy`, for columns with
    very many distinct values.
    """
    v = F.col(value) if isinstance(value, str) else value
    if method == "exact":
        stat = F.median(v)
    elif method == "approx":
        stat = F.percentile_approx(v, 0.5, accuracy).cast("double")
    else:
        raise ValueError(f"method must be 'exact' or 'approx', not {method!r}")
    return df.agg(stat.alias("median")).scalar()
