"""Exact global ranks and equal-count buckets without a single-partition window.

`ntile` over a window with no partition key moves every row to one task. Here
the rows are range-partitioned on the sort key, numbered inside each partition,
and shifted by the row counts of the partitions before them. Only one row per
partition travels to the driver side of the plan, as a broadcast of offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.session import reliable_checkpoint

_TAG = "__row_tag"
_PART = "__part"
_OFFSET = "__offset"
_TOTAL = "__total"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _order(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in the total order `order_by`.

    `order_by` must be a total order (end it with a unique key). The ranked rows
    are checkpointed so that the partition counts and the row numbers come from
    the same materialised rows. `partitions` fixes the number of ranges; by
    default it follows `spark.sql.shuffle.partitions` and adaptive execution.
    """
    order = _order(order_by)
    # Without a fixed count, adaptive execution may merge neighbouring ranges,
    # which keeps them in order; a small input then makes a few partitions.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn(_TAG, F.monotonically_increasing_id())
    )
    tagged = reliable_checkpoint(tagged)
    part = F.shiftright(F.col(_TAG), _ROW_BITS)
    pos = F.col(_TAG).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range partition: a bounded, tiny table.
    offsets = sizes.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias(_OFFSET),
        F.sum("__n").over(Window.partitionBy()).alias(_TOTAL),
    )
    ranked = tagged.join(F.broadcast(offsets), part == F.col(_PART)).withColumn(
        rank_col, F.col(_OFFSET) + pos + F.lit(1)
    )
    if total_col:
        ranked = ranked.withColumnRenamed(_TOTAL, total_col)
    return ranked.drop(_TAG, _PART, _OFFSET, _TOTAL, "__n")


def bucket_of_rank(rank: Column, total: Column, buckets: int) -> Column:
    """The ntile bucket of a 1-based rank among `total` rows.

    Buckets differ in size by at most one and the larger ones come first; with
    fewer rows than buckets, row r is bucket r.
    """
    n = F.lit(buckets)
    q = F.floor(total / n).cast("long")
    m = total - q * n
    big = m * (q + F.lit(1))
    first = F.floor((rank - F.lit(1)) / (q + F.lit(1))).cast("long") + F.lit(1)
    rest = m + F.floor((rank - F.lit(1) - big) / F.greatest(q, F.lit(1))).cast("long") + F.lit(1)
    return F.when(rank <= big, first).otherwise(rest)


def with_ntile(
    df: DataFrame,
    order_by: Sequence[Column | str],
    buckets: int,
    name: str,
    method: str = "distributed",
) -> DataFrame:
    """Add `name`, the equal-count bucket 1..`buckets` of each row in `order_by`.

    `method="window"` uses Spark's own `ntile` over one unpartitioned window, for
    inputs small enough for a single task.
    """
    order = _order(order_by)
    if method == "window":
        return df.withColumn(name, F.ntile(buckets).over(Window.orderBy(*order)).cast("long"))
    if method != "distributed":
        raise ValueError(f"method must be 'distributed' or 'window', not {method!r}")
    ranked = with_global_rank(df, order, rank_col="__rank", total_col="__rows")
    return ranked.withColumn(
        name, bucket_of_rank(F.col("__rank"), F.col("__rows"), buckets)
    ).drop("__rank", "__rows")
