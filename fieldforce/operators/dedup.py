"""Keeping the first row per key, in the order of the export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__first_rank"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    null_keys: str = "collapse",
    null_key_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows that come first, by `order_by`, among rows with equal keys.

    With `null_keys="collapse"` all rows whose key is null form one key, as a
    null-safe group. With `"keep"`, rows with a null key are deduplicated only
    against rows equal in every column of `null_key_columns` (nulls equal).

    The filter on `row_number() == 1` lets Spark plan a partial window group
    limit before the shuffle, so each map task sends at most one row per key:
    a key that holds a third of all rows still costs one row per task.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]

    def keep_first(part: Sequence[Column]) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(*order)
        return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)

    if null_keys == "collapse":
        return keep_first([F.col(k) for k in keys])
    if null_keys != "keep":
        raise ValueError(f"null_keys must be 'collapse' or 'keep', not {null_keys!r}")
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    cols = list(null_key_columns or df.columns)
    # One window over one read: a row with its key complete groups by the key,
    # a row lacking part of it by all of `cols`.
    by_key = [F.when(~any_null, F.col(k)) for k in keys]
    by_text = F.when(any_null, F.struct(*[F.col(c) for c in cols]))
    return keep_first([*by_key, by_text])
