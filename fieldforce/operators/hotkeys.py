"""Joins and running sums in which one key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT, _PART, _BEFORE = "__salt", "__part", "__before"

#: Rows of one group that a task adds up in order.
PART_ROWS = 100_000


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], spread: Sequence[str], how: str = "inner", salts: int = 16) -> DataFrame:
    """Join on `on`, with the rows of each key of `big` spread over `salts` tasks.

    Rows are dealt by a hash of the columns `spread` of `big`; every row of `small`
    is repeated once per salt. `small` must be the smaller side by far. `how` is
    `inner`, `left`, `left_semi` or `left_anti`. Null keys match nothing.
    """
    dealt = big.withColumn(_SALT, F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    repeated = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [*on, _SALT], how).drop(_SALT)


def running_sum(df: DataFrame, group: Sequence[str], value: str, key: str, name: str, rows: Column, part_rows: int = PART_ROWS) -> DataFrame:
    """Add `name`, the sum of `value` over the rows of the same group that come before a row.

    The order is a fixed pseudorandom one: by a hash of the unique `key`, cut into parts
    that tasks add up side by side. `rows` is the number of rows in the row's group, so
    the parts of a group grow in number and not in size. Columns of `group` aren't null.
    """
    parts = F.floor(rows / F.lit(part_rows)) + F.lit(1)
    parted = df.withColumn(_PART, F.pmod(F.xxhash64(F.lit("part"), key), parts))
    within = F.sum(value).over(Window.partitionBy(*group, _PART).orderBy(F.xxhash64(key), key)) - F.col(value)
    sums = parted.groupBy(*group, _PART).agg(F.sum(value).alias("__sum"))
    before = sums.select(*group, _PART, (F.sum("__sum").over(Window.partitionBy(*group).orderBy(_PART)) - F.col("__sum")).alias(_BEFORE))
    return parted.withColumn(name, within).join(before, [*group, _PART]).withColumn(name, F.col(name) + F.col(_BEFORE)).drop(_PART, _BEFORE)
