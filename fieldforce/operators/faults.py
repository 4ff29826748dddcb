"""Repeatable damage to a clean table, to test a loader against CRM dirt.

Every draw hashes a seed, a purpose and the row's content, so the same seed and
input give the same rows however the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.draws import hash_order, uniform
from fieldforce.operators.ranking import with_global_rank
from fieldforce.session import reliable_checkpoint


def _row_cols(df: DataFrame) -> list:
    return [F.col(c) for c in df.columns]


def inject_nulls(df: DataFrame, rate: float = 0.05, seed: int = 42, spare: Sequence[str] = ()) -> DataFrame:
    """Null each cell with chance `rate`, independently per column, except in `spare`."""
    row = _row_cols(df)
    return df.select(
        *[
            F.col(c) if c in spare else F.when(uniform(seed, f"null:{c}", *row) >= F.lit(rate), F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def corrupt_dates(
    df: DataFrame, date_col: str, out_col: str, rate: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add `out_col`, the date as month-first `MM/dd/yyyy` text with chance `rate`,
    else ISO `yyyy-MM-dd`. A null date stays null."""
    d = F.col(date_col)
    us = uniform(seed, f"us-date:{date_col}", *_row_cols(df)) < F.lit(rate)
    return df.withColumn(
        out_col,
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(us, F.date_format(d, "MM/dd/yyyy"))
        .otherwise(F.date_format(d, "yyyy-MM-dd")),
    )


def _draw_order(df: DataFrame, seed: int, salt: str) -> list:
    return [hash_order(seed, salt, *_row_cols(df))] + [F.col(c).asc_nulls_first() for c in df.columns]


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely.

    Rows are ordered by a hash of seed and content; the first n are kept, so every
    task holds n rows at most.
    """
    return df.orderBy(*_draw_order(df, seed, "sample")).limit(n)


def _sample_share(df: DataFrame, n: int, seed: int) -> DataFrame:
    """The same draw by a distributed rank, for samples that grow with the table."""
    ranked = with_global_rank(df, _draw_order(df, seed, "sample"), rank_col="__draw")
    return ranked.where(F.col("__draw") <= F.lit(n)).drop("__draw")


def inject_duplicates(df: DataFrame, seed: int = 42, share: int = 20, min_rows: int = 10) -> DataFrame:
    """All rows plus exact copies of max(1, n div `share`) distinct rows when n > `min_rows`."""
    n = df.count()
    if n <= min_rows:
        return df
    copies = _sample_share(df.distinct(), max(1, n // share), seed)
    return df.unionByName(copies)


def shuffle_rows(df: DataFrame, seed: int = 42, position_col: str = "position") -> DataFrame:
    """The rows with `position` 1..n in an order fixed by seed and content."""
    ranked = with_global_rank(df, _draw_order(df, seed, "shuffle"), rank_col=position_col)
    return ranked.select(position_col, *df.columns)


def dirty_export(
    df: DataFrame,
    seed: int = 42,
    null_rate: float = 0.05,
    us_date_rate: float = 0.1,
    date_col: str | None = None,
    spare: Sequence[str] = ("hcp_id", "rep_id"),
) -> DataFrame:
    """Damage a clean table the way CRM exports decay, as export text.

    In order: each cell outside `spare` is nulled with chance `null_rate`; each
    remaining date is written month-first with chance `us_date_rate`, else ISO;
    when there are more than 10 rows, max(1, n div 20) distinct damaged rows are
    appended again; then the rows are shuffled. The result has a `position` column
    giving the shuffled order and comes in that order.

    The damaged rows are checkpointed, so the input is computed once although the
    number of copies depends on its size.
    """
    damaged = inject_nulls(df, null_rate, seed, spare)
    if date_col:
        damaged = corrupt_dates(damaged, date_col, "__date_text", us_date_rate, seed).withColumn(
            date_col, F.col("__date_text")
        ).drop("__date_text")
    text = damaged.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    return shuffle_rows(inject_duplicates(reliable_checkpoint(text), seed), seed)
