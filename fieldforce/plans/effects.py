"""What each call channel adds to TRx when the other channels and the month are held equal.

Plain lift credits a channel with everything that happens in its months. Here one
linear model explains the monthly TRx changes by a constant per calendar month and
one 0/1 term per channel, so channels used side by side share the change.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.dates import month_start
from fieldforce.plans.rxtrends import monthly_rx_change

CHANNELS = ("in-person", "virtual", "email")
OTHER = "other"


def eliminate(a: list[list[Fraction]]) -> tuple[list[list[Fraction]], list[int]]:
    """Reduced row echelon form of a symmetric matrix with a unit matrix beside it, and its pivot columns."""
    n = len(a)
    rows = [[*row, *(Fraction(i == j) for j in range(n))] for i, row in enumerate(a)]
    pivots: list[int] = []
    for column in range(n):
        at = len(pivots)
        found = next((i for i in range(at, n) if rows[i][column]), None)
        if found is None:
            continue
        rows[at], rows[found] = rows[found], rows[at]
        rows[at] = [value / rows[at][column] for value in rows[at]]
        for i in range(n):
            if i != at and rows[i][column]:
                factor = rows[i][column]
                rows[i] = [x - factor * y for x, y in zip(rows[i], rows[at])]
        pivots.append(column)
    return rows, pivots


def least_squares(groups: Sequence[tuple[int, list[int], list[int], list[list[int]], int, int]], terms: int) -> list[tuple[float | None, float | None]]:
    """(coefficient, standard error) per term of a regression with one constant per group.

    Takes the exact sums of each group: rows, terms, terms times response, terms times
    terms, response and its square. Sums stay fractions up to the last step, so whether
    the data determines a coefficient is decided exactly; if not, both values are null.
    """
    a = [[Fraction(0)] * terms for _ in range(terms)]
    b, squares = [Fraction(0)] * terms, Fraction(0)
    for n, x, xy, xx, y, yy in groups:
        for i in range(terms):
            b[i] += xy[i] - Fraction(x[i] * y, n)
            for j in range(terms):
                a[i][j] += xx[i][j] - Fraction(x[i] * x[j], n)
        squares += yy - Fraction(y * y, n)
    rows, pivots = eliminate(a)
    dependent = [j for j in range(terms) if j not in pivots]
    solved = {column: sum(rows[i][terms + j] * b[j] for j in range(terms)) for i, column in enumerate(pivots)}
    free = sum(n for n, *_ in groups) - len(groups) - len(pivots)
    spread = (squares - sum(solved[j] * b[j] for j in pivots)) / free if free else None
    fitted: list[tuple[float | None, float | None]] = [(None, None)] * terms
    for i, column in enumerate(pivots):
        if not any(rows[i][j] for j in dependent):
            # With the dependent terms left out, the unit matrix has turned into the inverse.
            error = None if spread is None else math.sqrt(spread * rows[i][terms + column])
            fitted[column] = (float(solved[column]), error)
    return fitted


def _whole(c: Column) -> Column:
    """A sum that stays exact beyond 64 bits."""
    return F.coalesce(F.sum(c.cast("decimal(19,0)")), F.lit(0).cast("decimal(38,0)"))


def channel_effects(calls: DataFrame, rx: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per channel, and `other` for all else: HCP-months with a call, effect on the TRx change and its standard error.

    A row of the model is an HCP-month with an earlier month to compare with. Spark adds
    up products of the terms; one row per calendar month comes to the driver, which
    solves for as many unknowns as there are channels.
    """
    spark = calls.sparkSession
    groups = [*channels, OTHER]
    flag = {f"x{i}": F.col("channel") == name for i, name in enumerate(channels)} | {f"x{len(channels)}": ~F.col("channel").isin(*channels)}
    called = calls.groupBy("hcp_id", month_start("call_date").alias("__month")).agg(*[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(x) for x, c in flag.items()])
    changes = monthly_rx_change(rx).where(F.col("prev_trx").isNotNull()).withColumn("__month", month_start("month"))
    x = {name: F.coalesce(F.col(name), F.lit(0)) for name in flag}
    rows = changes.join(called, ["hcp_id", "__month"], "left").select("__month", (F.col("trx") - F.col("prev_trx")).alias("y"), *[c.alias(name) for name, c in x.items()])
    names, y = list(flag), F.col("y")
    sums = rows.groupBy("__month").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col(i).cast("long")) for i in names]).alias("x"),
        F.array(*[_whole(F.when(F.col(i) == 1, y)) for i in names]).alias("xy"),
        F.array(*[F.array(*[F.sum((F.col(i) * F.col(j)).cast("long")) for j in names]) for i in names]).alias("xx"),
        _whole(y).alias("y"),
        F.coalesce(F.sum(y.cast("decimal(19,0)") * y.cast("decimal(19,0)")), F.lit(0)).alias("yy"),
    )
    months = [(r.n, r.x, [int(v) for v in r.xy], r.xx, int(r.y), int(r.yy)) for r in sums.collect()]
    fitted = least_squares(months, len(groups))
    counts = [sum(x[i] for _, x, *_ in months) for i in range(len(groups))]
    return spark.createDataFrame([(g, n, *f) for g, n, f in zip(groups, counts, fitted)], "channel string, hcp_months long, effect double, std_error double")
