"""The tiered incentive curve as one column expression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PayoutCurve:
    """Piecewise-linear pay in INR by quota attainment in percent.

    Below `floor_pct` nothing is paid; from `floor_pct` to `target_pct` pay rises
    linearly to `target_pay`; above target every further `stretch_pct` points add
    `stretch_pay`. There is no cap.
    """

    floor_pct: float = 80.0
    target_pct: float = 100.0
    target_pay: float = 50000.0
    stretch_pct: float = 100.0
    stretch_pay: float = 100000.0


DEFAULT_CURVE = PayoutCurve()


def payout(attainment: Column | str, curve: PayoutCurve = DEFAULT_CURVE) -> Column:
    """Payout for an attainment column; null attainment gives null."""
    p = F.col(attainment) if isinstance(attainment, str) else attainment
    ramp = (p - F.lit(curve.floor_pct)) / F.lit(curve.target_pct - curve.floor_pct) * F.lit(curve.target_pay)
    stretch = F.lit(curve.target_pay) + (p - F.lit(curve.target_pct)) / F.lit(curve.stretch_pct) * F.lit(
        curve.stretch_pay
    )
    return (
        F.when(p.isNull(), F.lit(None).cast("double"))
        .when(p < F.lit(curve.floor_pct), F.lit(0.0))
        .when(p <= F.lit(curve.target_pct), ramp)
        .otherwise(stretch)
    )
