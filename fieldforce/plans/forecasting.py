"""Forecasts of prescriptions per HCP."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.dates import month_start

#: Weight of a month against the one after it.
FADE = 0.9
#: The quarter to test the forecast on, and the one to come.
QUARTERS = (dt.date(2025, 10, 1), dt.date(2026, 1, 1))


def hcp_trx_forecast(hcps: DataFrame, rx: DataFrame, quarters: Sequence[dt.date] = QUARTERS, fade: float = FADE) -> DataFrame:
    """Per HCP and quarter: the TRx to expect from the months before it, and the actual TRx.

    The forecast is three times the mean of the HCP's recorded months, in which recent
    months weigh more. Months without rx rows are gaps in the exports rather than months
    without prescriptions, so they don't count. An HCP without earlier rx gets 0. actual_trx
    is 0 for an HCP without rx in the quarter, and null in the last quarter, the one to come.
    """
    monthly = rx.groupBy("hcp_id", month_start("month").alias("month")).agg(F.sum("trx").alias("trx"))

    def forecast(start: dt.date) -> DataFrame:
        quarter = F.lit(start)
        weight = F.pow(F.lit(fade), F.months_between(quarter, F.col("month")))
        earlier, within = F.col("month") < quarter, (F.col("month") >= quarter) & (F.col("month") < F.add_months(quarter, 3))
        mean = F.try_divide(F.sum(F.when(earlier, weight * F.col("trx"))), F.sum(F.when(earlier, weight)))
        per_hcp = monthly.groupBy("hcp_id").agg((3 * mean).alias("forecast"), F.sum(F.when(within, F.col("trx"))).alias("actual"))
        return hcps.select("hcp_id").join(per_hcp, "hcp_id", "left").select(
            "hcp_id",
            quarter.alias("quarter_start"),
            F.coalesce("forecast", F.lit(0.0)).alias("forecast_trx"),
            F.when(F.lit(start != quarters[-1]), F.coalesce("actual", F.lit(0))).cast("long").alias("actual_trx"),
        )

    return reduce(DataFrame.union, [forecast(start) for start in quarters])
