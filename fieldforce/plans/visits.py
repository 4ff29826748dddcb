"""A dated visit plan from the yearly call targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.operators.hotkeys import running_sum
from fieldforce.plans.callplan import target_calls
from fieldforce.plans.segmentation import potential_deciles


def _working_days(month: Column) -> Column:
    return F.filter(F.sequence(month, F.last_day(month)), lambda day: F.weekday(day) < 5)


def visit_calendar(hcps: DataFrame, year: int = 2027) -> DataFrame:
    """One row per planned visit: hcp_id, visit_no, rep_id and visit_date, a working day of `year`.

    An HCP is seen monthly, every second month or every half-year, always as far into that
    period. A rep's HCPs are numbered within each of these three rhythms, and the number
    alone gives the months and the place within them: the numbers alternate between odd and
    even months, and half-yearly visits fill up first the months that this leaves one short.
    So a rep's months differ by one visit at most. The visits of a month are laid evenly
    over its working days, those to monthly HCPs first and in the same order every month,
    which keeps them about a month apart. HCPs without an owner get no visits.
    """
    planned = potential_deciles(hcps.select("hcp_id", "potential_score", "assigned_rep_id")).where(F.col("assigned_rep_id").isNotNull())
    planned = planned.select("hcp_id", F.col("assigned_rep_id").alias("rep_id"), target_calls(F.col("potential_decile")).alias("target"))
    sizes = planned.groupBy("rep_id").agg(*[F.count_if(F.col("target") == n).alias(name) for n, name in ((12, "monthly"), (6, "second"), (2, "half"))])
    own = F.when(F.col("target") == 12, F.col("monthly")).when(F.col("target") == 6, F.col("second")).otherwise(F.col("half"))
    numbered = running_sum(planned.join(sizes, "rep_id").withColumn("one", F.lit(1)), ["rep_id", "target"], "one", "hcp_id", "number", own)

    n, month = F.col("number"), F.col("month")
    # Months with this parity lack a visit if the HCPs seen every second month are odd in number.
    short = F.col("second") % 2
    turn = n % 6
    within_half = F.when(turn < 3, 2 * turn + short).otherwise(2 * (turn - 3) + 1 - short)
    into = F.when(F.col("target") == 12, F.lit(0)).when(F.col("target") == 6, n % 2).otherwise(within_half)
    visits = numbered.withColumn("visit_no", F.explode(F.sequence(F.lit(1).cast("long"), F.col("target"))))
    visits = visits.withColumn("month", ((F.col("visit_no") - 1) * F.floor(12 / F.col("target")) + into).cast("int"))

    of_second = F.floor((F.col("second") - month % 2 + 1) / 2)
    turn_of_month = F.floor(month % 6 / 2) + F.when(month % 2 == short, 0).otherwise(3)
    of_half = F.floor((F.col("half") - turn_of_month + 5) / 6)
    place = (
        F.when(F.col("target") == 12, n)
        .when(F.col("target") == 6, F.col("monthly") + F.floor(n / 2))
        .otherwise(F.col("monthly") + of_second + F.floor(n / 6))
    )
    days = _working_days(F.make_date(F.lit(year), month + 1, F.lit(1)))
    placed = visits.withColumn("place", place).withColumn("visits", F.col("monthly") + of_second + of_half).withColumn("days", days)
    day = F.get("days", F.floor(F.col("place") * F.size("days") / F.col("visits")).cast("int"))
    return placed.select("hcp_id", "visit_no", "rep_id", day.alias("visit_date"))
