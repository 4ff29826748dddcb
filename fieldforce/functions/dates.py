"""Parsing the mixed date texts that CRM users type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date forms, tried in this order; the first that fits wins. Month-first
# precedes day-first, so 06/08/2025 is 8 June and 13/01/2025 is 13 January.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "yyyy-M-d H:mm[:ss]", "MMM d yyyy")


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """The day a text denotes under the first fitting form, else null.

    `try_to_date` gives null for impossible days such as 02/30/2025 instead of
    failing under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
