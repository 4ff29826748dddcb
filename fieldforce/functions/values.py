"""Reading text cells of a CRM export as typed values.

Every export column lands as text. These expressions decide which cells are
missing and turn number text into integers without a Python UDF, so they stay
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" (the usual CSV null markers), compared exactly.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Number text: an optional sign, digits and an optional fraction, nothing else.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the cell is null or one of the null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def present_text(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The text itself, or null when it is missing. Case and spaces are kept."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def number_text(c: Column | str) -> Column:
    """The text when it is number text, else null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c)


def number_value(c: Column | str) -> Column:
    """The number a text denotes, as a double, or null when it is not number text."""
    return number_text(c).cast("double")


def integer_value(c: Column | str) -> Column:
    """The number a text denotes, truncated toward zero, as a long.

    Works on the text so that ids above 2^53 stay exact and `41.0` equals `41`:
    the integer part is the text before the point. `-0.5` gives 0. Text too
    large for a long gives null.
    """
    return F.substring_index(number_text(c), ".", 1).try_cast("long")
