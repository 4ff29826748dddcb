"""Turning raw exports into the four typed tables.

Rules shared by all four:

* A cell is missing when it is null, empty or a null token (`NA`, `None`, ...).
  Number columns also treat text that is not a plain number (`abc`, `45,000`)
  as missing.
* Ids are the integers their text denotes, so `41.0` and `41` are one key.
* Per key the line with the smallest `line_no` wins, before any other step. All
  lines without a usable key count as one key. Duplicates therefore never weight
  a median, and a key whose first line is unusable stays lost.
* Measures are truncated toward zero after filling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.dates import DATE_FORMATS, parse_date
from fieldforce.functions.values import integer_value, number_value, present_text
from fieldforce.operators.dedup import first_per_key
from fieldforce.operators.impute import median_of
from fieldforce.model import EXPORT_COLUMNS

_ORDER = ["line_no"]


def _first_lines(typed: DataFrame, null_keys: str = "collapse", text_cols: list[str] | None = None) -> DataFrame:
    """First line per `__key` of already typed lines.

    Typing is row-wise, so doing it before the dedup gives the same rows while
    the shuffle carries longs and dates instead of text.
    """
    return first_per_key(typed, ["__key"], _ORDER, null_keys=null_keys, null_key_columns=text_cols)


def _with_median(df: DataFrame, value: Column, method: str, accuracy: int) -> DataFrame:
    return df.withColumn("median", median_of(df, value, method, accuracy))


def clean_reps(raw: DataFrame, median_method: str = "exact") -> DataFrame:
    """One row per rep; a missing quota becomes the median of the known quotas."""
    typed = raw.select(
        "line_no",
        integer_value("rep_id").alias("__key"),
        present_text("rep_name").alias("rep_name"),
        present_text("region").alias("region"),
        integer_value("quarterly_quota").alias("__quota"),
        number_value("quarterly_quota").alias("__quota_value"),
    )
    filled = _with_median(_first_lines(typed), F.col("__quota_value"), median_method, 10000)
    return filled.select(
        F.col("__key").alias("rep_id"),
        "rep_name",
        "region",
        F.coalesce(F.col("__quota"), F.col("median").cast("long")).alias("quarterly_quota"),
    )


def clean_hcps(raw: DataFrame, median_method: str = "exact", accuracy: int = 10000) -> DataFrame:
    """One row per HCP; score median-filled, missing specialty labelled `Unknown`.

    `median_method="approx"` fills with `percentile_approx` for very large tables.
    """
    typed = raw.select(
        "line_no",
        integer_value("hcp_id").alias("__key"),
        F.coalesce(present_text("specialty"), F.lit("Unknown")).alias("specialty"),
        present_text("region").alias("region"),
        integer_value("potential_score").alias("__score"),
        number_value("potential_score").alias("__score_value"),
        integer_value("assigned_rep_id").alias("assigned_rep_id"),
    )
    filled = _with_median(_first_lines(typed), F.col("__score_value"), median_method, accuracy)
    return filled.select(
        F.col("__key").alias("hcp_id"),
        "specialty",
        "region",
        F.coalesce(F.col("__score"), F.col("median").cast("long")).alias("potential_score"),
        "assigned_rep_id",
    )


def typed_call_lines(raw: DataFrame, formats: tuple[str, ...] = DATE_FORMATS, keep_text: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Call lines with typed columns, `__key` (the call id), `line_no` and the columns `also`.

    With `keep_text` the export text is kept too, for dedup of lines without an id.
    """
    text = [F.col(c).alias(f"__text_{c}") for c in EXPORT_COLUMNS["call_export"]] if keep_text else []
    return raw.select(
        "line_no",
        integer_value("call_id").alias("__key"),
        integer_value("rep_id").alias("rep_id"),
        integer_value("hcp_id").alias("hcp_id"),
        parse_date("call_date", formats).alias("call_date"),
        F.coalesce(present_text("channel"), F.lit("unknown")).alias("channel"),
        *text,
        *also,
    )


def calls_from_first_lines(first: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The calls table from first lines per call id: undated calls dropped."""
    return first.where(F.col("call_date").isNotNull()).select(
        F.col("__key").alias("call_id"), "rep_id", "hcp_id", "call_date", "channel", *also
    )


def clean_calls(raw: DataFrame, null_keys: str = "collapse", formats: tuple[str, ...] = DATE_FORMATS, also: tuple[str, ...] = ()) -> DataFrame:
    """First line per call id, dates parsed, undated calls dropped.

    `null_keys="keep"` keeps distinct lines that lack an id instead of
    collapsing them into one; only lines equal in every export text are dropped.
    `also` names landing columns to keep.
    """
    keep = null_keys == "keep"
    typed = typed_call_lines(raw, formats, keep_text=keep, also=also)
    text_cols = [f"__text_{c}" for c in EXPORT_COLUMNS["call_export"]] if keep else None
    return calls_from_first_lines(_first_lines(typed, null_keys, text_cols), also)


def typed_rx_lines(raw: DataFrame, formats: tuple[str, ...] = DATE_FORMATS, also: tuple[str, ...] = ()) -> DataFrame:
    """Rx lines with typed columns, `__key` (the rx id), `line_no` and the columns `also`."""
    return raw.select(
        "line_no",
        integer_value("rx_id").alias("__key"),
        integer_value("hcp_id").alias("hcp_id"),
        present_text("product").alias("product"),
        parse_date("month", formats).alias("month"),
        F.coalesce(integer_value("trx"), F.lit(0).cast("long")).alias("trx"),
        F.coalesce(integer_value("nrx"), F.lit(0).cast("long")).alias("nrx"),
        *also,
    )


def rx_from_first_lines(first: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The rx table from first lines per rx id: rows with no month dropped."""
    return first.where(F.col("month").isNotNull()).select(
        F.col("__key").alias("rx_id"), "hcp_id", "product", "month", "trx", "nrx", *also
    )


def clean_rx(raw: DataFrame, formats: tuple[str, ...] = DATE_FORMATS, also: tuple[str, ...] = ()) -> DataFrame:
    """First line per rx id, month parsed as stored, counts zero-filled.

    The month is the parsed day and is not moved to the first of the month. `also`
    names landing columns to keep, such as the batch that brought the row.
    """
    return rx_from_first_lines(_first_lines(typed_rx_lines(raw, formats, also)), also)


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four typed tables from the four raw exports."""
    return {
        "reps": clean_reps(raw["rep_export"]),
        "hcps": clean_hcps(raw["hcp_export"]),
        "calls": clean_calls(raw["call_export"]),
        "rx": clean_rx(raw["rx_export"]),
    }


# DuckDB statement of the cleaning rules over views named like the exports. The
# analyses' DuckDB statements start from these common table expressions.
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')"


def _sql_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN {_MISSING} THEN NULL ELSE {c} END"


def _sql_int(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _sql_num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"


def _sql_date(c: str) -> str:
    forms = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S", "%b %d %Y"]
    return "CAST(COALESCE(" + ", ".join(f"try_strptime({c}, '{f}')" for f in forms) + ") AS DATE)"


CLEAN_TABLES_CTES = f"""
rep_first AS (
    SELECT *, {_sql_int('rep_id')} AS k FROM rep_export
    QUALIFY row_number() OVER (PARTITION BY {_sql_int('rep_id')} ORDER BY line_no) = 1
),
reps AS (
    SELECT k AS rep_id, {_sql_text('rep_name')} AS rep_name, {_sql_text('region')} AS region,
           COALESCE({_sql_int('quarterly_quota')},
                    CAST(trunc((SELECT median({_sql_num('quarterly_quota')}) FROM rep_first)) AS BIGINT))
               AS quarterly_quota
    FROM rep_first
),
hcp_first AS (
    SELECT *, {_sql_int('hcp_id')} AS k FROM hcp_export
    QUALIFY row_number() OVER (PARTITION BY {_sql_int('hcp_id')} ORDER BY line_no) = 1
),
hcps AS (
    SELECT k AS hcp_id, COALESCE({_sql_text('specialty')}, 'Unknown') AS specialty,
           {_sql_text('region')} AS region,
           COALESCE({_sql_int('potential_score')},
                    CAST(trunc((SELECT median({_sql_num('potential_score')}) FROM hcp_first)) AS BIGINT))
               AS potential_score,
           {_sql_int('assigned_rep_id')} AS assigned_rep_id
    FROM hcp_first
),
call_first AS (
    SELECT *, {_sql_int('call_id')} AS k FROM call_export
    QUALIFY row_number() OVER (PARTITION BY {_sql_int('call_id')} ORDER BY line_no) = 1
),
calls AS (
    SELECT k AS call_id, {_sql_int('rep_id')} AS rep_id, {_sql_int('hcp_id')} AS hcp_id,
           {_sql_date('call_date')} AS call_date,
           COALESCE({_sql_text('channel')}, 'unknown') AS channel
    FROM call_first WHERE {_sql_date('call_date')} IS NOT NULL
),
rx_first AS (
    SELECT *, {_sql_int('rx_id')} AS k FROM rx_export
    QUALIFY row_number() OVER (PARTITION BY {_sql_int('rx_id')} ORDER BY line_no) = 1
),
rx AS (
    SELECT k AS rx_id, {_sql_int('hcp_id')} AS hcp_id, {_sql_text('product')} AS product,
           {_sql_date('month')} AS month,
           COALESCE({_sql_int('trx')}, 0) AS trx, COALESCE({_sql_int('nrx')}, 0) AS nrx
    FROM rx_first WHERE {_sql_date('month')} IS NOT NULL
)"""

CLEAN_REPS_SQL = f"WITH {CLEAN_TABLES_CTES}\nSELECT * FROM reps"
CLEAN_HCPS_SQL = f"WITH {CLEAN_TABLES_CTES}\nSELECT * FROM hcps"
CLEAN_CALLS_SQL = f"WITH {CLEAN_TABLES_CTES}\nSELECT * FROM calls"
CLEAN_RX_SQL = f"WITH {CLEAN_TABLES_CTES}\nSELECT * FROM rx"

CLEAN_CALLS_KEEP_NULL_IDS_SQL = f"""WITH {CLEAN_TABLES_CTES},
unkeyed AS (
    SELECT *, NULL::BIGINT AS k FROM call_export
    WHERE {_sql_int('call_id')} IS NULL
    QUALIFY row_number() OVER (PARTITION BY call_id, rep_id, hcp_id, call_date, channel ORDER BY line_no) = 1
),
unkeyed_calls AS (
    SELECT k AS call_id, {_sql_int('rep_id')} AS rep_id, {_sql_int('hcp_id')} AS hcp_id,
           {_sql_date('call_date')} AS call_date, COALESCE({_sql_text('channel')}, 'unknown') AS channel
    FROM unkeyed WHERE {_sql_date('call_date')} IS NOT NULL
)
SELECT * FROM calls WHERE call_id IS NOT NULL
UNION ALL
SELECT * FROM unkeyed_calls"""
