"""Validating raw exports before loading: missing cells, duplicates, date and
number parsing, late lines, restated prescriptions, and the key constraints of
the clean tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.dates import DATE_FORMATS, parse_date, utc_day
from fieldforce.functions.values import NULL_TOKENS, integer_value, number_value
from fieldforce.model import EXPORT_COLUMNS, PRIMARY_KEYS, REFERENCES
from fieldforce.operators.dedup import first_per_key
from fieldforce.plans.cleaning import CLEAN_TABLES_CTES as _CTES

EXPORT_KEYS = {"rep_export": "rep_id", "hcp_export": "hcp_id", "call_export": "call_id", "rx_export": "rx_id"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def median_fill_values(rep_export: DataFrame, hcp_export: DataFrame) -> DataFrame:
    """The median each cleaning step fills in, and how many rows it fills.

    Counted over the first line per key, as the cleaning sees them.
    """
    rows = []
    for table, raw, key, col in (
        ("reps", rep_export, "rep_id", "quarterly_quota"),
        ("hcps", hcp_export, "hcp_id", "potential_score"),
    ):
        typed = raw.select("line_no", integer_value(key).alias("__key"), number_value(col).alias("__value"))
        first = first_per_key(typed, ["__key"], ["line_no"])
        known = F.col("__value").isNotNull()
        rows.append(
            first.agg(
                F.count_if(known).alias("known_rows"),
                F.count_if(~known).alias("filled_rows"),
                F.median("__value").alias("median"),
            ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "*")
        )
    return _union(rows)


def parse_call_dates(call_export: DataFrame, formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Every distinct raw call date text, its line count and the day it parses to."""
    return (
        call_export.groupBy(F.col("call_date").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("parsed_date", parse_date(F.col("raw_text"), formats))
    )


def cast_integer_values(hcp_export: DataFrame, rep_export: DataFrame) -> DataFrame:
    """Every distinct raw score and quota text with its line count and integer value."""
    parts = []
    for source, raw in (("potential_score", hcp_export), ("quarterly_quota", rep_export)):
        parts.append(
            raw.where(F.col(source).isNotNull())
            .groupBy(F.col(source).alias("raw_text"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(source).alias("source"), "raw_text", "lines", integer_value("raw_text").alias("value"))
        )
    return _union(parts)


def export_duplicate_profile(exports: dict[str, DataFrame]) -> DataFrame:
    """Per export: lines, missing keys, distinct keys, exact repeats and conflicting keys.

    Lines are first reduced to distinct export-column tuples with their
    multiplicity, then grouped per key; both steps aggregate map-side, so a key
    held by many lines costs little.
    """
    parts = []
    for name, key in EXPORT_KEYS.items():
        raw = exports[name]
        cols = list(EXPORT_COLUMNS[name])
        variants = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).withColumn("__k", integer_value(key))
        per_key = variants.groupBy("__k").agg(F.count(F.lit(1)).alias("__variants"), F.sum("__n").alias("__lines"))
        present = F.col("__k").isNotNull()
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("__lines"), F.lit(0)).alias("lines"),
                F.coalesce(F.sum(F.when(~present, F.col("__lines"))), F.lit(0).cast("long")).alias("missing_keys"),
                F.count_if(present).alias("distinct_keys"),
                F.coalesce(F.sum("__lines") - F.sum("__variants"), F.lit(0)).alias("repeated_lines"),
                F.count_if(present & (F.col("__variants") > 1)).alias("conflicting_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(parts)


def export_missing_profile(exports: dict[str, DataFrame], tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Per export column: null, token and present values, and distinct present texts.

    Cells are unpivoted and counted per distinct (column, text) first, so the
    second aggregate sees one row per distinct text and needs no distinct count.
    """
    parts = []
    for name, cols in EXPORT_COLUMNS.items():
        long = exports[name].select(*cols).unpivot([], list(cols), "column_name", "value")
        texts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
        v, n = F.col("value"), F.col("__n")
        token = v.isNotNull() & v.isin(*tokens)
        present = v.isNotNull() & ~v.isin(*tokens)
        zero = F.lit(0).cast("long")
        # One text without lines per column keeps the columns of an empty export.
        every = texts.sparkSession.createDataFrame([(c, None, 0) for c in cols], "column_name string, value string, __n long")
        parts.append(
            texts.unionByName(every)
            .groupBy("column_name")
            .agg(
                F.sum(n).alias("lines"),
                F.coalesce(F.sum(F.when(v.isNull(), n)), zero).alias("null_values"),
                F.coalesce(F.sum(F.when(token, n)), zero).alias("token_values"),
                F.coalesce(F.sum(F.when(present, n)), zero).alias("present_values"),
                F.count_if(present).alias("distinct_present"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    return _union(parts)


def late_arrivals_report(call_export: DataFrame, late_days: int = 40, formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Per export batch: lines, dated lines, lines whose call lies more than
    `late_days` days before the batch's UTC day, and the oldest call day."""
    day = parse_date("call_date", formats)
    lines = call_export.select("exported_at", day.alias("__day"), utc_day("exported_at").alias("__batch_day"))
    dated = F.col("__day").isNotNull()
    late = dated & (F.datediff(F.col("__batch_day"), F.col("__day")) > F.lit(late_days))
    return lines.groupBy("exported_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(dated).alias("dated_lines"),
        F.count_if(late).alias("late_lines"),
        F.min("__day").alias("oldest_call_date"),
    )


def rx_restatement_report(rx_export: DataFrame, formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Per export batch: later rx lines that restate the TRx of a stored rx row.

    The clean rx table keeps the first line per rx id, so a later line with the
    same id and another TRx is a correction the table does not show. For each
    batch that carried corrections: the correction lines, the distinct rx rows
    they restate, the TRx they add over the stored values, and the earliest and
    latest stored month they touch. Only rows present in the clean table (with a
    month) count; a later line without a TRx restates nothing; lines landed twice
    count once.
    """
    typed = rx_export.select(
        "line_no",
        "exported_at",
        integer_value("rx_id").alias("__key"),
        parse_date("month", formats).alias("month"),
        integer_value("trx").alias("__trx"),
    ).where(F.col("__key").isNotNull())
    stored = (
        first_per_key(typed, ["__key"], ["line_no"])
        .where(F.col("month").isNotNull())
        .select("__key", F.coalesce(F.col("__trx"), F.lit(0).cast("long")).alias("__stored_trx"), "month")
    )
    # Lines are counted per id, batch and TRx first, so an id that many lines repeat is a few rows here.
    variants = typed.where(F.col("__trx").isNotNull()).groupBy("__key", "exported_at", "__trx").agg(F.count_distinct("line_no").alias("__lines"))
    change = F.col("__trx") - F.col("__stored_trx")
    restated = variants.join(stored, "__key").where(change != 0)
    return restated.groupBy("exported_at").agg(
        F.sum("__lines").alias("correction_lines"),
        F.count_distinct("__key").alias("restated_rows"),
        F.sum(change * F.col("__lines")).alias("trx_change"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def key_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null, repeated and orphan keys of the clean tables against their declared keys.

    Each table is read once: every row yields one (domain, place, value) row per
    key column it holds, where the domain is the table whose key the value names
    and the place tells the domain's own key (0) from each column that refers to
    it. One aggregation per (domain, value) then counts each place, so a key's own
    rows and the rows referring to it meet in one group without a join, and a
    hot account arrives as a few partial counts. Most keys are unique, so tasks hold
    nearly a group per row; numbered domains and shared counters keep a group small.
    One global sum turns the groups into the null, repeated and orphan counts.
    """
    zero = F.lit(0).cast("long")
    columns = {t: [(t, k)] for t, k in PRIMARY_KEYS.items()}
    for table, column, target, _ in REFERENCES:
        columns[target].append((table, column))
    facts = _union([
        tables[t].select(
            F.inline(
                F.array(*[
                    F.struct(F.lit(d).alias("domain"), F.lit(p).alias("place"), F.col(c).cast("long").alias("value"))
                    for d, held in enumerate(columns.values())
                    for p, (table, c) in enumerate(held)
                    if table == t
                ])
            )
        )
        for t in PRIMARY_KEYS
    ])
    places = range(max(map(len, columns.values())))
    groups = facts.groupBy("domain", "value").agg(*[F.count_if(F.col("place") == p).alias(f"rows_{p}") for p in places])
    present, own = F.col("value").isNotNull(), F.col("rows_0")
    domain = {t: F.col("domain") == d for d, t in enumerate(columns)}
    checks = []
    for table, key in PRIMARY_KEYS.items():
        checks.append((table, key, "null", F.sum(F.when(domain[table] & ~present, own))))
        checks.append((table, key, "repeated", F.sum(F.when(domain[table] & present & (own > 1), own))))
    for table, column, target, _ in REFERENCES:
        refs = F.col(f"rows_{columns[target].index((table, column))}")
        checks.append((table, column, "orphan", F.sum(F.when(domain[target] & present & (own == 0), refs))))
    totals = groups.agg(*[F.coalesce(e, zero).alias(f"__{i}") for i, (_, _, _, e) in enumerate(checks)])
    return totals.select(
        F.inline(
            F.array(*[
                F.struct(
                    F.lit(t).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(k).alias("check_name"),
                    F.col(f"__{i}").alias("bad_rows"),
                )
                for i, (t, c, k, _) in enumerate(checks)
            ])
        )
    )


# The same results stated in DuckDB SQL over views named like the exports;
# the tests compare each job with its statement.
_NUM = "regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?')"
_INT = "CASE WHEN " + _NUM + " THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')"

MEDIAN_FILL_VALUES_SQL = f"""WITH {_CTES}
SELECT 'reps' AS table_name, 'quarterly_quota' AS column_name,
       COUNT(*) FILTER (WHERE {_NUM.format(c='quarterly_quota')}) AS known_rows,
       COUNT(*) FILTER (WHERE NOT COALESCE({_NUM.format(c='quarterly_quota')}, FALSE)) AS filled_rows,
       median(CASE WHEN {_NUM.format(c='quarterly_quota')} THEN CAST(quarterly_quota AS DOUBLE) END) AS median
FROM rep_first
UNION ALL
SELECT 'hcps', 'potential_score',
       COUNT(*) FILTER (WHERE {_NUM.format(c='potential_score')}),
       COUNT(*) FILTER (WHERE NOT COALESCE({_NUM.format(c='potential_score')}, FALSE)),
       median(CASE WHEN {_NUM.format(c='potential_score')} THEN CAST(potential_score AS DOUBLE) END)
FROM hcp_first"""

CAST_INTEGER_VALUES_SQL = f"""
SELECT 'potential_score' AS source, potential_score AS raw_text, COUNT(*) AS lines,
       {_INT.format(c='potential_score')} AS value
FROM hcp_export WHERE potential_score IS NOT NULL GROUP BY potential_score
UNION ALL
SELECT 'quarterly_quota', quarterly_quota, COUNT(*), {_INT.format(c='quarterly_quota')}
FROM rep_export WHERE quarterly_quota IS NOT NULL GROUP BY quarterly_quota"""


def _dup_sql(table: str, key: str, cols: tuple[str, ...]) -> str:
    c = ", ".join(cols)
    return f"""SELECT '{table}' AS table_name, CAST(SUM(l) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(l) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS missing_keys,
       COUNT(*) FILTER (WHERE k IS NOT NULL) AS distinct_keys,
       CAST(SUM(l) - SUM(v) AS BIGINT) AS repeated_lines,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS conflicting_keys
FROM (SELECT k, COUNT(*) AS v, SUM(n) AS l
      FROM (SELECT {_INT.format(c=key)} AS k, COUNT(*) AS n FROM {table} GROUP BY {c}, k) t GROUP BY k) u"""


EXPORT_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    _dup_sql(t, EXPORT_KEYS[t], cols) for t, cols in EXPORT_COLUMNS.items()
)


def _missing_sql(table: str, col: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE {col} IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE {col} IN {_TOKENS}) AS token_values,
       COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN {_TOKENS}) AS present_values,
       COUNT(DISTINCT CASE WHEN {col} NOT IN {_TOKENS} THEN {col} END) AS distinct_present
FROM {table}"""


EXPORT_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    _missing_sql(t, c) for t, cols in EXPORT_COLUMNS.items() for c in cols
)

_DATE_SQL = (
    "CAST(COALESCE(try_strptime(call_date, '%Y-%m-%d'), try_strptime(call_date, '%m/%d/%Y'), "
    "try_strptime(call_date, '%d/%m/%Y'), try_strptime(call_date, '%Y-%m-%d %H:%M'), "
    "try_strptime(call_date, '%Y-%m-%d %H:%M:%S'), try_strptime(call_date, '%b %d %Y')) AS DATE)"
)

PARSE_CALL_DATES_SQL = f"""SELECT call_date AS raw_text, COUNT(*) AS lines, {_DATE_SQL} AS parsed_date
FROM call_export GROUP BY call_date"""

RX_RESTATEMENT_REPORT_SQL = f"""WITH t AS (
    SELECT DISTINCT line_no, exported_at, {_INT.format(c='rx_id')} AS k, {_DATE_SQL.replace('call_date', 'month')} AS m,
           {_INT.format(c='trx')} AS v
    FROM rx_export WHERE {_INT.format(c='rx_id')} IS NOT NULL
),
f AS (
    SELECT k, line_no AS fl, COALESCE(v, 0) AS sv, m FROM t
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1
),
c AS (
    SELECT t.exported_at, t.k, t.v - f.sv AS d, f.m FROM t JOIN f ON f.k = t.k
    WHERE f.m IS NOT NULL AND t.line_no > f.fl AND t.v IS NOT NULL AND t.v <> f.sv
)
SELECT exported_at, COUNT(*) AS correction_lines, COUNT(DISTINCT k) AS restated_rows,
       CAST(SUM(d) AS BIGINT) AS trx_change, MIN(m) AS first_month, MAX(m) AS last_month
FROM c GROUP BY exported_at"""

LATE_ARRIVALS_REPORT_SQL = f"""WITH l AS (
    SELECT exported_at, {_DATE_SQL} AS d, CAST(timezone('UTC', exported_at) AS DATE) AS bd FROM call_export
)
SELECT exported_at, COUNT(*) AS lines, COUNT(d) AS dated_lines,
       COUNT(*) FILTER (WHERE d IS NOT NULL AND date_diff('day', d, bd) > 40) AS late_lines,
       MIN(d) AS oldest_call_date
FROM l GROUP BY exported_at"""


def _pk_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS column_name, 'null' AS check_name,
       COUNT(*) FILTER (WHERE {key} IS NULL) AS bad_rows FROM {table}
UNION ALL
SELECT '{table}', '{key}', 'repeated', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT {key}, COUNT(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}) t"""


def _fk_sql(table: str, col: str, target: str, tkey: str) -> str:
    return f"""SELECT '{table}', '{col}', 'orphan', COUNT(*)
FROM {table} s WHERE s.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{tkey} = s.{col})"""


KEY_INTEGRITY_REPORT_SQL = f"WITH {_CTES}\n" + "\nUNION ALL\n".join(
    [_pk_sql(t, k) for t, k in PRIMARY_KEYS.items()] + [_fk_sql(*r) for r in REFERENCES]
)
