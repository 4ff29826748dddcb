"""Comparing a Spark result with a DuckDB statement over the same export files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

EXPORTS = ("rep_export", "hcp_export", "call_export", "rx_export")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in EXPORTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the DuckDB rows as multisets, else a message."""
    cols, want = duck_rows(sql, folder)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalised([tuple(r) for r in spark_df.collect()])
    exp = normalised(want)
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:limit]
    only_e = [r for r in exp if r not in gs][:limit]
    return f"rows differ: {len(got)} vs {len(exp)}; only spark {only_g}; only sql {only_e}"
