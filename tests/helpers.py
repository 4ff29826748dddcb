"""Small hand-built exports and tables for tests."""

from __future__ import annotations

import datetime as dt

from fieldforce.model import SCHEMAS, export_schema

D = dt.date


def export_frame(spark, name, rows, batch=dt.datetime(2025, 2, 3, 2, 0)):
    """A landed export from (export columns...) tuples, numbered in file order."""
    schema = export_schema(name)
    batched = "exported_at" in schema.fieldNames()
    out = []
    for i, r in enumerate(rows, start=1):
        out.append((i, batch, *r) if batched else (i, *r))
    return spark.createDataFrame(out, schema)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def small_tables(spark):
    """The small clean dataset of hand-worked cases: 4 reps, 5 HCPs, 8 rx rows, 12 calls.

    All names and ids are made up for the tests.
    """
    reps = table(
        spark,
        "reps",
        [(1, "Rep_1", "North", 100), (2, "Rep_2", "South", 200), (3, "Rep_3", "East", 100), (4, "Rep_4", "West", 0)],
    )
    hcps = table(
        spark,
        "hcps",
        [
            (1, "Cardiology", "North", 90, 1),
            (2, "Oncology", "South", 70, 2),
            (3, "Neurology", "South", 70, 2),
            (4, "Unknown", "West", 10, None),
            (5, "Oncology", "North", 95, 1),
        ],
    )
    rx = table(
        spark,
        "rx",
        [
            (1, 1, "ProductA", D(2025, 1, 1), 20, 2),
            (2, 1, "ProductB", D(2025, 1, 1), 10, 1),
            (3, 1, "ProductA", D(2025, 2, 1), 40, 4),
            (4, 1, "ProductA", D(2025, 4, 1), 52, 5),
            (5, 2, "ProductA", D(2025, 1, 1), 60, 6),
            (6, 2, "ProductA", D(2025, 2, 1), 55, 5),
            (7, 3, "ProductA", D(2025, 2, 1), 65, 6),
            (8, 4, "ProductA", D(2025, 1, 1), 7, 1),
        ],
    )
    calls = table(
        spark,
        "calls",
        [
            (1, 1, 1, D(2025, 1, 10), "in-person"),
            (2, 1, 1, D(2025, 2, 3), "in-person"),
            (3, 1, 1, D(2025, 2, 20), "in-person"),
            (4, 1, 1, D(2025, 2, 21), "email"),
            (5, 1, 1, D(2025, 4, 2), "virtual"),
            (6, 2, 2, D(2025, 2, 14), "in-person"),
            (7, 2, 3, D(2025, 3, 1), "email"),
            (8, 2, 2, D(2025, 6, 1), "email"),
            (9, 2, 2, D(2025, 6, 2), "email"),
            (10, 2, 2, D(2025, 6, 3), "email"),
            (11, 2, 2, D(2025, 6, 4), "email"),
            (12, 2, 2, D(2025, 6, 5), "email"),
        ],
    )
    return reps, hcps, calls, rx
