"""Regional review, restated TRx and lapsed HCPs over small tables, with rows worked out by hand."""

import datetime as dt

from fieldforce.model import EXPORT_COLUMNS
from fieldforce.plans import  profiling

from tests.helpers import export_frame

Q1, Q2 = dt.date(2025, 1, 1), dt.date(2025, 4, 1)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_missing_profile_lists_the_columns_of_empty_exports(spark):
    found = profiling.export_missing_profile({name: export_frame(spark, name, []) for name in EXPORT_COLUMNS}).collect()
    assert {(r.table_name, r.column_name) for r in found} == {(t, c) for t, cols in EXPORT_COLUMNS.items() for c in cols}
    assert all(tuple(r)[2:] == (0, 0, 0, 0, 0) for r in found)
