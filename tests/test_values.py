import datetime as dt

from pyspark.sql import functions as F

from fieldforce.functions.dates import parse_date
from fieldforce.functions.payout import payout
from fieldforce.functions.values import integer_value, is_missing, number_value, present_text


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_integer_text_truncates_toward_zero(spark):
    got = _one_col(spark, ["41.0", "41", "50.5", "-1.5", "-0.5", "abc", "45,000", " 7", "NA", None, "100000000000000001.0"], integer_value)
    assert got == [41, 41, 50, -1, 0, None, None, None, None, None, 100000000000000001]


def test_number_value_and_missing_tokens(spark):
    assert _one_col(spark, ["50.5", "tbd", "-3"], number_value) == [50.5, None, -3.0]
    tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", None, "na", " NA", "x"]
    assert _one_col(spark, tokens, is_missing) == [True] * 10 + [False] * 3
    assert _one_col(spark, ["  East", "None", "Ünïcode"], present_text) == ["  East", None, "Ünïcode"]


def test_mixed_dates(spark):
    texts = ["2025-04-10", "06/08/2025", "13/01/2025", "Jan 5 2025", "2025-04-10 10:00", "2025-04-10 10:00:59"]
    d = dt.date
    assert _one_col(spark, texts, parse_date) == [
        d(2025, 4, 10), d(2025, 6, 8), d(2025, 1, 13), d(2025, 1, 5), d(2025, 4, 10), d(2025, 4, 10)
    ]
    junk = ["02/30/2025", "31/31/2025", "junk", None, "TBD", "2025-00-01", "Q3 2025", "2025-04-10 25:00"]
    assert _one_col(spark, junk, parse_date) == [None] * len(junk)


def test_payout_boundaries(spark):
    df = spark.createDataFrame([(79.9,), (80.0,), (90.0,), (100.0,), (143.0,), (None,)], "p double")
    got = [r[0] for r in df.select(payout(F.col("p"))).collect()]
    assert got[:4] == [0.0, 0.0, 25000.0, 50000.0]
    assert abs(got[4] - 93000.0) < 1e-6 and got[5] is None


def test_payout_never_falls(spark):
    df = spark.range(0, 3000).select((F.col("id") / 10.0).alias("p"))
    pays = [r[0] for r in df.orderBy("p").select(payout(F.col("p"))).collect()]
    assert all(b >= a - 1e-9 for a, b in zip(pays, pays[1:]))
