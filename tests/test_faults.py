import datetime as dt

from pyspark.sql import functions as F

from fieldforce.functions.dates import parse_date
from fieldforce.operators import faults
from fieldforce.operators.dedup import first_per_key


def _hcps(spark, n):
    # made-up prescribers for rate checks
    return spark.range(n).select(
        (F.col("id") + 1000).alias("hcp_id"),
        F.concat(F.lit("S"), (F.col("id") % 5).cast("string")).alias("specialty"),
        F.lit("North").alias("region"),
        (F.col("id") % 99).alias("potential_score"),
        (F.col("id") % 40).alias("assigned_rep_id"),
    )


def test_inject_nulls_rate_and_values(spark):
    df = _hcps(spark, 20000)
    out = faults.inject_nulls(df, 0.05, 7, spare=("hcp_id",))
    stats = out.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in df.columns]).collect()[0]
    assert stats["hcp_id"] == 0.0
    for c in df.columns[1:]:
        assert abs(stats[c] - 0.05) < 0.01
    joined = out.alias("o").join(df.alias("i"), "hcp_id")
    bad = joined.where(
        F.col("o.potential_score").isNotNull() & (F.col("o.potential_score") != F.col("i.potential_score"))
    ).count()
    assert bad == 0
    again = faults.inject_nulls(df.repartition(13), 0.05, 7, spare=("hcp_id",))
    assert sorted(out.collect()) == sorted(again.collect())


def test_corrupt_dates_round_trip(spark):
    base = spark.range(12000).select(F.col("id").alias("call_id"), F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 365).cast("int")).alias("call_date"))
    base = base.unionByName(spark.createDataFrame([(99999, None)], "call_id long, call_date date"))
    out = faults.corrupt_dates(base, "call_date", "t", 0.1, 3)
    us_share = out.where(F.col("t").contains("/")).count() / 12000
    assert abs(us_share - 0.1) < 0.01
    assert out.where(F.col("call_date").isNull() & F.col("t").isNotNull()).count() == 0
    assert out.where(parse_date(F.col("t")) != F.col("call_date")).count() == 0


def test_duplicates_exact_counts(spark):
    for n, expected in ((10, 10), (11, 12), (200, 210)):
        df = spark.range(n).select(F.col("id").alias("rep_id"), F.lit("x").alias("name"))
        out = faults.inject_duplicates(df, 5)
        assert out.count() == expected
        undone = first_per_key(out.withColumn("line_no", F.lit(1)), ["rep_id"], ["line_no"]).drop("line_no")
        assert sorted(undone.collect()) == sorted(df.collect())


def test_sample_exact_is_repeatable_and_exact(spark):
    df = spark.range(5000).select(F.col("id").alias("call_id"), (F.col("id") % 17).alias("hcp_id"))
    a = faults.sample_exact(df.repartition(3), 1000, 11).collect()
    b = faults.sample_exact(df.repartition(9), 1000, 11).collect()
    assert len(a) == 1000 and len({r.call_id for r in a}) == 1000
    assert sorted(a) == sorted(b)
    assert faults.sample_exact(df.limit(10), 1000, 11).count() == 10
    assert sorted(faults.sample_exact(df, 1000, 12).collect()) != sorted(a)


def test_shuffle_rows_positions(spark):
    df = spark.range(3000).select(F.col("id").alias("rx_id"), (F.col("id") % 4).alias("trx"))
    a = faults.shuffle_rows(df.repartition(2), 5)
    b = faults.shuffle_rows(df.repartition(7), 5)
    rows = a.collect()
    assert sorted(r.position for r in rows) == list(range(1, 3001))
    assert sorted((r.rx_id, r.trx) for r in rows) == sorted(tuple(r) for r in df.collect())
    assert sorted(rows) == sorted(b.collect())
    assert [r.rx_id for r in sorted(rows, key=lambda r: r.position)][:20] != list(range(20))


def test_dirty_export_shape(spark):
    n = 12000
    calls = spark.range(n).select(
        F.col("id").alias("call_id"),
        (F.col("id") % 50).alias("rep_id"),
        (F.col("id") % 700).alias("hcp_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 300).cast("int")).alias("call_date"),
        F.lit("email").alias("channel"),
    )
    out = faults.dirty_export(calls, 1, date_col="call_date").drop("position")
    assert out.count() == n + n // 20
    shares = out.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in out.columns]).collect()[0]
    assert shares["rep_id"] == 0.0 and shares["hcp_id"] == 0.0
    for c in ("call_id", "call_date", "channel"):
        assert abs(shares[c] - 0.05) < 0.01
    dated = out.where(F.col("call_date").isNotNull())
    assert abs(dated.where(F.col("call_date").contains("/")).count() / dated.count() - 0.1) < 0.01
    again = faults.dirty_export(calls.repartition(5), 1, date_col="call_date").drop("position")
    assert sorted(out.collect(), key=str) == sorted(again.collect(), key=str)
