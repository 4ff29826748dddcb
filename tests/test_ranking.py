import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldforce.operators.ranking import with_global_rank, with_ntile


@pytest.mark.parametrize("n", [1, 3, 9, 10, 11, 23, 250, 1001])
def test_distributed_ntile_equals_window_ntile_with_ties(spark, n):
    rnd = random.Random(n)
    rows = [(i, rnd.choice([None, 1, 2, 2, 5, 7, 7, 7])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, score long").repartition(5)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    mine = {r.id: r.b for r in with_ntile(df, order, 10, "b").collect()}
    ref = {r.id: r.b for r in df.withColumn("b", F.ntile(10).over(Window.orderBy(*order))).collect()}
    assert mine == ref


def test_bucket_sizes_for_23_rows(spark):
    df = spark.range(23)
    sizes = [r["count"] for r in with_ntile(df, [F.col("id")], 10, "b").groupBy("b").count().orderBy("b").collect()]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_rank_is_a_permutation_whatever_the_partitioning(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"))
    a = {r.k: r.rank for r in with_global_rank(df.repartition(3), [F.col("k").desc()]).collect()}
    b = {r.k: r.rank for r in with_global_rank(df.repartition(11), [F.col("k").desc()], partitions=4).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001)) and a[4999] == 1


def test_rows_never_meet_in_one_partition(spark):
    df = spark.range(100).withColumn("s", F.col("id") % 7)
    plan = with_ntile(df, [F.col("s").desc(), F.col("id")], 10, "b")._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # the only single-partition step gathers per-partition row counts, already aggregated
    assert singles and all("HashAggregate" in lines[i + 1] and "count" in lines[i + 1] for i in singles)


def test_ranks_hold_with_many_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        df = spark.range(777).select(F.col("id"), (F.col("id") % 13).alias("s"))
        order = [F.col("s").desc(), F.col("id")]
        mine = {r.id: r.b for r in with_ntile(df, order, 10, "b").collect()}
        ref = {r.id: r.b for r in df.withColumn("b", F.ntile(10).over(Window.orderBy(*order))).collect()}
        assert mine == ref
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
