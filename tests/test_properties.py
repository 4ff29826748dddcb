"""Properties across jobs: independence from partitioning, and exact round trips."""

import os

import pytest

from fieldforce import jobs
from fieldforce.operators import faults
from fieldforce.plans import cleaning
from fieldforce.sources.csvfiles import write_csv
from fieldforce.sources.exports import read_export

from tests.oracle import data_dir


@pytest.mark.parametrize("name", ["hcp_segmentation", "call_plan_gap", "assign_territories", "shuffle_rows", "sample_exact"])
def test_results_do_not_depend_on_partition_count(spark, name):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(jobs, name)(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = getattr(jobs, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(few, key=str) == sorted(many, key=str)


def test_cleaning_undoes_date_rewrites_duplicates_and_shuffling(spark, scratch_dir):
    calls = cleaning.clean_calls(read_export(spark, data_dir("sf0.01"), "call_export"))
    damaged = faults.dirty_export(calls, seed=5, null_rate=0.0, us_date_rate=0.3, date_col="call_date")
    folder = os.path.join(scratch_dir, "landing")
    written = write_csv(damaged.orderBy("position").drop("position"), os.path.join(folder, "call_export.csv"))
    n = calls.count()
    assert written == n + n // 20
    back = cleaning.clean_calls(read_export(spark, folder, "call_export"))
    assert sorted(back.collect(), key=str) == sorted(calls.collect(), key=str)
