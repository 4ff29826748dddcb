import os

import pytest

from fieldforce import jobs
from fieldforce.cli import available_jobs, main

from tests.oracle import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "hcp_segmentation" in out and "stream_channel_lift" in out
    assert len(available_jobs()) >= 59


def test_writes_a_result_to_a_new_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "gap")
    assert main(["call_plan_gap", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_analyses_run_over_loaded_tables(spark, scratch_dir):
    exports, tables = data_dir("sf0.001"), os.path.join(scratch_dir, "tables")
    assert main(["etl_full_refresh", exports, "--tables", tables]) == 0
    for job in (jobs.hcp_segmentation, jobs.call_plan_gap, jobs.incentive_payout, jobs.channel_lift, jobs.key_integrity_report):
        assert sorted(job(spark, tables).collect(), key=str) == sorted(job(spark, exports).collect(), key=str)
    sizes = {r.analysis: r.rows for r in jobs.analysis_report(spark, tables).collect()}
    assert sizes == {r.analysis: r.rows for r in jobs.analysis_report(spark, exports).collect()}


def test_only_the_load_takes_a_folder_for_tables():
    with pytest.raises(SystemExit):
        main(["call_plan_gap", "exports", "--tables", "tables"])
