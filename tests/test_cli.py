"""The command-line runner finds every job and runs one."""

import os

from pitlane.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"lasso_position_baseline", "grid_search_holdout", "lap_times_stream_merge"} <= set(names)
    assert set(names) == set(jobs())


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "pace")
    assert main(["driver_race_pace", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
