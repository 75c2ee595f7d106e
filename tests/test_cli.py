"""The command line lists the jobs and runs one."""

import os

from tickstack.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) > 70
    assert any(line.startswith("daily_avg_volume: ") for line in listed)


def test_runs_a_job(spark, small_dir, scratch):
    out = os.path.join(scratch, "result")
    assert main(["late_arrival_report", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["date", "rows", "late_rows", "max_delay_days"]
