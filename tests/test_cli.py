"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

from stationseries.__main__ import available_jobs, main


def test_list_runs(capsys):
    assert main(["list"]) == 0
    assert "monthly_averages" in capsys.readouterr().out


def test_job_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "years")
    assert main(["available_years", sf001, out]) == 0
    assert spark.read.parquet(out).count() == available_jobs()["available_years"](spark, sf001).count()
