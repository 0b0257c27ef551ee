"""The command-line runner finds jobs by name and refuses unknown ones."""

from __future__ import annotations

import pytest

from txnscore.__main__ import find_job
from txnscore.plans import runs


def test_finds_jobs_by_name():
    assert find_job("run_status_summary") is runs.run_status_summary


def test_refuses_unknown_and_private_names():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("_runs")


def test_main_writes_the_result(spark, sf0001, tmp_path):
    from txnscore.__main__ import main
    out = str(tmp_path / "status")
    main(["run_status_summary", sf0001, "--out", out])
    back = spark.read.parquet(out)
    assert back.columns == ["family", "n_runs", "n_finished", "n_failed", "n_open", "mean_duration_s"]
    assert back.count() == runs.run_status_summary(spark, sf0001).count()
