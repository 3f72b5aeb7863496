"""The command-line runner."""

from __future__ import annotations

from strata.__main__ import job_names, main


def test_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert {"structured_refresh", "kpi_by_measure", "chunk_table", "outcomes_stream_silver"} <= set(names)
    assert names == job_names()


def test_runs_a_job_into_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "kpi")
    main(["kpi_by_measure", sf001, "--output", out])
    assert spark.read.parquet(out).count() > 0
