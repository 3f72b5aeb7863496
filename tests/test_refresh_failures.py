"""The refresh pipelines stop where their gates say so."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from strata.operators.quality import GateFailure
from strata.plans import documents as doc_jobs
from strata.plans.common import lakehouse

TS = datetime(2024, 5, 1, tzinfo=timezone.utc)


def _tables(spark, folder, manifest_rows, files):
    # Made-up landed files and manifest rows for the test.
    spark.createDataFrame(
        manifest_rows,
        "run_ts_utc string, filename string, url string, local_path string, status string, "
        "file_size_bytes bigint, error string").write.parquet(f"{folder}/file_manifest.parquet")
    spark.createDataFrame(
        files, "path string, modificationTime timestamp, length bigint, content binary"
    ).write.parquet(f"{folder}/landed_files.parquet")


def test_document_refresh_fails_without_successful_downloads(spark, tmp_path):
    folder = str(tmp_path)
    _tables(spark, folder,
            [("2024-05-01T00:00:00+00:00", "a.html", "u/a", "/d/a.html", "error", 0, "timeout")],
            [("file:/d/a.html", TS, 10, b"<p>x</p>")])
    with pytest.raises(GateFailure):
        doc_jobs.document_refresh(spark, folder)


def test_document_refresh_fails_after_reporting_an_empty_document(spark, tmp_path):
    folder = str(tmp_path)
    _tables(spark, folder,
            [("2024-05-01T00:00:00+00:00", "a.html", "u/a", "/d/a.html", "success", 20, ""),
             ("2024-05-01T00:00:00+00:00", "b.html", "u/b", "/d/b.html", "success", 30, "")],
            [("file:/d/a.html", TS, 20, b"<p>Some visible text</p>"),
             ("file:/d/b.html", TS, 30, b"<script>only()</script>")])
    with pytest.raises(GateFailure):
        doc_jobs.document_refresh(spark, folder)
    report = lakehouse(spark, folder).read("document_gate_report").collect()
    assert [(r["filename"], r["reason"]) for r in report] == [("b.html", "empty_text")]
    assert lakehouse(spark, folder).read("chunked_docs").count() == 1


def test_structured_refresh_stops_before_silver_on_a_failing_bronze_gate(spark, sf001, tmp_path):
    from strata.plans import structured
    folder = str(tmp_path)
    # Bronze without one lineage column, made from the test tables.
    spark.read.parquet(f"{sf001}/outcome_records.parquet").drop("source_path") \
        .write.parquet(f"{folder}/outcome_records.parquet")
    spark.read.parquet(f"{sf001}/acs_responses.parquet").write.parquet(f"{folder}/acs_responses.parquet")
    with pytest.raises(GateFailure):
        structured.structured_refresh(spark, folder)
    lake = lakehouse(spark, folder)
    report = {r["table_name"]: r["first_failure"] for r in lake.read("bronze_gate_report").collect()}
    assert report["outcome_records"] == "missing_lineage_column"
    assert lake.read_if_exists("silver_outcomes") is None
