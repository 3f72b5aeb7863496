"""Published tables, PDF text and evidence for measures."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

import pytest

from strata.functions.text import shown_strings
from strata.operators import documents
from strata.plans import documents as document_jobs
from strata.plans import published, structured


def test_tables_are_read_by_name_in_other_sessions_and_only_logs_grow(spark, odd):
    database = f"published_{uuid.uuid4().hex[:8]}"
    first = {r["table_name"]: r for r in published.published_tables(spark, odd, database).collect()}
    early = spark.newSession().table(f"{database}.silver_health_outcomes_clean")
    second = {r["table_name"]: r["row_count"] for r in published.published_tables(spark, odd, database).collect()}
    grown = {"dq_monitoring_runs": 2, "dq_gold_validation_summary": 1}
    assert second == {name: r["row_count"] + grown.get(name, 0) for name, r in first.items()}
    assert len(first) == 14 and first["dq_monitoring_runs"]["row_count"] == 2
    assert early.count() == second["silver_health_outcomes"]  # its files stay
    reader = spark.newSession()
    for name, wanted in (("gold_health_equity_stats", structured.gold_refresh(spark, odd)),
                         ("bronze_cdc_places", spark.read.parquet(f"{odd}/outcome_records.parquet")),
                         ("silver_health_outcomes_clean", structured.structured_inputs(spark, odd).silver_outcomes),
                         ("chunked_docs", document_jobs.chunk_table(spark, odd))):
        table = reader.table(f"{database}.{name}")
        assert {f.name: f.dataType for f in table.schema} == {f.name: f.dataType for f in wanted.schema}
        rows = sorted(map(str, table.select(*wanted.columns).collect()))
        assert rows == sorted(map(str, wanted.collect()))


@pytest.mark.parametrize("data, shown", [
    (b"BT (Plain) Tj (second)Tj (no) Tjx (array) TJ ET", [b"Plain", b"second"]),
    (rb"(a (nested (twice)) b) Tj", [b"a (nested (twice)) b"]),
    (rb"(open \( and \) shut) Tj (slash \\) Tj", [b"open ( and ) shut", b"slash \\"]),
    (b"(\\101\\7x\\n\\\nnext\\\r\nline\\q) Tj", [b"A\x07x\nnextlineq"]),
    (b"stream (((\xff\x00) \x01 endstream ) (text)\r\n\tTj", [b"text"]),
    (b") Tj () Tj", [b""]),
    (b"(unfinished Tj", []),
    (b"(" * 200_000 + b"x) Tj" + b")" * 200_000, [b"x"]),
])
def test_shown_strings(data, shown):
    assert shown_strings(data) == shown


def test_pdf_text_leaves_out_binary_data_and_marks_undecoded_files(spark):
    # Made-up files: a PDF with a binary stream, a web page named .pdf, an empty file.
    files = [("a.pdf", b"%PDF \xfe\xff secret (first \xc3\xa9) Tj\n stream \x00\x01 (junk endstream ( second ) Tj"),
             ("b.PDF", b" <p>page (x)</p> "), ("c.pdf", b""), ("d.html", b"(no) Tj")]
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    landed = spark.createDataFrame([(f"file:/d/{n}", at, len(c), bytearray(c)) for n, c in files],
                                   "path string, modificationTime timestamp, length long, content binary")
    sources = spark.createDataFrame([(n, f"u/{n}", f"/d/{n}") for n, _ in files], "filename string, url string, local_path string")
    got = {r["filename"]: r for r in documents.pdf_text(sources, landed).collect()}
    assert {n: (r["text"], r["undecoded"]) for n, r in got.items()} == {
        "a.pdf": ("first é\n second", False), "b.PDF": ("<p>page (x)</p>", True), "c.pdf": ("", True)}
    table = {r["filename"]: r for r in documents.document_table(sources, landed, at).collect()}
    assert all(got[n]["doc_id"] == table[n]["doc_id"] for n in got) and got["b.PDF"]["text"] == table["b.PDF"]["content"]
