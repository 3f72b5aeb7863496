"""Document-lane jobs: manifest checks, text extraction, the documents and chunks
tables, and the whole document refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import chunking, documents
from strata.operators.quality import GateFailure, enforce
from strata.plans.common import DEFAULT_RUN_TS, lakehouse
from strata.session import use_shared_checkpoints
from strata.sources.csv import csv_sink
from strata.sources.tables import files_fingerprint, table_scan

DOCUMENT_INPUTS = ("landed_files", "file_manifest")

def landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files, in the schema of Spark's ``binaryFile`` source."""
    return table_scan(spark, base_dir, "landed_files")


def manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_scan(spark, base_dir, "file_manifest")


def documents_of(spark: SparkSession, base_dir: str,
                 run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The documents table rows for ``base_dir`` (not written)."""
    files = landed(spark, base_dir)
    sources, _ = documents.successful_sources(manifest(spark, base_dir), files)
    return documents.document_table(sources, files, run_ts)


def chunks_of(spark: SparkSession, base_dir: str,
              run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The chunks table rows for ``base_dir`` (not written)."""
    return chunking.chunk_table(documents_of(spark, base_dir, run_ts), run_ts)


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table, kept between jobs and parsed anew only if landed files changed."""
    return lakehouse(spark, base_dir).up_to_date(
        "parsed_documents", files_fingerprint(spark, base_dir, *DOCUMENT_INPUTS),
        lambda: documents_of(spark, base_dir))


def stored_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chunks table, kept between jobs as ``stored_documents`` is."""
    return lakehouse(spark, base_dir).up_to_date(
        "document_chunks", files_fingerprint(spark, base_dir, *DOCUMENT_INPUTS),
        lambda: chunking.chunk_table(stored_documents(spark, base_dir), DEFAULT_RUN_TS))


def manifest_gate(spark: SparkSession, base_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Manifest counts and failed files, written as a report.

    With ``fail_on_error`` the job raises after writing the report when any download
    failed; the document refresh always does.
    """
    lake = lakehouse(spark, base_dir)
    report = lake.overwrite(documents.manifest_gate(manifest(spark, base_dir)),
                            "manifest_gate_report")
    if fail_on_error:
        enforce(report, F.col("passed"), "Manifest gate")
    return report


def document_landing_audit(spark: SparkSession, base_dir: str,
                           run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Expected sources against landed files, written as the manifest CSV snapshot."""
    lake = lakehouse(spark, base_dir)
    rows, unexpected = documents.landing_audit(manifest(spark, base_dir),
                                               landed(spark, base_dir), run_ts)
    csv_sink(rows, lake.path("landing/docs_manifest"))
    lake.overwrite(unexpected, "landing_unexpected_files")
    return rows


def unexpected_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files that no manifest row expects (path and size)."""
    _, unexpected = documents.landing_audit(manifest(spark, base_dir), landed(spark, base_dir),
                                            DEFAULT_RUN_TS)
    return unexpected


def manifest_files_not_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful manifest rows whose file is not among the landed files."""
    _, missing = documents.successful_sources(manifest(spark, base_dir), landed(spark, base_dir))
    return missing.select("filename", "url", "local_path").distinct()


def raw_docs_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents_of(spark, base_dir)


def pdf_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable text of landed PDFs; those without any are also written as a report, so that
    nobody cites their bytes."""
    files = landed(spark, base_dir)
    sources, _ = documents.successful_sources(manifest(spark, base_dir), files)
    lake = lakehouse(spark, base_dir)
    texts = lake.write_version(documents.pdf_text(sources, files), "pdf_texts")
    lake.overwrite(texts.where("undecoded").select("doc_id", "filename", "source_url"), "undecoded_pdfs")
    return texts


def html_text_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.html_text_clean(landed(spark, base_dir))


def html_text_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.html_text_actual(landed(spark, base_dir))


def strip_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page text without boilerplate; the cleaned lines are checkpointed once in the
    shared folder and read by both passes (line frequencies, then filtering)."""
    use_shared_checkpoints(spark)
    pages = documents.page_lines(landed(spark, base_dir)).checkpoint()
    return documents.strip_boilerplate_lines(pages)


def chunk_recursive(spark: SparkSession, base_dir: str) -> DataFrame:
    return chunking.chunk_recursive(documents_of(spark, base_dir))


def chunk_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    return chunking.chunk_fixed(documents_of(spark, base_dir))


def chunk_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    return chunking.chunk_packed(documents_of(spark, base_dir))


def chunk_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return chunks_of(spark, base_dir)


def document_gate(spark: SparkSession, base_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Documents with empty text or no chunks; with ``fail_on_error`` the job raises
    after writing the report when it lists any document."""
    lake = lakehouse(spark, base_dir)
    report = lake.overwrite(
        documents.document_gate(documents_of(spark, base_dir), chunks_of(spark, base_dir)),
        "document_gate_report")
    if fail_on_error and not report.isEmpty():
        raise GateFailure(f"document gate listed {report.count()} documents")
    return report


def corpus_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.corpus_profile(documents_of(spark, base_dir), chunks_of(spark, base_dir))


def document_refresh(spark: SparkSession, base_dir: str,
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole document lane.

    Fails when the manifest has no success row; reports success rows whose file did
    not land; overwrites the documents and chunks tables (rows and columns); then runs
    the document gate and fails after writing its report if it lists any document.
    Returns the chunks table.
    """
    lake = lakehouse(spark, base_dir)
    files = landed(spark, base_dir)
    m = manifest(spark, base_dir)
    if m.where(F.col("status") == "success").isEmpty():
        raise GateFailure("the manifest has no successful download")
    sources, missing = documents.successful_sources(m, files)
    lake.overwrite(missing, "docs_not_landed")
    docs = lake.overwrite(documents.document_table(sources, files, run_ts), "raw_docs")
    chunks = lake.overwrite(chunking.chunk_table(docs, run_ts), "chunked_docs")
    report = lake.overwrite(documents.document_gate(docs, chunks), "document_gate_report")
    if not report.isEmpty():
        raise GateFailure(f"document gate listed {report.count()} documents")
    return chunks
