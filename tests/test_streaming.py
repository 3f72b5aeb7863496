"""Streaming outputs survive stops, restarts and replayed batches without losing or
repeating rows."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from strata.operators.conform import SILVER_OUTCOME_COLUMNS, conform_outcomes
from strata.operators.quality import clean_rows, flag_rows, outcome_rules
from strata.plans import documents as doc_jobs
from strata.plans import structured
from strata.plans.common import lakehouse
from strata.streaming import documents as doc_stream
from strata.streaming import outcomes as out_stream
from strata.streaming import sinks
from strata.streaming.sinks import read_output


def _multiset(df, cols):
    pdf = df.select(*cols).toPandas().astype(str)
    return sorted(map(tuple, pdf.values.tolist()))


def _drop_last_commit(checkpoint: str) -> None:
    """Pretend the query died after writing its last batch but before committing it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_outcome_stream_exactly_once_across_restarts(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-outcomes-")
    src = os.path.join(work, "landing")
    os.makedirs(src)
    rows = spark.read.parquet(f"{odd}/outcome_records.parquet")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(work, f"stage{i}"))
        for f in glob.glob(os.path.join(work, f"stage{i}", "*.parquet")):
            os.rename(f, os.path.join(src, f"part{i}.parquet"))
    clean, quarantine, ckpt = (os.path.join(work, n) for n in ("clean", "quarantine", "ckpt"))

    def run():
        stream = sinks.table_stream(spark, src, "*.parquet")
        out_stream.start_outcome_silver_stream(stream, clean, quarantine, ckpt).awaitTermination()

    run()
    _drop_last_commit(ckpt)
    parts[2].coalesce(1).write.parquet(os.path.join(work, "stage2"))
    for f in glob.glob(os.path.join(work, "stage2", "*.parquet")):
        os.rename(f, os.path.join(src, "part2.parquet"))
    run()
    run()

    flagged = flag_rows(conform_outcomes(rows), outcome_rules())
    want_clean = clean_rows(flagged, SILVER_OUTCOME_COLUMNS)
    got_clean = read_output(spark, clean)
    assert _multiset(got_clean, SILVER_OUTCOME_COLUMNS) == _multiset(want_clean, SILVER_OUTCOME_COLUMNS)
    got_q = read_output(spark, quarantine)
    assert got_clean.count() + got_q.count() == rows.count()
    assert got_q.where(F.col("dq_failed_rules") == "").count() == 0


def test_document_stream_equals_batch_chunks(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-docs-")
    src = os.path.join(work, "landing")
    os.makedirs(src)
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    pdf = files.toPandas().sort_values("modificationTime")
    for i, chunk in enumerate([pdf.iloc[:10], pdf.iloc[10:20], pdf.iloc[20:]]):
        spark.createDataFrame(chunk, files.schema).coalesce(1).write.parquet(
            os.path.join(work, f"stage{i}"))
        for f in glob.glob(os.path.join(work, f"stage{i}", "*.parquet")):
            os.rename(f, os.path.join(src, f"part{i}.parquet"))
    manifest = spark.read.parquet(f"{sf001}/file_manifest.parquet")
    docs_out, chunks_out, ckpt = (os.path.join(work, n) for n in ("docs", "chunks", "ckpt"))

    def run():
        stream = sinks.table_stream(spark, src, "*.parquet")
        doc_stream.start_document_stream(stream, manifest, docs_out, chunks_out, ckpt).awaitTermination()

    run()
    _drop_last_commit(ckpt)
    run()
    cols = ["chunk_id", "doc_id", "chunk_index", "chunk_text", "chunk_char_count",
            "source_url", "source_path", "chunked_at_utc"]
    got = read_output(spark, chunks_out)
    want = doc_jobs.chunk_table(spark, sf001)
    assert _multiset(got, cols) == _multiset(want, cols)
    assert pd.Series([r[0] for r in got.select("chunk_id").collect()]).is_unique


def test_streams_read_tables_of_one_file_or_many(spark, odd):
    for parts in (None, 3):
        folder = tempfile.mkdtemp(prefix="stream-tables-")
        for name in ("outcome_records", "landed_files", "file_manifest"):
            rows = spark.read.parquet(f"{odd}/{name}.parquet")
            if parts:
                rows.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
            else:
                shutil.copy(f"{odd}/{name}.parquet", folder)
        clean = structured.structured_inputs(spark, folder).silver_outcomes
        assert _multiset(out_stream.outcomes_stream_silver(spark, folder), clean.columns) == _multiset(clean, clean.columns)
        chunks = doc_jobs.chunk_table(spark, folder)
        assert _multiset(doc_stream.documents_stream_chunks(spark, folder), chunks.columns) == _multiset(chunks, chunks.columns)


def test_a_source_landed_twice_in_different_batches_is_one_document(spark):
    # Made-up pages and download records: one source under two paths, another under one.
    folder = tempfile.mkdtemp(prefix="stream-sources-")
    records = [("2024-01-01T00:00:00+00:00", n, f"http://x/{n}", p, "success", 9, "")
               for n, p in (("a.html", "/d/2/a.html"), ("a.html", "/d/1/a.html"), ("b.html", "/d/b.html"))]
    spark.createDataFrame(records, "run_ts_utc string, filename string, url string, local_path string, status string, "
                                   "file_size_bytes long, error string").write.parquet(f"{folder}/file_manifest.parquet")
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for path, text in (("/d/2/a.html", "second " * 200), ("/d/b.html", "other"), ("/d/1/a.html", "first")):
        page = spark.createDataFrame([(f"file:{path}", at, 9, bytearray(text.encode()))],
                                     "path string, modificationTime timestamp, length long, content binary")
        page.coalesce(1).write.mode("append").parquet(f"{folder}/landed_files.parquet")
        found = doc_stream.documents_stream_chunks(spark, folder)
    want = doc_jobs.chunk_table(spark, folder)
    assert _multiset(found, want.columns) == _multiset(want, want.columns)
    assert {r["chunk_text"] for r in found.collect()} == {"first", "other"}


def test_document_stream_reads_small_files_together(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-batches-")
    spark.read.parquet(f"{odd}/landed_files.parquet").repartition(3).write.parquet(f"{folder}/landed_files.parquet")
    shutil.copy(f"{odd}/file_manifest.parquet", folder)
    doc_stream.documents_stream_chunks(spark, folder)
    commits = lakehouse(spark, folder).path("stream/_checkpoints/documents/commits")
    assert len(glob.glob(f"{commits.removeprefix('file:')}/[0-9]*")) == 1
