"""Streaming document lane: landed files become chunk rows as they arrive.

The stream carries file rows in the schema of Spark's ``binaryFile`` source; the
download manifest is a static table joined to each micro-batch. Every file arrives in
exactly one batch and ids are content-derived, so the union of all batches, with one path for
each source, equals the batch-built chunks table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import chunking, documents
from strata.plans.common import DEFAULT_RUN_TS, lakehouse
from strata.sources.tables import table_scan
from strata.streaming.sinks import BYTES_PER_BATCH, read_output, table_stream, write_batch

CHUNK_SCHEMA = ("chunk_id string, doc_id string, chunk_index int, chunk_text string, "
                "chunk_char_count int, source_url string, source_path string, "
                "chunked_at_utc string")


def start_document_stream(files: DataFrame, manifest: DataFrame, docs_path: str,
                          chunks_path: str, checkpoint: str, run_ts: datetime = DEFAULT_RUN_TS,
                          available_now: bool = True) -> StreamingQuery:
    """Start chunking a streaming DataFrame of landed files."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sources, _ = documents.successful_sources(manifest, batch)
        docs = documents.document_table(sources, batch, run_ts).persist()  # parsed once for both tables
        try:
            write_batch(docs, docs_path, batch_id)
            write_batch(chunking.chunk_table(docs, run_ts), chunks_path, batch_id)
        finally:
            docs.unpersist()

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def one_path_per_document(rows: DataFrame) -> DataFrame:
    """``rows`` of documents or chunks without those of superseded files.

    A source can land under several paths, in several batches. As in the batch job, it is one
    document, with the text of its least path; the few others are left out here, so that no
    batch has to change what an earlier one wrote."""
    several = (rows.groupBy("doc_id").agg(F.min("source_path").alias("_least"), F.max("source_path").alias("_last"))
               .where("_least < _last").drop("_last"))
    return rows.join(several, "doc_id", "left").where("_least is null or source_path = _least").select(*rows.columns)


def documents_stream_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``landed_files`` through the document lane; return all chunk rows."""
    lake = lakehouse(spark, base_dir)
    query = start_document_stream(
        table_stream(spark, f"{base_dir.rstrip('/')}/landed_files.parquet", bytes_per_batch=BYTES_PER_BATCH),
        table_scan(spark, base_dir, "file_manifest"),
        lake.path("stream/raw_docs"), lake.path("stream/chunked_docs"),
        lake.path("stream/_checkpoints/documents"))
    query.awaitTermination()
    return one_path_per_document(read_output(spark, lake.path("stream/chunked_docs"), CHUNK_SCHEMA))
