"""Streaming Silver for outcomes: landed rows split into clean and quarantine outputs.

Per micro-batch the rows are conformed and flagged by the Silver rules; clean rows
and quarantined rows (with the batch's processing time as ``dq_run_ts``) are written
with ``write_batch``. The split is row-local (no state, no shuffle), so any order or
batch size of the input gives the same final outputs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.operators.conform import SILVER_OUTCOME_COLUMNS, conform_outcomes
from strata.operators.quality import clean_rows, flag_rows, outcome_rules, quarantine_rows
from strata.plans.common import lakehouse
from strata.sources.tables import table_scan
from strata.streaming.sinks import BYTES_PER_BATCH, read_output, table_stream, write_batch


def start_outcome_silver_stream(rows: DataFrame, clean_path: str, quarantine_path: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the split over a streaming DataFrame of outcome Bronze rows."""
    def process(batch: DataFrame, batch_id: int) -> None:
        run_ts = datetime.now(timezone.utc)
        batch.persist()
        try:
            flagged = flag_rows(conform_outcomes(batch), outcome_rules())
            write_batch(clean_rows(flagged, SILVER_OUTCOME_COLUMNS), clean_path, batch_id)
            write_batch(quarantine_rows(flagged, SILVER_OUTCOME_COLUMNS, outcome_rules(), run_ts),
                        quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def outcomes_stream_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over ``outcome_records`` until it has read everything; return the
    clean output. A rerun resumes from the checkpoint and adds nothing."""
    lake = lakehouse(spark, base_dir)
    query = start_outcome_silver_stream(
        table_stream(spark, f"{base_dir.rstrip('/')}/outcome_records.parquet", bytes_per_batch=BYTES_PER_BATCH),
        lake.path("stream/silver_outcomes"), lake.path("stream/outcome_quarantine"),
        lake.path("stream/_checkpoints/outcomes_silver"))
    query.awaitTermination()
    schema = table_scan(spark, base_dir, "outcome_records").transform(conform_outcomes).schema
    return read_output(spark, lake.path("stream/silver_outcomes"), schema)
