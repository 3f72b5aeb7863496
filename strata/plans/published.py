"""Both lanes in full, with every result under a lasting table name in one database."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import chunking, documents, gold as gold_ops, retrieval
from strata.operators.quality import enforce
from strata.plans.common import (
    DEFAULT_RUN_TS, StructuredInputs, land_indicator_snapshot, lakehouse, load_indicator_bronze,
)
from strata.plans.documents import landed, manifest
from strata.plans.structured import bronze_gate_report, silver_metrics
from strata.sources.tables import Database, table_if_exists

DATABASE = "health_equity"
# Second names and the tables they stand for.
SECOND_NAMES = {
    "silver_health_outcomes_clean": "silver_health_outcomes",
    "silver_socioeconomic_clean": "silver_socioeconomic_indicators",
}


def publish_structured(spark: SparkSession, base_dir: str, tables: Database, run_ts: datetime) -> list[str]:
    """Write the Bronze, Silver and Gold tables and both audit logs; returns their names.

    Each step reads what the one before it stored. A failing Bronze gate stops the run before
    Silver, after its report is written; the Gold validation only reports, as a row of its log."""
    lake = lakehouse(spark, base_dir)
    _, _, snapshot = land_indicator_snapshot(spark, base_dir, lake.path("landing/indicator_snapshots"))
    outcomes = table_if_exists(spark, base_dir, "outcome_records")
    if outcomes is not None:
        outcomes = tables.overwrite(outcomes, "bronze_cdc_places")
    indicators = tables.overwrite(load_indicator_bronze(spark, snapshot, run_ts), "bronze_census_acs")
    report = lake.overwrite(bronze_gate_report(spark, outcomes, indicators), "bronze_gate_report")
    enforce(report, F.col("passed"), "Bronze gate")

    inputs = StructuredInputs(outcomes, lambda: indicators, run_ts)
    silver = tables.overwrite(inputs.silver_outcomes, "silver_health_outcomes")
    tables.overwrite(inputs.outcome_quarantine, "silver_health_outcomes_quarantine")
    silver_indicators = tables.overwrite(inputs.silver_indicators, "silver_socioeconomic_indicators")
    tables.overwrite(inputs.indicator_quarantine, "silver_socioeconomic_quarantine")
    for second_name, table in SECOND_NAMES.items():
        tables.alias(table, second_name)
    tables.append(silver_metrics(inputs), "dq_monitoring_runs")

    gold = tables.overwrite(gold_ops.gold_fact(silver, silver_indicators), "gold_health_equity_stats", ["measure_id"])
    tables.append(gold_ops.gold_validation(gold, silver, run_ts), "dq_gold_validation_summary")
    return ["bronze_cdc_places", "bronze_census_acs", "silver_health_outcomes", "silver_health_outcomes_quarantine",
            "silver_socioeconomic_indicators", "silver_socioeconomic_quarantine", "dq_monitoring_runs",
            "gold_health_equity_stats", "dq_gold_validation_summary"]


def publish_documents(spark: SparkSession, base_dir: str, tables: Database, run_ts: datetime) -> list[str]:
    """Write the documents, their chunks and the vectors of these; returns the tables' names.
    The manifest and document gates only report."""
    lake, files, attempts = lakehouse(spark, base_dir), landed(spark, base_dir), manifest(spark, base_dir)
    lake.overwrite(documents.manifest_gate(attempts), "manifest_gate_report")
    sources, _ = documents.successful_sources(attempts, files)
    docs = tables.overwrite(documents.document_table(sources, files, run_ts), "raw_docs")
    chunks = tables.overwrite(chunking.chunk_table(docs, run_ts), "chunked_docs")
    lake.overwrite(documents.document_gate(docs, chunks), "document_gate_report")
    tables.overwrite(retrieval.vector_index_build(chunks), "cdc_who_docs_index")
    return ["raw_docs", "chunked_docs", "cdc_who_docs_index"]


def published_tables(spark: SparkSession, base_dir: str, database: str | None = None,
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run both lanes and publish every result in ``database``, which is made if it is missing.

    Returns the rows that another session reads under each name. A rerun replaces the tables
    and adds to the two audit logs only. By default each folder of landed tables has a
    database of its own. The catalog decides how long names last: with a shared metastore they
    outlive the application, without one they last as long as it does."""
    lake = lakehouse(spark, base_dir)
    name = database or f"{DATABASE}_{lake.root.rpartition('-')[2]}"
    tables = Database(spark, name, f"{lake.root}/databases/{name}")
    tables.create()
    names = publish_structured(spark, base_dir, tables, run_ts) + publish_documents(spark, base_dir, tables, run_ts)
    reader = spark.newSession()
    rows = [(n, SECOND_NAMES.get(n), reader.table(tables.full_name(n)).count()) for n in [*names, *SECOND_NAMES]]
    return spark.createDataFrame(rows, "table_name string, alias_of string, row_count bigint").coalesce(1)
