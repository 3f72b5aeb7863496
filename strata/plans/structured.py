"""Structured-lane jobs: survey landing, Bronze, Silver with quarantine, Gold and checks.

Each job takes ``(spark, base_dir)`` and returns a DataFrame; the ``*_refresh`` jobs
also write their tables (full refresh, so a rerun adds no rows) and append audit rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audit, dimensions, gold as gold_ops, quality
from strata.operators.conform import SILVER_OUTCOME_COLUMNS
from strata.operators.quality import enforce
from strata.plans.common import (
    DEFAULT_RUN_TS, GOLD_TABLE, OUTCOME_SOURCE_SYSTEM, StructuredInputs, gold_of,
    land_indicator_snapshot, lakehouse, load_indicator_bronze, stamp_lineage,
    structured_inputs, write_gold,
)
from strata.session import use_shared_checkpoints
from strata.sources.csv import csv_scan
from strata.sources.tables import Lakehouse, table_if_exists, table_scan

# Columns of a landed outcome extract and their types.
OUTCOME_SOURCE_SCHEMA = (
    "LocationID string, Year int, StateAbbr string, StateDesc string, LocationName string, "
    "MeasureId string, Measure string, Data_Value_Unit string, Data_Value string, "
    "Low_Confidence_Limit double, High_Confidence_Limit double, TotalPopulation bigint, "
    "Geolocation string"
)

# Types the raw outcome columns must convert to.
REQUIRED_OUTCOME_TYPES = [
    ("LocationID", "int"), ("Year", "int"), ("StateAbbr", "string"), ("StateDesc", "string"),
    ("LocationName", "string"), ("MeasureId", "string"), ("Measure", "string"),
    ("Data_Value", "double"),
]

# What each county's Gold rows were made from.
GOLD_PRINTS = "gold_county_prints"

FRESHNESS_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
FRESHNESS_MAX_AGE = timedelta(days=30)


# ---------------------------------------------------------------------------
# Landing and Bronze


def indicators_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey payloads to the indicator CSV snapshot; returns the snapshot rows.

    Invalid responses are written to a reject report beside the snapshot.
    """
    lake = lakehouse(spark, base_dir)
    rows, rejects, _ = land_indicator_snapshot(
        spark, base_dir, lake.path("landing/indicator_snapshots"))
    lake.overwrite(rejects, "landing_indicator_rejects")
    return rows


def survey_payload_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey responses that give no indicator rows, with the reason: a null payload,
    malformed JSON, or a header with no data row."""
    from strata.sources.survey import payload_rows
    _, rejects = payload_rows(table_scan(spark, base_dir, "acs_responses"))
    return rejects


def load_outcome_bronze(spark: SparkSession, landing_path: str,
                        run_ts: datetime = DEFAULT_RUN_TS, multi_line: bool = True) -> DataFrame:
    """Landed outcome CSV files (with a header) read with the source column types and
    stamped with lineage: ``source_path`` is the landing folder. ``multi_line=False`` splits
    large files over tasks and needs files in which no value spans lines."""
    return stamp_lineage(csv_scan(spark, landing_path, OUTCOME_SOURCE_SCHEMA, multi_line),
                         landing_path, OUTCOME_SOURCE_SYSTEM, run_ts)


def outcomes_bronze_refresh(spark: SparkSession, base_dir: str, landing_path: str,
                            run_ts: datetime = DEFAULT_RUN_TS, multi_line: bool = True) -> DataFrame:
    """Full refresh of the outcome Bronze table from landed CSV files."""
    lake = lakehouse(spark, base_dir)
    return lake.overwrite(load_outcome_bronze(spark, landing_path, run_ts, multi_line), "bronze_outcomes")


def indicators_bronze_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh of the indicator Bronze table from the CSV snapshot."""
    lake = lakehouse(spark, base_dir)
    _, _, snapshot = land_indicator_snapshot(
        spark, base_dir, lake.path("landing/indicator_snapshots"))
    bronze = load_indicator_bronze(spark, snapshot, DEFAULT_RUN_TS)
    return lake.overwrite(bronze, "bronze_indicators")


def bronze_gate_report(spark: SparkSession, outcomes: DataFrame | None,
                       indicators: DataFrame | None) -> DataFrame:
    return quality.bronze_gate(spark, {"outcome_records": outcomes, "bronze_indicators": indicators})


def bronze_gate(spark: SparkSession, base_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Report of the Bronze checks, written as a table.

    With ``fail_on_error`` the job raises after writing the report when a table fails;
    the structured refresh always does, before any Silver table is written. An absent table
    is reported; indicators are absent if there are no survey responses to load them from.
    """
    lake = lakehouse(spark, base_dir)
    indicators = None
    if table_if_exists(spark, base_dir, "acs_responses") is not None:
        _, _, snapshot = land_indicator_snapshot(spark, base_dir, lake.path("landing/indicator_snapshots"))
        indicators = load_indicator_bronze(spark, snapshot, DEFAULT_RUN_TS)
    report = bronze_gate_report(spark, table_if_exists(spark, base_dir, "outcome_records"), indicators)
    report = lake.overwrite(report, "bronze_gate_report")
    if fail_on_error:
        enforce(report, F.col("passed"), "Bronze gate")
    return report


# ---------------------------------------------------------------------------
# Silver


def _write_silver(lake, inputs: StructuredInputs) -> dict[str, DataFrame]:
    """Write clean and quarantine tables of both datasets and publish the aliases."""
    out = {
        "silver_outcomes": lake.overwrite(inputs.silver_outcomes, "silver_outcomes"),
        "outcome_quarantine": lake.overwrite(inputs.outcome_quarantine, "outcome_quarantine"),
        "silver_indicators": lake.overwrite(inputs.silver_indicators, "silver_indicators"),
        "indicator_quarantine": lake.overwrite(inputs.indicator_quarantine,
                                               "indicator_quarantine"),
    }
    lake.alias("silver_outcomes", "health_outcomes")
    lake.alias("silver_indicators", "socioeconomic_indicators")
    return out


def silver_outcomes_refresh(spark: SparkSession, base_dir: str, strict_keys: bool = False) -> DataFrame:
    """Conform outcome Bronze, apply the five rules, write clean and quarantine tables
    and publish the clean rows under a second name; returns the clean rows.

    ``strict_keys`` also quarantines rows whose location is not 1 to 5 digits."""
    inputs = structured_inputs(spark, base_dir, strict_keys=strict_keys)
    lake = lakehouse(spark, base_dir)
    clean = lake.overwrite(inputs.silver_outcomes, "silver_outcomes")
    lake.overwrite(inputs.outcome_quarantine, "outcome_quarantine")
    lake.alias("silver_outcomes", "health_outcomes")
    return clean


def silver_indicators_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform indicator Bronze, apply the six rules, write clean and quarantine tables
    and publish the clean rows under a second name; returns the clean rows."""
    inputs = structured_inputs(spark, base_dir)
    lake = lakehouse(spark, base_dir)
    clean = lake.overwrite(inputs.silver_indicators, "silver_indicators")
    lake.overwrite(inputs.indicator_quarantine, "indicator_quarantine")
    lake.alias("silver_indicators", "socioeconomic_indicators")
    return clean


def outcome_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return structured_inputs(spark, base_dir).outcome_quarantine


def indicator_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return structured_inputs(spark, base_dir).indicator_quarantine


def silver_metrics(inputs: StructuredInputs) -> DataFrame:
    return quality.run_metrics({
        "health_outcomes": inputs.outcomes_flagged,
        "socioeconomic_indicators": inputs.indicators_flagged,
    }, inputs.run_ts)


def silver_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run metrics of both Silver datasets, appended to the Silver audit log; returns
    this run's two rows."""
    inputs = structured_inputs(spark, base_dir)
    lake = lakehouse(spark, base_dir)
    metrics = silver_metrics(inputs)
    lake.overwrite(metrics, "silver_audit_latest_run")
    rows = lake.read("silver_audit_latest_run")
    lake.append(rows, "dq_silver_runs")
    return rows


def quarantine_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = structured_inputs(spark, base_dir)
    return quality.rule_counts({
        "health_outcomes": inputs.outcome_quarantine,
        "socioeconomic_indicators": inputs.indicator_quarantine,
    })


def type_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.type_check(table_scan(spark, base_dir, "outcome_records"),
                              REQUIRED_OUTCOME_TYPES)


# ---------------------------------------------------------------------------
# Gold


def gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the Gold fact and store it as the current one; its profile is written beside it."""
    gold = write_gold(spark, base_dir, structured_inputs(spark, base_dir).gold)
    lakehouse(spark, base_dir).overwrite(gold_ops.gold_profile(gold), "gold_profile")
    return gold


def stored_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Gold table last written by ``gold_refresh`` or ``structured_refresh``, whether or not
    the landed tables have changed since; None before the first refresh."""
    return lakehouse(spark, base_dir).read_current(GOLD_TABLE)


def gold_incremental(lake: Lakehouse, inputs: StructuredInputs) -> DataFrame:
    """Bring the Gold table stored in ``lake`` up to date with the Silver rows of ``inputs``.

    Fingerprints of each county's clean rows, kept beside Gold, tell which counties were
    touched by new loads, corrections or withdrawals. Only these are joined again; the new
    version of Gold takes all other rows as they are. Returns the counties whose Gold rows
    changed, with how many were removed and added. Without stored Gold all of it is built. A run
    that is cut short before its last write is simply repeated."""
    outcomes, indicators = inputs.silver_outcomes, inputs.silver_indicators
    spark = lake.spark
    use_shared_checkpoints(spark)
    prints = gold_ops.county_prints(outcomes, indicators).checkpoint()
    stored, before = lake.read_current(GOLD_TABLE), lake.read_current(GOLD_PRINTS)
    if stored is None:
        stored = spark.createDataFrame([], inputs.gold.schema)
    if before is None:  # what stored Gold was made from is unknown, so all counties are done again
        touched = stored.select("county_fips").union(prints.select("county_fips")).distinct()
    else:
        touched = gold_ops.touched_counties(before, prints)
    touched = touched.checkpoint()
    again = lambda df: df.join(touched, "county_fips", "left_semi")
    redone = gold_ops.gold_fact(again(outcomes), again(indicators)).checkpoint()
    changes = lake.write_version(gold_ops.changed_rows(again(stored), redone), "gold_changes")
    if not touched.isEmpty():
        rest = stored.join(touched, "county_fips", "left_anti")
        lake.write_version(rest.select(*redone.columns).unionByName(redone), GOLD_TABLE, partition_by=["measure_id"])
        lake.write_version(prints, GOLD_PRINTS)
    return changes


def gold_validation(spark: SparkSession, base_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Validate Gold and append the typed audit row to the Gold audit log.

    With ``fail_on_error`` the job raises after appending when the status is FAIL; the
    structured refresh always does.
    """
    inputs = structured_inputs(spark, base_dir)
    lake = lakehouse(spark, base_dir)
    row = gold_ops.gold_validation(gold_of(spark, base_dir), inputs.silver_outcomes, inputs.run_ts)
    row = lake.overwrite(row, "gold_audit_latest_run")
    lake.append(row, "dq_gold_runs")
    if fail_on_error:
        enforce(row, F.col("status") == "PASS", "Gold validation")
    return row


def reconcile_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_ops.reconcile_average(gold_of(spark, base_dir), structured_inputs(spark, base_dir).silver_outcomes)


def post_run_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    i = structured_inputs(spark, base_dir)
    return gold_ops.post_run_checks(i.silver_outcomes, i.silver_indicators, gold_of(spark, base_dir),
                                    i.outcome_quarantine, i.indicator_quarantine)


def structured_refresh(spark: SparkSession, base_dir: str,
                       run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole structured lane, each step reading what the previous one wrote.

    Survey landing, indicator Bronze, the Bronze gate (a failure stops the run before
    Silver), Silver with quarantine and aliases, the Silver audit, Gold, and the Gold
    validation (its audit row is appended, then a FAIL raises). Returns Gold.
    """
    lake = lakehouse(spark, base_dir)
    _, rejects, snapshot = land_indicator_snapshot(
        spark, base_dir, lake.path("landing/indicator_snapshots"))
    lake.overwrite(rejects, "landing_indicator_rejects")
    indicator_bronze = lake.overwrite(load_indicator_bronze(spark, snapshot, run_ts),
                                      "bronze_indicators")
    outcome_bronze = table_if_exists(spark, base_dir, "outcome_records")
    report = lake.overwrite(bronze_gate_report(spark, outcome_bronze, indicator_bronze), "bronze_gate_report")
    enforce(report, F.col("passed"), "Bronze gate")

    inputs = StructuredInputs(outcome_bronze, lambda: indicator_bronze, run_ts)
    silver = _write_silver(lake, inputs)
    lake.append(silver_metrics(inputs), "dq_silver_runs")

    gold = write_gold(spark, base_dir, gold_ops.gold_fact(silver["silver_outcomes"], silver["silver_indicators"]))
    lake.overwrite(gold_ops.gold_profile(gold), "gold_profile")
    audit_row = lake.overwrite(
        gold_ops.gold_validation(gold, silver["silver_outcomes"], run_ts),
        "gold_audit_latest_run")
    lake.append(audit_row, "dq_gold_runs")
    enforce(audit_row, F.col("status") == "PASS", "Gold validation")
    return gold


# ---------------------------------------------------------------------------
# Keys, dimensions and history


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.duplicate_keys(structured_inputs(spark, base_dir).silver_outcomes)


def county_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.county_dimension(structured_inputs(spark, base_dir).silver_outcomes)


def orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    i = structured_inputs(spark, base_dir)
    return dimensions.orphan_keys(i.silver_outcomes, i.silver_indicators)


def indicator_duplicate_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.indicator_duplicate_counties(
        structured_inputs(spark, base_dir).silver_indicators)


def indicator_latest_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean indicator row per county, of its latest survey year."""
    return dimensions.indicator_latest_year(structured_inputs(spark, base_dir).silver_indicators)


def gold_join_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    i = structured_inputs(spark, base_dir)
    return dimensions.gold_join_loss(i.silver_outcomes, i.silver_indicators, gold_of(spark, base_dir))


def freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.freshness(table_scan(spark, base_dir, "outcome_records"),
                                FRESHNESS_AS_OF, FRESHNESS_MAX_AGE)


# The current-state outcome table, partitioned by data year.
CURRENT_TABLE = "outcomes_current_by_year"


def upsert_outcomes(spark: SparkSession, base_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of clean outcome rows into the current-state table.

    Only the data-year partitions the batch touches are read and rewritten: their rows
    and the batch reduce to the latest row per key, the result is checkpointed to the
    shared folder (so the write does not read the partitions it replaces), and those
    partitions are overwritten. New keys are inserted, a key's row is replaced when the
    incoming load is later, and merging the same batch again changes nothing.
    """
    lake = lakehouse(spark, base_dir)
    years = [r[0] for r in batch.select("year").distinct().collect()]  # one per data year
    current = lake.read_if_exists(CURRENT_TABLE)
    if current is not None:
        known = [y for y in years if y is not None]
        touched = F.col("year").isin(known) if known else F.lit(False)
        if None in years:
            touched = touched | F.col("year").isNull()
        current = current.where(touched).withColumn("year", F.col("year").cast("int"))
    use_shared_checkpoints(spark)
    merged = dimensions.merge_latest(current, batch).checkpoint()
    lake.replace_partitions(merged, CURRENT_TABLE, "year")
    return lake.read(CURRENT_TABLE).withColumn("year", F.col("year").cast("int")) \
        .select(*SILVER_OUTCOME_COLUMNS)


def outcome_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the clean outcome rows into the current-state table (latest load wins) and
    return the table."""
    return upsert_outcomes(spark, base_dir, structured_inputs(spark, base_dir).silver_outcomes)


def measure_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year change of every county's latest restated measures."""
    return dimensions.measure_year_trend(structured_inputs(spark, base_dir).silver_outcomes)


def outcome_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value a county's measure has had per data year, with the load times between
    which it held, so that past reports can be reproduced."""
    return dimensions.outcome_value_history(structured_inputs(spark, base_dir).silver_outcomes)


def county_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per county by how their landed location key was written."""
    return dimensions.county_key_audit(table_scan(spark, base_dir, "outcome_records"))


def county_key_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counties of outcome rows with lost or damaged keys, found by state and county name.
    Rows with a single candidate are written with its key, ready to be loaded again."""
    bronze, lake = table_scan(spark, base_dir, "outcome_records"), lakehouse(spark, base_dir)
    repairs = lake.write_version(dimensions.county_key_repair(bronze), "county_key_repairs")
    lake.overwrite(dimensions.with_repaired_keys(bronze, repairs), "outcomes_with_repaired_keys")
    return repairs


def latest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.latest_runs(table_scan(spark, base_dir, "dq_run_log"))


def quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.quality_trend(table_scan(spark, base_dir, "dq_run_log"))

