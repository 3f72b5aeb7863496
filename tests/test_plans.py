"""Physical plans: the structured lane stays in the JVM, top-n limits before the
shuffle, and scans read only the columns and partitions they need."""

from __future__ import annotations

import glob
import shutil
import tempfile

import pytest

from strata.operators import marts
from strata.plans import dashboard, structured


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    structured.silver_outcomes_refresh, structured.outcome_quarantine, structured.gold_refresh,
    dashboard.kpi_by_measure, dashboard.top_n_by_measure, dashboard.factor_association,
    structured.county_dimension, structured.outcome_upsert_latest, structured.quality_trend,
], ids=lambda j: j.__name__)
def test_structured_lane_has_no_python_udf(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_top_n_limits_each_partition_before_the_shuffle(spark, sf001):
    df = dashboard.top_n_by_measure(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_stored_gold_prunes_measure_partitions_and_columns(spark, sf001):
    structured.gold_refresh(spark, sf001)
    df = marts.kpi_tile(structured.stored_gold(spark, sf001), "DIABETES")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(measure_id" in text
    assert "measure_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_bronze_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(marts.kpi_by_measure(structured.structured_inputs(spark, sf001).gold))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "Geolocation" not in schema and "TotalPopulation" not in schema


def test_dashboards_reuse_stored_gold_until_its_inputs_change(spark, odd):
    folder = tempfile.mkdtemp(prefix="gold-reuse-")
    for name in ("outcome_records", "acs_responses"):
        shutil.copyfile(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")  # writable, unlike its source
    first = dashboard.kpi_by_measure(spark, folder)
    second = plan_text(dashboard.kpi_tile(spark, folder))
    assert "Join" not in second and "PartitionFilters: [isnotnull(measure_id" in second
    kept = sorted(map(str, first.collect()))
    spark.read.parquet(f"{odd}/outcome_records.parquet").where("MeasureId = 'OBESITY'").write.mode("overwrite").parquet(
        f"{folder}/fewer")
    part, = glob.glob(f"{folder}/fewer/*.parquet")
    shutil.copy(part, f"{folder}/outcome_records.parquet")
    assert {r["measure_id"] for r in dashboard.kpi_by_measure(spark, folder).collect()} <= {"OBESITY"}
    assert sorted(map(str, first.collect())) == kept  # a reader stays on its version
