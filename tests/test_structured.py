"""Structured-lane jobs that have no single SQL statement: round trips, gates and laws."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators import dimensions, quality
from strata.operators.conform import SILVER_OUTCOME_COLUMNS
from strata.plans import dashboard, documents as doc_jobs, structured
from strata.plans import structured_sql as ssql
from strata.sources.survey import payload_rows, strip_query_param
from tests.compare import assert_same_rows, duckdb_rows


def test_indicator_bronze_round_trip(spark, sf001):
    bronze = structured.indicators_bronze_load(spark, sf001)
    types = dict(bronze.dtypes)
    assert types["S1701_C03_001E"] == "double"
    assert types["S1901_C01_012E"] == "int"
    assert types["state"] == types["county"] == types["county_fips"] == "int"
    assert list(bronze.columns[-3:]) == ["ingestion_ts", "source_path", "source_system"]
    landed = structured.indicators_landing(spark, sf001).collect()
    got = sorted((r["NAME"], r["county_fips"], r["S1701_C03_001E"]) for r in bronze.collect())
    want = sorted((r["NAME"], int(r["county_fips"]), float(r["S1701_C03_001E"])) for r in landed)
    assert got == want
    # A rerun replaces the table.
    assert structured.indicators_bronze_load(spark, sf001).count() == len(landed)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_silver_indicators_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    silver = structured.silver_indicators_refresh(spark, base).drop("source_path")
    sql = ssql.WITH_SILVER + """
SELECT county_fips, acs_year, county_label, state_fips, county_fips_3, poverty_pct,
       median_household_income, source_url, source_system, ingestion_ts
FROM silver_indicators"""
    assert_same_rows(silver, base, sql)
    q = structured.indicator_quarantine(spark, base).drop("source_path")
    qsql = ssql.WITH_SILVER + """
SELECT county_fips, acs_year, county_label, state_fips, county_fips_3, poverty_pct,
       median_household_income, source_url, source_system, ingestion_ts, dq_failed_rules,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dq_run_ts
FROM indicator_quarantine"""
    assert_same_rows(q, base, qsql)


def test_indicator_rules_examples(spark):
    # Made-up indicator rows for the test.
    rows = [("01001", 0.0, 0.0), ("01002", 100.0, 5.0), ("01003", None, None),
            ("01004", 120.0, -1.0), ("01005", 5.0, -666666666.0), (None, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "county_fips string, poverty_pct double, "
                                     "median_household_income double")
    df = df.withColumn("ingestion_ts", F.current_timestamp())
    flagged = quality.flag_rows(df, quality.indicator_rules())
    names = {r["county_fips"]: r["rules"] for r in flagged.select(
        "county_fips", quality.failed_rules(quality.indicator_rules()).alias("rules")).collect()}
    assert names["01001"] == "" and names["01002"] == ""
    assert names["01003"] == "null_poverty_pct;null_median_household_income"
    assert names["01004"] == "poverty_pct_out_of_range_0_100;median_household_income_negative"
    assert names["01005"] == "median_household_income_negative"
    assert names[None] == "invalid_county_fips"


def test_outcome_rules_examples(spark):
    from strata.operators.conform import conform_outcomes
    # Made-up outcome rows for the test, including malformed values.
    rows = [("1001", " diabetes ", "11.4"), ("1001", "OBESITY", "0"), ("1001", "OBESITY", "100"),
            ("1001", "OBESITY", "-0.1"), ("1001", "OBESITY", "100.1"), ("1001", "OBESITY", "NaN"),
            ("1001", "OBESITY", None), ("1001", "OBESITY", "N/A"), (None, " ", "150"),
            ("1234567", "OBESITY", "5"), ("", "OBESITY", " 7.5 "), ("1001", "OBESITY", "1.5d")]
    raw = spark.createDataFrame(
        [(loc, 2023, "S", "State", "Name", m, "x", "%", v, "now", "cdc_places")
         for loc, m, v in rows],
        "LocationID string, Year int, StateAbbr string, StateDesc string, LocationName string, "
        "MeasureId string, Measure string, Data_Value_Unit string, Data_Value string, "
        "source_path string, source_system string").withColumn("ingestion_ts", F.current_timestamp())
    flagged = quality.flag_rows(conform_outcomes(raw), quality.outcome_rules())
    out = flagged.select("county_fips", "measure_id", "data_value",
                         quality.failed_rules(quality.outcome_rules()).alias("rules")).collect()
    rules = [r["rules"] for r in out]
    assert rules == ["", "", "", "data_value_out_of_range_0_100", "data_value_out_of_range_0_100",
                     "data_value_out_of_range_0_100", "null_data_value", "null_data_value",
                     "invalid_county_fips;data_value_out_of_range_0_100;null_measure_id",
                     "", "", "null_data_value"]
    assert out[0]["county_fips"] == "01001" and out[0]["measure_id"] == "DIABETES"
    assert out[9]["county_fips"] == "12345" and out[10]["county_fips"] == "00000"
    assert out[10]["data_value"] == 7.5


def test_bronze_gate_reports_first_failure(spark):
    ts = datetime(2025, 1, 1, tzinfo=timezone.utc)
    good = spark.createDataFrame([(1, ts, "p", "s")], "x int, ingestion_ts timestamp, "
                                                       "source_path string, source_system string")
    empty = good.limit(0)
    missing = good.drop("source_path")
    nulls = spark.createDataFrame([(1, None, "p", "s")], good.schema)
    report = {r["table_name"]: r for r in quality.bronze_gate(spark, {
        "good": good, "absent": None, "empty": empty, "missing": missing, "nulls": nulls,
    }).collect()}
    assert report["good"]["passed"] and report["good"]["first_failure"] is None
    assert report["absent"]["first_failure"] == "missing_table"
    assert report["absent"]["row_count"] is None
    assert report["empty"]["first_failure"] == "no_rows"
    assert report["missing"]["first_failure"] == "missing_lineage_column"
    assert report["missing"]["missing_lineage_columns"] == "source_path"
    assert report["nulls"]["first_failure"] == "null_lineage"
    assert report["nulls"]["null_lineage_rows"] == 1
    with pytest.raises(quality.GateFailure):
        quality.enforce(quality.bronze_gate(spark, {"absent": None}), F.col("passed"), "gate")


def test_survey_payloads_and_rejects(spark):
    header = ["NAME", "S1701_C03_001E", "S1901_C01_012E", "state", "county"]
    # Made-up survey responses for the test: valid, reordered header, header only,
    # truncated JSON, null payload, and a JSON null value.
    payloads = [
        (1, json.dumps([header, ["A County, X", "10.5", "50000", "1", "2"]]), "u?get=a&key=k1&in=s"),
        (2, json.dumps([["state", "county", "NAME", "S1701_C03_001E", "S1901_C01_012E"],
                        ["02", "003", "B County, Y", "4.0", None]]), "u?key=k2&get=a"),
        (3, json.dumps([header]), "u?get=a&key=k3"),
        (4, json.dumps([header, ["C"]])[:-5], "u?key=k4"),
        (5, None, "u?key=k5"),
    ]
    resp = spark.createDataFrame([(i, 2023, u, p) for i, p, u in payloads],
                                 "request_id long, acs_year int, request_url string, payload string")
    rows, rejects = payload_rows(resp)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("A County, X", "10.5", "50000", "1", "2", "01002", 2023, "u?get=a&in=s"),
        ("B County, Y", "4.0", None, "02", "003", "02003", 2023, "u?get=a"),
    ]
    assert {(r["request_id"], r["reason"]) for r in rejects.collect()} == {
        (3, "no_data_rows"), (4, "malformed_json"), (5, "null_payload")}
    only = spark.createDataFrame([("u?key=k",), ("u?a=1&key=k&b=2",)], "u string")
    assert [r[0] for r in only.select(strip_query_param("u")).collect()] == ["u?", "u?a=1&b=2"]


def test_upsert_laws(spark, odd):
    silver = structured.silver_outcomes_refresh(spark, odd).cache()
    paths = [r[0] for r in silver.select("source_path").distinct().orderBy("source_path").collect()]
    batches = [silver.where(F.col("source_path") == p) for p in paths]

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.select(*SILVER_OUTCOME_COLUMNS).collect())

    def merge_in(order):
        current = None
        for i in order:
            current = dimensions.merge_latest(current, batches[i])
        return rows(current)

    one_pass = dimensions.latest_per_key(silver)
    want = rows(one_pass)
    # Batch order and batch size do not matter.
    assert merge_in(range(len(batches))) == want
    assert merge_in(reversed(range(len(batches)))) == want
    # Merging a batch again changes nothing.
    assert rows(dimensions.merge_latest(one_pass, batches[0])) == want
    # One row per key.
    keys = one_pass.groupBy("county_fips", "measure_id", "year").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_coverage_approx_within_bound(spark, sf001):
    approx = {r["measure_id"]: r for r in dashboard.coverage_approx(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, ssql.WITH_GOLD + """
SELECT measure_id, count(*) AS n, count(DISTINCT county_fips) AS c FROM gold GROUP BY measure_id""")
    assert len(approx) == len(exact)
    for measure, n, c in exact:
        assert approx[measure]["row_count"] == n
        assert abs(approx[measure]["approx_counties"] - c) <= 0.05 * c


def test_document_refresh_rerun_gives_same_rows(spark, sf001):
    first = sorted((r["chunk_id"], r["chunk_text"]) for r in doc_jobs.document_refresh(spark, sf001).collect())
    again = sorted((r["chunk_id"], r["chunk_text"]) for r in doc_jobs.document_refresh(spark, sf001).collect())
    assert first == again
    want = sorted((r["chunk_id"], r["chunk_text"]) for r in doc_jobs.chunk_table(spark, sf001).collect())
    assert first == want


def test_landing_gap_reports(spark):
    # Made-up manifest rows and landed files for the test.
    manifest = spark.createDataFrame(
        [("a.html", "u/a", "/d/a.html", "success"), ("b.html", "u/b", "/d/b.html", "success"),
         ("c.html", "u/c", "/d/c.html", "error")],
        "filename string, url string, local_path string, status string")
    files = spark.createDataFrame([("file:/d/a.html", 3), ("file:/d/z.html", 9)],
                                  "path string, length bigint")
    from strata.operators import documents
    sources, missing = documents.successful_sources(manifest, files)
    assert [r["filename"] for r in missing.collect()] == ["b.html"]
    assert [r["filename"] for r in sources.collect()] == ["a.html"]
    rows, unexpected = documents.landing_audit(manifest, files, datetime(2025, 1, 1, tzinfo=timezone.utc))
    assert [r["path"] for r in unexpected.collect()] == ["file:/d/z.html"]
    status = {r["filename"]: (r["status"], r["file_size_bytes"], r["error"]) for r in rows.collect()}
    assert status == {"a.html": ("success", 3, ""), "b.html": ("error", 0, "file not landed"),
                      "c.html": ("error", 0, "file not landed")}


def test_refresh_rerun_keeps_snapshots_and_grows_audit_logs(spark, odd):
    from strata.plans.common import lakehouse
    lake = lakehouse(spark, odd)

    def snapshot(name):
        table = structured.stored_gold(spark, odd) if name == "gold_health_equity" else lake.read(name)
        return sorted(tuple(str(v) for v in r) for r in table.collect())

    def log_rows(name):
        from pyspark.errors import AnalysisException
        try:
            return lake.read(name).count()
        except AnalysisException:
            return 0

    before = (log_rows("dq_silver_runs"), log_rows("dq_gold_runs"))
    structured.structured_refresh(spark, odd)
    first = {n: snapshot(n) for n in ("silver_outcomes", "outcome_quarantine", "gold_health_equity")}
    structured.structured_refresh(spark, odd)
    assert {n: snapshot(n) for n in first} == first
    after = (log_rows("dq_silver_runs"), log_rows("dq_gold_runs"))
    assert after == (before[0] + 4, before[1] + 2)


def test_upsert_job_rewrites_only_touched_years(spark, odd):
    from strata.plans.common import lakehouse
    silver = structured.silver_outcomes_refresh(spark, odd)
    full = structured.upsert_outcomes(spark, odd, silver)
    want = sorted(tuple(str(v) for v in r) for r in dimensions.latest_per_key(silver).collect())
    assert sorted(tuple(str(v) for v in r) for r in full.collect()) == want
    lake = lakehouse(spark, odd)
    path = lake.path(structured.CURRENT_TABLE)
    import glob
    import os
    years = sorted(p for p in os.listdir(path.replace("file:", "")) if p.startswith("year="))
    stamp = {y: sorted(glob.glob(os.path.join(path.replace("file:", ""), y, "*.parquet"))) for y in years}
    one_year = silver.where(F.col("year") == 2020)
    again = structured.upsert_outcomes(spark, odd, one_year)
    assert sorted(tuple(str(v) for v in r) for r in again.collect()) == want
    for y in years:
        files = sorted(glob.glob(os.path.join(path.replace("file:", ""), y, "*.parquet")))
        assert (files == stamp[y]) == (y != "year=2020"), y


def test_indicator_latest_year_against_pandas(spark):
    # Made-up indicator rows for the test: two years, a retried year, a null year.
    rows = [("01001", 2022, 10.0, "a"), ("01001", 2023, 12.0, "b"), ("01001", 2023, 11.0, "c"),
            ("01002", None, 5.0, "d"), ("01002", 2021, 6.0, "e"), ("01003", 2020, 7.0, "f"),
            (None, 2024, 1.0, "g")]
    df = spark.createDataFrame(rows, "county_fips string, acs_year int, poverty_pct double, "
                                     "county_label string")
    got = {r["county_fips"]: tuple(r) for r in dimensions.indicator_latest_year(df).collect()}
    assert list(dimensions.indicator_latest_year(df).columns) == df.columns
    assert got == {"01001": ("01001", 2023, 12.0, "b"), "01002": ("01002", 2021, 6.0, "e"),
                   "01003": ("01003", 2020, 7.0, "f")}


def test_indicator_latest_year_job_has_one_row_per_county(spark, sf001):
    latest = structured.indicator_latest_year(spark, sf001)
    silver = structured.silver_indicators_refresh(spark, sf001)
    assert latest.count() == silver.select("county_fips").distinct().count()
    assert latest.columns == silver.columns


def test_results_of_several_jobs_can_be_held_at_once(spark, sf001):
    first = dashboard.kpi_tile(spark, sf001)
    second = dashboard.kpi_by_measure(spark, sf001)
    third = structured.silver_indicators_refresh(spark, sf001)
    assert first.count() == 1 and second.count() > 0 and third.count() > 0


# Made-up outcome rows for the tests below.
def _outcomes(spark, locations):
    rows = [(loc, 2022, "AL", "Alabama", "Autauga", measure, "m", "10.5") for loc, measure in locations]
    return spark.createDataFrame(
        rows, "LocationID string, Year int, StateAbbr string, StateDesc string, LocationName string, "
              "MeasureId string, Measure string, Data_Value string").selectExpr(
        "*", "timestamp'2024-01-01' ingestion_ts", "'p' source_path", "'s' source_system")


def test_outcome_jobs_need_no_survey_data_and_the_gate_reports_its_absence(spark, tmp_path):
    _outcomes(spark, [("1001", "OBESITY")]).write.parquet(f"{tmp_path}/outcome_records.parquet")
    assert structured.county_dimension(spark, str(tmp_path)).count() == 1
    report = {r["table_name"]: r["first_failure"] for r in structured.bronze_gate(spark, str(tmp_path)).collect()}
    assert report == {"outcome_records": None, "bronze_indicators": "missing_table"}


def test_strict_keys_quarantine_malformed_locations(spark, tmp_path):
    _outcomes(spark, [("1001", "A"), (" 01003 ", "B"), ("1234567", "C"), ("12345\n", "D")]).write.parquet(
        f"{tmp_path}/outcome_records.parquet")
    kept = lambda strict: sorted(r["measure_id"] for r in structured.silver_outcomes_refresh(
        spark, str(tmp_path), strict_keys=strict).collect())
    assert kept(False) == ["A", "B", "C", "D"]
    assert kept(True) == ["A", "B"]


def test_partition_keys_that_look_like_numbers_stay_text(spark, tmp_path):
    from strata.sources.tables import Lakehouse
    rows = spark.createDataFrame([("007", 1), ("08", 2)], "measure_id string, n int")
    stored = Lakehouse(spark, str(tmp_path)).overwrite(rows, "t", partition_by=["measure_id"])
    assert sorted(map(tuple, stored.collect())) == [("007", 1), ("08", 2)]
