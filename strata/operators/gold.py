"""The Gold fact: clean outcomes joined to clean indicators, with bands; and its checks.

Join strategy. Outcomes are the large side (one row per county, measure, year and
load); indicators hold about one row per county and survey year, so the side is small
but not bounded by a constant (retries and extra years add rows). The join is a plain
equi-join on ``county_fips``: Spark broadcasts the indicator side when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (statically from file sizes, or
at run time by adaptive execution from the shuffle output) and otherwise falls back to
a sort-merge join, whose hot keys (a county holding a large share of the rows)
adaptive skew handling splits across tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.bands import burden_band, poverty_band

GOLD_COLUMNS = [
    "county_fips", "health_year", "state_abbr", "state_name", "county_name",
    "measure_id", "measure_name", "data_value", "acs_year", "poverty_pct",
    "median_household_income", "health_source_system", "socio_source_system",
    "health_ingestion_ts", "socio_ingestion_ts", "health_burden_band", "poverty_band",
]


def gold_fact(outcomes: DataFrame, indicators: DataFrame) -> DataFrame:
    """Inner join on ``county_fips`` alone (the year is ignored), then bands.

    A county with several indicator rows repeats its outcome rows; outcome rows of a
    county without an indicator row are dropped. Nothing is deduplicated.
    """
    o = outcomes.select(
        "county_fips",
        F.col("year").alias("health_year"),
        "state_abbr", "state_name", "county_name", "measure_id", "measure_name",
        "data_value",
        F.col("source_system").alias("health_source_system"),
        F.col("ingestion_ts").alias("health_ingestion_ts"),
    )
    i = indicators.select(
        "county_fips", "acs_year", "poverty_pct", "median_household_income",
        F.col("source_system").alias("socio_source_system"),
        F.col("ingestion_ts").alias("socio_ingestion_ts"),
    )
    joined = o.join(i, "county_fips", "inner")
    return joined.select(
        *[c for c in GOLD_COLUMNS if c not in ("health_burden_band", "poverty_band")],
        burden_band("data_value").alias("health_burden_band"),
        poverty_band("poverty_pct").alias("poverty_band"),
    )


def aligned_population(silver: DataFrame, gold: DataFrame, measure: str) -> DataFrame:
    """Clean Silver rows of ``measure`` whose county has a Gold row of that measure;
    each Silver row once (a semi-join, so Gold repeats do not multiply it)."""
    keys = gold.where(F.col("measure_id") == measure).select("county_fips")
    return silver.where(F.col("measure_id") == measure).join(keys, "county_fips", "left_semi")


def _tagged_values(gold: DataFrame, silver: DataFrame, measure: str) -> DataFrame:
    """Gold rows and aligned Silver rows of ``measure`` stacked with a side tag, so both
    averages come from one aggregate."""
    key_null = (F.col("county_fips").isNull() | F.col("measure_id").isNull()
                | F.col("data_value").isNull() | F.col("poverty_pct").isNull())
    g = gold.select(F.lit("g").alias("_side"), "measure_id", "data_value",
                    key_null.alias("_key_null"))
    s = aligned_population(silver, gold, measure).select(
        F.lit("s").alias("_side"), "measure_id", "data_value", F.lit(False).alias("_key_null"))
    return g.unionByName(s)


def _side_avg(side: str, measure: str):
    return F.round(F.avg(F.when((F.col("_side") == side) & (F.col("measure_id") == measure),
                                F.col("data_value"))), 6)


def reconcile_average(gold: DataFrame, silver: DataFrame, measure: str = "DIABETES",
                      tol: float = 1e-4) -> DataFrame:
    """Compare the Gold average of ``measure`` with its aligned Silver average.

    Both averages are rounded to 6 places; ``passed`` when their absolute difference
    is at most ``tol`` or either average is null (an unknown measure).
    """
    avgs = _tagged_values(gold, silver, measure).agg(
        _side_avg("g", measure).alias("gold_avg"), _side_avg("s", measure).alias("silver_avg"))
    diff = F.abs(F.col("gold_avg") - F.col("silver_avg"))
    return avgs.select(
        F.lit(measure).alias("measure_id"),
        "gold_avg", "silver_avg",
        diff.alias("avg_diff"),
        (diff.isNull() | (diff <= tol)).alias("passed"),
    )


def gold_validation(gold: DataFrame, silver: DataFrame, run_ts: datetime,
                    measure: str = "DIABETES", tol: float = 1e-4) -> DataFrame:
    """One typed Gold audit row: size, null key metrics, the reconciled average of
    ``measure`` and PASS or FAIL, from one aggregate."""
    gold_row = F.col("_side") == "g"
    stats = _tagged_values(gold, silver, measure).agg(
        F.count_if(gold_row).cast("bigint").alias("rows_total"),
        F.count_if(gold_row & F.col("_key_null")).cast("bigint").alias("rows_null_key_metrics"),
        _side_avg("g", measure).alias("gold_avg"),
        _side_avg("s", measure).alias("silver_avg"))
    diff = F.abs(F.col("gold_avg") - F.col("silver_avg"))
    status = (
        F.when(F.col("rows_total") == 0, "FAIL")
        .when(F.col("rows_null_key_metrics") > 0, "FAIL")
        .when(diff > tol, "FAIL")
        .otherwise("PASS")
    )
    return stats.select(
        F.lit("gold").alias("layer"),
        F.lit("health_equity_stats").alias("dataset"),
        "rows_total", "rows_null_key_metrics",
        F.col("gold_avg").cast("double").alias("gold_diabetes_avg"),
        F.col("silver_avg").cast("double").alias("silver_diabetes_avg"),
        diff.cast("double").alias("diabetes_avg_diff"),
        status.alias("status"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
    )


def gold_profile(gold: DataFrame) -> DataFrame:
    """Rows, distinct counties and distinct measures of Gold, in one aggregate."""
    return gold.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("county_fips").cast("bigint").alias("counties"),
        F.countDistinct("measure_id").cast("bigint").alias("measures"),
    )


def post_run_checks(silver_outcomes: DataFrame, silver_indicators: DataFrame,
                    gold: DataFrame, outcome_quarantine: DataFrame,
                    indicator_quarantine: DataFrame) -> DataFrame:
    """Null counts left in key Silver and Gold columns, and quarantine row counts.

    One aggregate per table; fourteen ``(check_table, check_column, value)`` rows.
    """
    def nulls(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        return counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("check_table"), F.lit(c).alias("check_column"),
                     F.col(c).cast("bigint").alias("value"))
            for c in cols])).alias("s")).select("s.*")

    def rows(df: DataFrame, table: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
            F.lit(table).alias("check_table"),
            F.lit(None).cast("string").alias("check_column"), "value")

    parts = [
        nulls(silver_outcomes, "silver_outcomes",
              ["county_fips", "measure_id", "data_value", "ingestion_ts"]),
        nulls(silver_indicators, "silver_indicators",
              ["county_fips", "poverty_pct", "median_household_income", "ingestion_ts"]),
        nulls(gold, "gold", ["county_fips", "measure_id", "data_value", "poverty_pct"]),
        rows(outcome_quarantine, "outcome_quarantine"),
        rows(indicator_quarantine, "indicator_quarantine"),
    ]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def county_prints(outcomes: DataFrame, indicators: DataFrame) -> DataFrame:
    """For each county with Gold rows, a fingerprint of all the clean rows these come from."""
    def prints(df: DataFrame, columns: list[str], name: str) -> DataFrame:
        row = F.xxhash64(*columns)
        return df.groupBy("county_fips").agg(F.struct(
            F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("xor"),
            F.sum(F.pmod(row, F.lit(2147483647))).alias("sum")).alias(name))
    return prints(outcomes, sorted(set(outcomes.columns) - {"source_path"}), "outcomes").join(
        prints(indicators, sorted(set(indicators.columns) - {"source_path"}), "indicators"), "county_fips")


def touched_counties(before: DataFrame, now: DataFrame) -> DataFrame:
    """The counties whose fingerprints differ, or that only one side has."""
    old = before.select("county_fips", F.struct("outcomes", "indicators").alias("old"))
    new = now.select("county_fips", F.struct("outcomes", "indicators").alias("new"))
    return old.join(new, "county_fips", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("county_fips")


def changed_rows(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per county, how many Gold rows were removed and added between two states; each copy of a
    row counts, and counties without a change are left out."""
    copies = (before.select(*GOLD_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new"))
              .unionByName(now.select(*GOLD_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new")))
              .groupBy(*GOLD_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return copies.groupBy("county_fips").agg(
        F.sum("old").alias("rows_before"), more("old", "new").alias("rows_removed"),
        more("new", "old").alias("rows_added"), F.sum("new").alias("rows_after")).where("rows_removed + rows_added > 0")
