"""Jobs that set county outcomes in relation to communities and to what users ask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import communities
from strata.operators.conform import SILVER_OUTCOME_COLUMNS, conform_outcomes
from strata.operators.dimensions import county_dimension, measure_year_trend
from strata.operators.quality import clean_rows, flag_rows, outcome_rules
from strata.plans.common import gold_of, structured_inputs
from strata.sources.tables import table_scan


def people_affected(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people each measure concerns in poorer and richer counties, and how many it would
    at the rate of the least poor ones."""
    inputs = structured_inputs(spark, base_dir)
    flagged = flag_rows(conform_outcomes(inputs.outcome_bronze, extra=["TotalPopulation"]), outcome_rules())
    return communities.people_affected(
        clean_rows(flagged, [*SILVER_OUTCOME_COLUMNS, "TotalPopulation"]), inputs.silver_indicators)


def county_peers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every county's outcomes beside those of the ``k`` counties most like it in poverty and income."""
    inputs = structured_inputs(spark, base_dir)
    return communities.county_peers(inputs.silver_outcomes, inputs.silver_indicators, k)


def question_county_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every question that names a county, that county's latest figure for each measure. Only
    counties that the dashboards show are looked for."""
    outcomes = structured_inputs(spark, base_dir).silver_outcomes
    shown = county_dimension(outcomes).join(gold_of(spark, base_dir).select("county_fips").distinct(),
                                            "county_fips", "left_semi")
    named = communities.counties_named(table_scan(spark, base_dir, "user_questions"), shown)
    facts = communities.latest_values(measure_year_trend(outcomes))
    return named.join(facts, "county_fips").select(
        "question_id", "county_fips", "state_abbr", "county_name", "measure_id", "year", "data_value")
