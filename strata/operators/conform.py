"""Conforming Bronze rows into Silver columns.

Each function is one projection (no shuffle): keys are normalised, text trimmed and
numbers converted with ``try_cast`` so that a malformed value becomes null (and is
then quarantined by a rule) instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import is_proper_key, normalize_key

LINEAGE_COLUMNS = ["ingestion_ts", "source_path", "source_system"]

SILVER_OUTCOME_COLUMNS = [
    "county_fips", "year", "state_abbr", "state_name", "county_name", "measure_id",
    "measure_name", "data_value", "source_system", "source_path", "ingestion_ts",
]

SILVER_INDICATOR_COLUMNS = [
    "county_fips", "acs_year", "county_label", "state_fips", "county_fips_3",
    "poverty_pct", "median_household_income", "source_url", "source_system",
    "source_path", "ingestion_ts",
]

# Decimal number syntax accepted for measure values (surrounding spaces ignored),
# plus NaN and infinities; anything else is not a number.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"(?i)^[+-]?(nan|inf|infinity)$"


def to_double(col: Column | str) -> Column:
    """Text or number to double; null when the text is not a number, NaN kept."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c.cast("string"))
    ok = text.rlike(_NUMBER) | text.rlike(_SPECIAL)
    return F.when(ok, text.try_cast("double"))


def conform_outcomes(bronze: DataFrame, strict_keys: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Outcome Bronze rows to the eleven Silver outcome columns, and ``extra`` ones as they landed.

    With ``strict_keys`` a location that is not 1 to 5 digits gives no county, so that the
    row is quarantined; otherwise it is padded or cut to five characters.
    """
    county = normalize_key("LocationID", 5)
    if strict_keys:
        county = F.when(is_proper_key("LocationID", 5), county)
    return bronze.select(
        county.alias("county_fips"),
        F.col("Year").cast("int").alias("year"),
        F.trim("StateAbbr").alias("state_abbr"),
        F.trim("StateDesc").alias("state_name"),
        F.trim("LocationName").alias("county_name"),
        F.upper(F.trim("MeasureId")).alias("measure_id"),
        F.trim("Measure").alias("measure_name"),
        to_double("Data_Value").alias("data_value"),
        "source_system",
        "source_path",
        "ingestion_ts",
        *extra,
    )


def conform_indicators(bronze: DataFrame) -> DataFrame:
    """Indicator Bronze rows to the eleven Silver indicator columns."""
    return bronze.select(
        normalize_key("county_fips", 5).alias("county_fips"),
        F.col("acs_year").cast("int").alias("acs_year"),
        F.trim(F.col("NAME").cast("string")).alias("county_label"),
        normalize_key("state", 2).alias("state_fips"),
        normalize_key("county", 3).alias("county_fips_3"),
        to_double("S1701_C03_001E").alias("poverty_pct"),
        to_double("S1901_C01_012E").alias("median_household_income"),
        F.col("source_url").cast("string").alias("source_url"),
        "source_system",
        "source_path",
        "ingestion_ts",
    )
