"""Expected-result SQL (DuckDB dialect) for the dashboard jobs, built on the Gold CTE of
``structured_sql``. Tests compare each job with its SQL."""

from strata.plans.structured_sql import WITH_GOLD

_HIGH = "health_burden_band IN ('high', 'very_high')"
_INCOME_BAND = ("CASE WHEN median_household_income < 50000 THEN 'lower_income_proxy' "
                "WHEN median_household_income < 70000 THEN 'mid_income_proxy' "
                "ELSE 'higher_income_proxy' END")

KPI_TILE_SQL = WITH_GOLD + f"""
SELECT avg(data_value) AS avg_outcome_value, avg(poverty_pct) AS avg_poverty_pct,
       avg(median_household_income) AS avg_median_household_income,
       CAST(count(DISTINCT CASE WHEN {_HIGH} THEN county_fips END) AS BIGINT) AS high_burden_counties
FROM gold WHERE measure_id = 'DIABETES'"""

KPI_BY_MEASURE_SQL = WITH_GOLD + f"""
SELECT measure_id, avg(data_value) AS avg_outcome_value, avg(poverty_pct) AS avg_poverty_pct,
       avg(median_household_income) AS avg_median_household_income,
       CAST(count(DISTINCT CASE WHEN {_HIGH} THEN county_fips END) AS BIGINT) AS high_burden_counties
FROM gold GROUP BY measure_id"""

KPI_HIGH_BURDEN_SQL = WITH_GOLD + f"""
SELECT measure_id, avg(data_value) AS avg_outcome_value,
       avg(CASE WHEN {_HIGH} THEN poverty_pct END) / 100.0 AS avg_poverty_pct_high_burden,
       avg(CASE WHEN {_HIGH} THEN median_household_income END) AS avg_median_income_high_burden,
       CAST(count(DISTINCT CASE WHEN {_HIGH} THEN county_fips END) AS BIGINT) AS high_burden_counties
FROM gold GROUP BY measure_id"""

BAND_MATRIX_BY_MEASURE_SQL = WITH_GOLD + """
SELECT measure_id, poverty_band, health_burden_band,
       CAST(count(DISTINCT county_fips) AS BIGINT) AS county_count
FROM gold GROUP BY measure_id, poverty_band, health_burden_band
ORDER BY measure_id, poverty_band, health_burden_band"""

BAND_MATRIX_SQL = WITH_GOLD + """
SELECT poverty_band, health_burden_band, CAST(count(DISTINCT county_fips) AS BIGINT) AS county_count
FROM gold WHERE measure_id = 'DIABETES' GROUP BY poverty_band, health_burden_band
ORDER BY poverty_band, health_burden_band"""

INCOME_OUTCOMES_BY_MEASURE_SQL = WITH_GOLD + f"""
SELECT measure_id, {_INCOME_BAND} AS community_income_proxy, avg(data_value) AS avg_outcome_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM gold GROUP BY 1, 2 ORDER BY 1, 2"""

INCOME_OUTCOMES_POOLED_SQL = WITH_GOLD + f"""
SELECT {_INCOME_BAND} AS community_income_proxy, avg(data_value) AS avg_outcome_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM gold WHERE measure_id IN ('DIABETES', 'OBESITY', 'BPHIGH') GROUP BY 1 ORDER BY 1"""

MEASURE_COVERAGE_SQL = WITH_GOLD + """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT county_fips) AS BIGINT) AS distinct_counties
FROM gold WHERE measure_id = 'DIABETES'"""

NULL_PROFILE_SQL = WITH_GOLD + """
SELECT CAST(sum(CASE WHEN data_value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_data_value_rows,
       CAST(sum(CASE WHEN poverty_pct IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_poverty_rows,
       CAST(sum(CASE WHEN county_fips IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_county_fips_rows
FROM gold WHERE measure_id = 'DIABETES'"""

SPOT_CHECK_SQL = WITH_GOLD + """
SELECT measure_id,
       CAST(round(avg(CAST(data_value AS DECIMAL(38, 10))), 4) AS DOUBLE) AS avg_data_value,
       CAST(round(avg(CAST(poverty_pct AS DECIMAL(38, 10))), 4) AS DOUBLE) AS avg_poverty_pct
FROM gold WHERE measure_id IN ('DIABETES', 'OBESITY', 'BPHIGH') GROUP BY measure_id ORDER BY measure_id"""

GOLD_PROFILE_SQL = WITH_GOLD + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT county_fips) AS BIGINT) AS counties,
       CAST(count(DISTINCT measure_id) AS BIGINT) AS measures
FROM gold"""

_RANK_ORDER = ("data_value DESC NULLS LAST, state_abbr ASC NULLS FIRST, "
               "county_name ASC NULLS FIRST, county_fips ASC NULLS FIRST")

TOP_N_BY_MEASURE_SQL = WITH_GOLD + f"""
SELECT measure_id, rn, state_abbr, county_name, data_value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY measure_id ORDER BY {_RANK_ORDER}) AS INTEGER) AS rn
  FROM gold) t
WHERE rn <= 10 ORDER BY measure_id, rn"""

TOP_N_COUNTIES_SQL = WITH_GOLD + f"""
SELECT rn, state_abbr, county_name, data_value FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY {_RANK_ORDER}) AS INTEGER) AS rn
  FROM gold WHERE measure_id = 'DIABETES') t
WHERE rn <= 10 ORDER BY rn"""

ASSOCIATION_POINTS_SQL = WITH_GOLD + """
SELECT measure_id, county_fips, state_abbr, county_name, poverty_pct, data_value FROM gold"""

ASSOCIATION_POINTS_MEASURE_SQL = WITH_GOLD + """
SELECT county_fips, state_abbr, county_name, poverty_pct, data_value FROM gold
WHERE measure_id = 'DIABETES'"""

ASSOCIATION_HEATMAP_SQL = WITH_GOLD + """
SELECT measure_id, CAST(floor(poverty_pct / 5.0) * 5.0 AS DOUBLE) AS poverty_bin,
       CAST(floor(data_value / 5.0) * 5.0 AS DOUBLE) AS value_bin, CAST(count(*) AS BIGINT) AS row_count
FROM gold GROUP BY 1, 2, 3"""

FACTOR_ASSOCIATION_SQL = WITH_GOLD + """
SELECT measure_id,
       CAST(count(*) FILTER (WHERE data_value IS NOT NULL AND poverty_pct IS NOT NULL) AS BIGINT) AS n_rows,
       CASE WHEN count(*) FILTER (WHERE data_value IS NOT NULL AND poverty_pct IS NOT NULL) >= 2
                 AND stddev_samp(CASE WHEN poverty_pct IS NOT NULL THEN data_value END) > 0
                 AND stddev_samp(CASE WHEN data_value IS NOT NULL THEN poverty_pct END) > 0
            THEN corr(data_value, poverty_pct) END AS corr_poverty,
       CASE WHEN count(*) FILTER (WHERE data_value IS NOT NULL AND median_household_income IS NOT NULL) >= 2
                 AND stddev_samp(CASE WHEN median_household_income IS NOT NULL THEN data_value END) > 0
                 AND stddev_samp(CASE WHEN data_value IS NOT NULL THEN median_household_income END) > 0
            THEN corr(data_value, median_household_income) END AS corr_income
FROM gold GROUP BY measure_id"""

REGIONAL_COMPARISON_SQL = WITH_GOLD + f"""
SELECT measure_id, state_abbr, {_INCOME_BAND} AS community_income_proxy,
       avg(data_value) AS avg_outcome_value, avg(poverty_pct) AS avg_poverty_pct,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT county_fips) AS BIGINT) AS counties
FROM gold WHERE measure_id IN ('DIABETES', 'OBESITY', 'BPHIGH') GROUP BY 1, 2, 3"""

# Rows of each dashboard dataset for each measure.
DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, measure_id, count(*) AS row_count FROM ({sql}) GROUP BY measure_id"
    for name, sql in {
        "kpi_by_measure": KPI_BY_MEASURE_SQL,
        "kpi_high_burden": KPI_HIGH_BURDEN_SQL,
        "top_n_by_measure": TOP_N_BY_MEASURE_SQL,
        "association_points": ASSOCIATION_POINTS_SQL,
        "band_matrix_by_measure": BAND_MATRIX_BY_MEASURE_SQL,
        "income_outcomes_by_measure": INCOME_OUTCOMES_BY_MEASURE_SQL,
    }.items())
