"""Expected-result SQL (DuckDB dialect) for the jobs on communities."""

from strata.plans.structured_sql import MEASURE_YEAR_TREND_SQL, WITH_SILVER

_FIGURES = WITH_SILVER + ", trend AS (" + MEASURE_YEAR_TREND_SQL + r"""
), figures AS (
  SELECT county_fips, max(poverty_pct) AS poverty, max(median_household_income) AS income
  FROM silver_indicators i
  WHERE acs_year = (SELECT max(acs_year) FROM silver_indicators l WHERE l.county_fips = i.county_fips)
  GROUP BY county_fips
)"""

PEOPLE_AFFECTED_SQL = _FIGURES + r"""
, people AS (
  SELECT lpad(trim(CAST(LocationID AS VARCHAR), ' '), 5, '0') AS county_fips, CAST(Year AS INTEGER) AS year,
         max(TotalPopulation) AS population
  FROM outcome_records
  WHERE TotalPopulation > 0 AND TRY_CAST(trim(Data_Value, ' ') AS DOUBLE) BETWEEN 0 AND 100
    AND trim(MeasureId, ' ') <> ''
  GROUP BY ALL
), bands AS (
  SELECT measure_id, year, CASE WHEN poverty >= 20 THEN 'high_poverty' WHEN poverty >= 12 THEN 'moderate_poverty'
                                ELSE 'lower_poverty' END AS poverty_band,
         count(*) AS counties, CAST(sum(population) AS BIGINT) AS population,
         sum(population * data_value / 100) AS people
  FROM trend JOIN people USING (county_fips, year) JOIN figures USING (county_fips)
  GROUP BY ALL
)
SELECT b.*, 100 * b.people / b.population AS rate,
       b.population * (l.people / l.population) AS people_at_lower_poverty_rate
FROM bands b LEFT JOIN bands l
  ON l.measure_id = b.measure_id AND l.year = b.year AND l.poverty_band = 'lower_poverty'"""

COUNTY_PEERS_SQL = _FIGURES + r"""
, spread AS (
  SELECT nullif(stddev_pop(poverty), 0) AS by_poverty, nullif(stddev_pop(income), 0) AS by_income
  FROM figures WHERE county_fips IN (SELECT county_fips FROM trend)
), points AS (
  SELECT county_fips, coalesce(poverty / by_poverty, 0) AS x, coalesce(income / by_income, 0) AS y
  FROM figures, spread WHERE county_fips IN (SELECT county_fips FROM trend)
), ranked AS (
  SELECT a.county_fips, b.county_fips AS peer, row_number() OVER (
    PARTITION BY a.county_fips ORDER BY round(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2), 8), b.county_fips) AS place
  FROM points a JOIN points b ON a.county_fips <> b.county_fips
), latest AS (
  SELECT county_fips, measure_id, max(year) AS year, arg_max(data_value, year) AS data_value FROM trend GROUP BY ALL
)
SELECT l.county_fips, l.measure_id, l.year, l.data_value, list(r.peer ORDER BY r.place) AS peers,
       count(t.data_value) AS peers_reporting, avg(t.data_value) AS peer_avg,
       count(*) FILTER (t.data_value < l.data_value) AS peers_lower
FROM latest l JOIN ranked r ON r.county_fips = l.county_fips AND r.place <= 10
LEFT JOIN trend t ON t.county_fips = r.peer AND t.measure_id = l.measure_id AND t.year = l.year
GROUP BY ALL"""
