"""Expected-result SQL (DuckDB dialect) for the structured-lane jobs, over the landed tables
registered as views under their own names. Tests compare each job with its SQL.

The fragments build Silver outcomes, Silver indicators and Gold as CTEs; each query
constant is a complete statement.
"""

# Conformed and flagged outcome rows.
_OUTCOMES_FLAGGED = r"""
outcomes_conformed AS (
  SELECT
    lpad(trim(CAST(LocationID AS VARCHAR), ' '), 5, '0') AS county_fips,
    CAST(Year AS INTEGER) AS year,
    trim(StateAbbr, ' ') AS state_abbr,
    trim(StateDesc, ' ') AS state_name,
    trim(LocationName, ' ') AS county_name,
    upper(trim(MeasureId, ' ')) AS measure_id,
    trim(Measure, ' ') AS measure_name,
    CASE WHEN regexp_matches(trim(Data_Value, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
           OR regexp_matches(trim(Data_Value, ' '), '^[+-]?(nan|inf|infinity)$', 'i')
         THEN TRY_CAST(trim(Data_Value, ' ') AS DOUBLE) END AS data_value,
    source_system, source_path, ingestion_ts
  FROM outcome_records
),
outcomes_flagged AS (
  SELECT *,
    coalesce(county_fips IS NULL OR length(county_fips) <> 5, false) AS f_fips,
    data_value IS NULL AS f_null_value,
    coalesce(data_value < 0 OR data_value > 100 OR isnan(data_value), false) AS f_range,
    coalesce(measure_id IS NULL OR measure_id = '', false) AS f_measure,
    ingestion_ts IS NULL AS f_ts
  FROM outcomes_conformed
),
silver_outcomes AS (
  SELECT county_fips, year, state_abbr, state_name, county_name, measure_id, measure_name,
         data_value, source_system, source_path, ingestion_ts
  FROM outcomes_flagged
  WHERE NOT (f_fips OR f_null_value OR f_range OR f_measure OR f_ts)
),
outcome_quarantine AS (
  SELECT county_fips, year, state_abbr, state_name, county_name, measure_id, measure_name,
         data_value, source_system, source_path, ingestion_ts,
         concat_ws(';',
           CASE WHEN f_fips THEN 'invalid_county_fips' END,
           CASE WHEN f_null_value THEN 'null_data_value' END,
           CASE WHEN f_range THEN 'data_value_out_of_range_0_100' END,
           CASE WHEN f_measure THEN 'null_measure_id' END,
           CASE WHEN f_ts THEN 'null_ingestion_ts' END) AS dq_failed_rules,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dq_run_ts
  FROM outcomes_flagged
  WHERE f_fips OR f_null_value OR f_range OR f_measure OR f_ts
)"""

# Survey payload rows, then indicator rows as the CSV type inference sees them
# (digit-only codes become integers) and conformed.
_INDICATORS_FLAGGED = r"""
responses AS (
  SELECT request_id, acs_year, request_url, payload,
         TRY_CAST(TRY_CAST(payload AS JSON) AS VARCHAR[][]) AS m
  FROM acs_responses
),
valid_responses AS (
  SELECT * FROM responses
  WHERE payload IS NOT NULL AND m IS NOT NULL AND len(m) >= 2
    AND NOT list_contains(list_transform(m, lambda e: e IS NULL), true)
),
payload_elements AS (
  SELECT acs_year, request_url, m[1] AS header, unnest(m[2:]) AS e FROM valid_responses
),
indicator_rows AS (
  SELECT
    e[list_position(header, 'NAME')] AS NAME,
    e[list_position(header, 'S1701_C03_001E')] AS S1701_C03_001E,
    e[list_position(header, 'S1901_C01_012E')] AS S1901_C01_012E,
    e[list_position(header, 'state')] AS state,
    e[list_position(header, 'county')] AS county,
    CAST(acs_year AS INTEGER) AS acs_year,
    regexp_replace(regexp_replace(regexp_replace(request_url,
      '([?&])key=[^&#]*&', '\1'), '&key=[^&#]*', ''), '\?key=[^&#]*', '?') AS source_url
  FROM payload_elements
),
indicator_snapshot AS (
  SELECT NAME, S1701_C03_001E, S1901_C01_012E, state, county,
         CASE WHEN state IS NOT NULL AND county IS NOT NULL
              THEN lpad(state, CAST(greatest(length(state), 2) AS INTEGER), '0')
                   || lpad(county, CAST(greatest(length(county), 3) AS INTEGER), '0') END AS county_fips,
         acs_year, source_url
  FROM indicator_rows
),
indicators_conformed AS (
  SELECT
    lpad(CAST(TRY_CAST(county_fips AS BIGINT) AS VARCHAR), 5, '0') AS county_fips,
    acs_year,
    trim(NAME, ' ') AS county_label,
    lpad(CAST(TRY_CAST(state AS BIGINT) AS VARCHAR), 2, '0') AS state_fips,
    lpad(CAST(TRY_CAST(county AS BIGINT) AS VARCHAR), 3, '0') AS county_fips_3,
    TRY_CAST(S1701_C03_001E AS DOUBLE) AS poverty_pct,
    TRY_CAST(S1901_C01_012E AS DOUBLE) AS median_household_income,
    source_url,
    'census_acs' AS source_system,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_ts
  FROM indicator_snapshot
),
indicators_flagged AS (
  SELECT *,
    coalesce(county_fips IS NULL OR length(county_fips) <> 5, false) AS f_fips,
    poverty_pct IS NULL AS f_null_poverty,
    coalesce(poverty_pct < 0 OR poverty_pct > 100 OR isnan(poverty_pct), false) AS f_poverty_range,
    median_household_income IS NULL AS f_null_income,
    coalesce(median_household_income < 0, false) AS f_income_negative,
    ingestion_ts IS NULL AS f_ts
  FROM indicators_conformed
),
silver_indicators AS (
  SELECT * FROM indicators_flagged
  WHERE NOT (f_fips OR f_null_poverty OR f_poverty_range OR f_null_income
             OR f_income_negative OR f_ts)
),
indicator_quarantine AS (
  SELECT *,
         concat_ws(';',
           CASE WHEN f_fips THEN 'invalid_county_fips' END,
           CASE WHEN f_null_poverty THEN 'null_poverty_pct' END,
           CASE WHEN f_poverty_range THEN 'poverty_pct_out_of_range_0_100' END,
           CASE WHEN f_null_income THEN 'null_median_household_income' END,
           CASE WHEN f_income_negative THEN 'median_household_income_negative' END,
           CASE WHEN f_ts THEN 'null_ingestion_ts' END) AS dq_failed_rules
  FROM indicators_flagged
  WHERE f_fips OR f_null_poverty OR f_poverty_range OR f_null_income
        OR f_income_negative OR f_ts
)"""

_GOLD = r"""
gold AS (
  SELECT o.county_fips, o.year AS health_year, o.state_abbr, o.state_name, o.county_name,
         o.measure_id, o.measure_name, o.data_value, i.acs_year, i.poverty_pct,
         i.median_household_income, o.source_system AS health_source_system,
         i.source_system AS socio_source_system, o.ingestion_ts AS health_ingestion_ts,
         i.ingestion_ts AS socio_ingestion_ts,
         CASE WHEN o.data_value >= 30 THEN 'very_high' WHEN o.data_value >= 20 THEN 'high'
              WHEN o.data_value >= 10 THEN 'moderate' ELSE 'low' END AS health_burden_band,
         CASE WHEN i.poverty_pct >= 20 THEN 'high_poverty'
              WHEN i.poverty_pct >= 12 THEN 'moderate_poverty'
              ELSE 'lower_poverty' END AS poverty_band
  FROM silver_outcomes o JOIN silver_indicators i ON o.county_fips = i.county_fips
)"""

WITH_SILVER = "WITH " + _OUTCOMES_FLAGGED.strip() + ",\n" + _INDICATORS_FLAGGED.strip()
WITH_GOLD = WITH_SILVER + ",\n" + _GOLD.strip()

SILVER_OUTCOMES_SQL = "WITH " + _OUTCOMES_FLAGGED.strip() + "\nSELECT * FROM silver_outcomes"

OUTCOME_QUARANTINE_SQL = "WITH " + _OUTCOMES_FLAGGED.strip() + "\nSELECT * FROM outcome_quarantine"

INDICATORS_LANDING_SQL = WITH_SILVER + "\nSELECT * FROM indicator_snapshot"

SILVER_QUALITY_AUDIT_SQL = WITH_SILVER + r"""
, metrics AS (
  SELECT 'health_outcomes' AS dataset, count(*) AS rows_total,
         count(*) FILTER (WHERE NOT (f_fips OR f_null_value OR f_range OR f_measure OR f_ts)) AS rows_clean
  FROM outcomes_flagged
  UNION ALL
  SELECT 'socioeconomic_indicators', count(*),
         count(*) FILTER (WHERE NOT (f_fips OR f_null_poverty OR f_poverty_range OR f_null_income
                                     OR f_income_negative OR f_ts))
  FROM indicators_flagged
)
SELECT 'silver' AS layer, dataset, CAST(rows_total AS BIGINT) AS rows_total,
       CAST(rows_clean AS BIGINT) AS rows_clean,
       CAST(rows_total - rows_clean AS BIGINT) AS rows_quarantine,
       CASE WHEN rows_total = 0 THEN 0.0 ELSE rows_clean / rows_total END AS pass_rate,
       CASE WHEN rows_total = 0 THEN 'FAIL' WHEN rows_total - rows_clean > 0 THEN 'WARN'
            ELSE 'PASS' END AS status,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS run_ts
FROM metrics"""

QUARANTINE_RULE_COUNTS_SQL = WITH_SILVER + r"""
, failures AS (
  SELECT 'health_outcomes' AS dataset, dq_failed_rules FROM outcome_quarantine
  UNION ALL
  SELECT 'socioeconomic_indicators', dq_failed_rules FROM indicator_quarantine
), exploded AS (
  SELECT dataset, unnest(list_distinct(string_split(dq_failed_rules, ';'))) AS rule,
         len(string_split(dq_failed_rules, ';')) = 1 AS only_rule
  FROM failures
)
SELECT dataset, rule, CAST(count(*) AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE only_rule) AS BIGINT) AS only_rule_rows
FROM exploded GROUP BY dataset, rule"""

GOLD_SQL = WITH_GOLD + "\nSELECT * FROM gold"

RECONCILE_AVERAGE_SQL = WITH_GOLD + r"""
, g AS (SELECT round(avg(data_value), 6) AS gold_avg FROM gold WHERE measure_id = 'DIABETES'),
s AS (
  SELECT round(avg(data_value), 6) AS silver_avg FROM silver_outcomes
  WHERE measure_id = 'DIABETES'
    AND county_fips IN (SELECT county_fips FROM gold WHERE measure_id = 'DIABETES')
)
SELECT 'DIABETES' AS measure_id, gold_avg, silver_avg, abs(gold_avg - silver_avg) AS avg_diff,
       (abs(gold_avg - silver_avg) IS NULL OR abs(gold_avg - silver_avg) <= 0.0001) AS passed
FROM g, s"""

GOLD_VALIDATION_SQL = WITH_GOLD + r"""
, g AS (SELECT round(avg(data_value), 6) AS gold_avg FROM gold WHERE measure_id = 'DIABETES'),
s AS (
  SELECT round(avg(data_value), 6) AS silver_avg FROM silver_outcomes
  WHERE measure_id = 'DIABETES'
    AND county_fips IN (SELECT county_fips FROM gold WHERE measure_id = 'DIABETES')
),
sizes AS (
  SELECT CAST(count(*) AS BIGINT) AS rows_total,
         CAST(count(*) FILTER (WHERE county_fips IS NULL OR measure_id IS NULL
                               OR data_value IS NULL OR poverty_pct IS NULL) AS BIGINT)
           AS rows_null_key_metrics
  FROM gold
)
SELECT 'gold' AS layer, 'health_equity_stats' AS dataset, rows_total, rows_null_key_metrics,
       gold_avg AS gold_diabetes_avg, silver_avg AS silver_diabetes_avg,
       abs(gold_avg - silver_avg) AS diabetes_avg_diff,
       CASE WHEN rows_total = 0 OR rows_null_key_metrics > 0
                 OR abs(gold_avg - silver_avg) > 0.0001 THEN 'FAIL' ELSE 'PASS' END AS status,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS run_ts
FROM sizes, g, s"""

POST_RUN_CHECKS_SQL = WITH_GOLD + r"""
SELECT 'silver_outcomes' AS check_table, 'county_fips' AS check_column,
       CAST(count(*) FILTER (WHERE county_fips IS NULL) AS BIGINT) AS value FROM silver_outcomes
UNION ALL SELECT 'silver_outcomes', 'measure_id', CAST(count(*) FILTER (WHERE measure_id IS NULL) AS BIGINT) FROM silver_outcomes
UNION ALL SELECT 'silver_outcomes', 'data_value', CAST(count(*) FILTER (WHERE data_value IS NULL) AS BIGINT) FROM silver_outcomes
UNION ALL SELECT 'silver_outcomes', 'ingestion_ts', CAST(count(*) FILTER (WHERE ingestion_ts IS NULL) AS BIGINT) FROM silver_outcomes
UNION ALL SELECT 'silver_indicators', 'county_fips', CAST(count(*) FILTER (WHERE county_fips IS NULL) AS BIGINT) FROM silver_indicators
UNION ALL SELECT 'silver_indicators', 'poverty_pct', CAST(count(*) FILTER (WHERE poverty_pct IS NULL) AS BIGINT) FROM silver_indicators
UNION ALL SELECT 'silver_indicators', 'median_household_income', CAST(count(*) FILTER (WHERE median_household_income IS NULL) AS BIGINT) FROM silver_indicators
UNION ALL SELECT 'silver_indicators', 'ingestion_ts', CAST(count(*) FILTER (WHERE ingestion_ts IS NULL) AS BIGINT) FROM silver_indicators
UNION ALL SELECT 'gold', 'county_fips', CAST(count(*) FILTER (WHERE county_fips IS NULL) AS BIGINT) FROM gold
UNION ALL SELECT 'gold', 'measure_id', CAST(count(*) FILTER (WHERE measure_id IS NULL) AS BIGINT) FROM gold
UNION ALL SELECT 'gold', 'data_value', CAST(count(*) FILTER (WHERE data_value IS NULL) AS BIGINT) FROM gold
UNION ALL SELECT 'gold', 'poverty_pct', CAST(count(*) FILTER (WHERE poverty_pct IS NULL) AS BIGINT) FROM gold
UNION ALL SELECT 'outcome_quarantine', NULL, CAST(count(*) AS BIGINT) FROM outcome_quarantine
UNION ALL SELECT 'indicator_quarantine', NULL, CAST(count(*) AS BIGINT) FROM indicator_quarantine"""

DUPLICATE_KEYS_SQL = "WITH " + _OUTCOMES_FLAGGED.strip() + r"""
SELECT county_fips, measure_id, year, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT data_value) AS BIGINT) AS distinct_values
FROM silver_outcomes GROUP BY county_fips, measure_id, year HAVING count(*) > 1"""

COUNTY_DIMENSION_SQL = "WITH " + _OUTCOMES_FLAGGED.strip() + r"""
, ranked AS (
  SELECT county_fips, state_abbr, state_name, county_name,
         row_number() OVER (PARTITION BY county_fips
                            ORDER BY state_abbr ASC NULLS LAST, state_name ASC NULLS LAST,
                                     county_name ASC NULLS LAST) AS rn
  FROM silver_outcomes
), variants AS (
  SELECT county_fips, CAST(count(*) AS BIGINT) AS name_variants FROM (
    SELECT DISTINCT county_fips, state_abbr, state_name, county_name FROM silver_outcomes) t
  GROUP BY county_fips
)
SELECT r.county_fips, r.state_abbr, r.state_name, r.county_name, v.name_variants
FROM ranked r JOIN variants v ON r.county_fips = v.county_fips WHERE r.rn = 1"""

ORPHAN_KEYS_SQL = WITH_SILVER + r"""
SELECT county_fips, CAST(count(*) AS BIGINT) AS outcome_rows,
       CAST(count(DISTINCT measure_id) AS BIGINT) AS measures
FROM silver_outcomes
WHERE county_fips NOT IN (SELECT county_fips FROM silver_indicators WHERE county_fips IS NOT NULL)
GROUP BY county_fips"""

INDICATOR_DUPLICATE_COUNTIES_SQL = WITH_SILVER + r"""
SELECT county_fips, CAST(count(*) AS BIGINT) AS indicator_rows,
       list_sort(list_distinct(list(acs_year))) AS acs_years,
       CAST(count(DISTINCT poverty_pct) AS BIGINT) AS distinct_poverty
FROM silver_indicators GROUP BY county_fips HAVING count(*) > 1"""

GOLD_JOIN_LOSS_SQL = WITH_GOLD + r"""
, s AS (
  SELECT measure_id, count(*) AS silver_rows,
         count(*) FILTER (WHERE county_fips NOT IN (
           SELECT county_fips FROM silver_indicators WHERE county_fips IS NOT NULL)) AS unmatched_rows
  FROM silver_outcomes GROUP BY measure_id
), g AS (SELECT measure_id, count(*) AS gold_rows FROM gold GROUP BY measure_id)
SELECT s.measure_id, CAST(silver_rows AS BIGINT) AS silver_rows,
       CAST(unmatched_rows AS BIGINT) AS unmatched_rows,
       CAST(coalesce(gold_rows, 0) AS BIGINT) AS gold_rows,
       CAST(coalesce(gold_rows, 0) - (silver_rows - unmatched_rows) AS BIGINT) AS extra_rows
FROM s LEFT JOIN g ON s.measure_id IS NOT DISTINCT FROM g.measure_id"""

FRESHNESS_SQL = r"""
SELECT source_system, max(ingestion_ts) AS latest_ingestion_ts, CAST(count(*) AS BIGINT) AS rows,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' - max(ingestion_ts) > INTERVAL 30 DAY AS is_stale
FROM outcome_records GROUP BY source_system"""

OUTCOME_UPSERT_LATEST_SQL = "WITH " + _OUTCOMES_FLAGGED.strip() + r"""
, ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY county_fips, measure_id, year
    ORDER BY ingestion_ts DESC NULLS LAST, state_abbr DESC NULLS LAST,
             state_name DESC NULLS LAST, county_name DESC NULLS LAST,
             measure_name DESC NULLS LAST, data_value DESC NULLS LAST,
             source_system DESC NULLS LAST, source_path DESC NULLS LAST) AS rn
  FROM silver_outcomes
)
SELECT county_fips, year, state_abbr, state_name, county_name, measure_id, measure_name,
       data_value, source_system, source_path, ingestion_ts
FROM ranked WHERE rn = 1"""

TYPE_CHECK_SQL = r"""
WITH r AS (
  SELECT
    count(*) FILTER (WHERE LocationID IS NOT NULL AND TRY_CAST(
      CASE WHEN regexp_matches(trim(CAST(LocationID AS VARCHAR), ' '), '^[+-]?[0-9]+$')
           THEN trim(CAST(LocationID AS VARCHAR), ' ') END AS INTEGER) IS NULL) AS loc,
    count(*) FILTER (WHERE Year IS NOT NULL AND TRY_CAST(Year AS INTEGER) IS NULL) AS yr,
    count(*) FILTER (WHERE Data_Value IS NOT NULL AND NOT (
      regexp_matches(trim(Data_Value, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
      OR regexp_matches(trim(Data_Value, ' '), '^[+-]?(nan|inf|infinity)$', 'i'))) AS dv
  FROM outcome_records
)
SELECT 'LocationID' AS column_name, 'int' AS expected_type, true AS present, CAST(loc AS BIGINT) AS failed_casts FROM r
UNION ALL SELECT 'Year', 'int', true, CAST(yr AS BIGINT) FROM r
UNION ALL SELECT 'StateAbbr', 'string', true, CAST(0 AS BIGINT) FROM r
UNION ALL SELECT 'StateDesc', 'string', true, CAST(0 AS BIGINT) FROM r
UNION ALL SELECT 'LocationName', 'string', true, CAST(0 AS BIGINT) FROM r
UNION ALL SELECT 'MeasureId', 'string', true, CAST(0 AS BIGINT) FROM r
UNION ALL SELECT 'Measure', 'string', true, CAST(0 AS BIGINT) FROM r
UNION ALL SELECT 'Data_Value', 'double', true, CAST(dv AS BIGINT) FROM r"""

LATEST_RUNS_SQL = r"""
SELECT * FROM dq_run_log ORDER BY run_ts DESC, dataset ASC LIMIT 10"""

QUALITY_TREND_SQL = r"""
SELECT dataset, run_ts, pass_rate,
       lag(pass_rate) OVER w AS prev_pass_rate,
       pass_rate - lag(pass_rate) OVER w AS pass_rate_change,
       CAST(sum(CASE WHEN status <> 'FAIL' THEN 1 ELSE 0 END) OVER w_run AS DOUBLE)
         / count(*) OVER w_run AS non_fail_share
FROM dq_run_log
WINDOW w AS (PARTITION BY dataset ORDER BY run_ts, status NULLS FIRST, pass_rate NULLS FIRST,
             rows_total, rows_clean, rows_quarantine, layer),
       w_run AS (PARTITION BY dataset ORDER BY run_ts, status NULLS FIRST, pass_rate NULLS FIRST,
                 rows_total, rows_clean, rows_quarantine, layer
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

EVAL_SCORECARD_SQL = r"""
WITH per AS (
  SELECT question_id, CAST(count(*) AS BIGINT) AS responses,
         avg(CAST(grounded AS DOUBLE)) AS grounded_rate,
         avg(CAST(citation_correct AS DOUBLE)) AS citation_rate,
         avg(CAST(relevant AS DOUBLE)) AS relevance_rate,
         avg(CAST(failed AS DOUBLE)) AS failure_rate,
         quantile_cont(CAST(latency_ms AS DOUBLE), 0.95) AS p95_latency_ms
  FROM answer_scores GROUP BY ROLLUP (question_id)
)
SELECT question_id, responses, grounded_rate, citation_rate, relevance_rate, failure_rate,
       p95_latency_ms,
       coalesce(grounded_rate >= 0.80 AND citation_rate >= 0.85 AND relevance_rate >= 0.80
                AND failure_rate < 0.10 AND p95_latency_ms <= 15000, false) AS meets_targets
FROM per"""

MEASURE_YEAR_TREND_SQL = "WITH " + _OUTCOMES_FLAGGED.strip() + r"""
, yearly AS (
  SELECT county_fips, measure_id, year, max(data_value) AS data_value
  FROM silver_outcomes s
  WHERE year IS NOT NULL AND ingestion_ts = (
    SELECT max(ingestion_ts) FROM silver_outcomes l
    WHERE l.county_fips = s.county_fips AND l.measure_id = s.measure_id AND l.year = s.year)
  GROUP BY ALL
)
SELECT y.county_fips, y.measure_id, y.year, y.data_value, p.data_value AS prev_data_value,
       y.data_value - p.data_value AS change
FROM yearly y LEFT JOIN yearly p
  ON p.county_fips = y.county_fips AND p.measure_id = y.measure_id AND p.year = y.year - 1"""

OUTCOME_VALUE_HISTORY_SQL = "WITH " + _OUTCOMES_FLAGGED.strip() + r"""
, loads AS (
  SELECT county_fips, measure_id, year, ingestion_ts, max(data_value) AS data_value
  FROM silver_outcomes GROUP BY ALL
), compared AS (
  SELECT *, lag(data_value) OVER (PARTITION BY county_fips, measure_id, year ORDER BY ingestion_ts) AS before
  FROM loads
), begun AS (
  SELECT * FROM compared WHERE before IS DISTINCT FROM data_value
)
SELECT county_fips, measure_id, year,
       CAST(count(*) OVER (w ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version, data_value,
       ingestion_ts AS valid_from, lead(ingestion_ts) OVER w AS valid_to,
       lead(ingestion_ts) OVER w IS NULL AS is_current
FROM begun WINDOW w AS (PARTITION BY county_fips, measure_id, year ORDER BY ingestion_ts)"""

COUNTY_KEY_AUDIT_SQL = r"""
WITH keys AS (
  SELECT trim(CAST(LocationID AS VARCHAR), ' ') AS key FROM outcome_records
), judged AS (
  SELECT lpad(key, 5, '0') AS county_fips, key,
         CASE WHEN regexp_full_match(key, '[0-9]{5}') THEN 'exact'
              WHEN regexp_full_match(key, '[0-9]{1,4}') THEN 'padded' ELSE 'malformed' END AS kind
  FROM keys
)
SELECT county_fips, count(*) FILTER (WHERE kind = 'exact') AS exact_rows,
       count(*) FILTER (WHERE kind = 'padded') AS padded_rows,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed_rows,
       coalesce(list_sort(list(DISTINCT key) FILTER (WHERE kind = 'malformed' AND key IS NOT NULL)), []) AS malformed_keys
FROM judged GROUP BY county_fips"""

EVAL_RUN_COMPARISON_SQL = r"""
WITH results AS (
  SELECT eval_run, question_id,
         min(CASE WHEN NOT failed AND grounded AND citation_correct AND relevant THEN 1 ELSE 0 END) AS passes
  FROM answer_scores GROUP BY ALL
), runs AS (
  SELECT r.eval_run, max(b.eval_run) AS prev_eval_run
  FROM (SELECT DISTINCT eval_run FROM results) r
  LEFT JOIN (SELECT DISTINCT eval_run FROM results) b ON b.eval_run < r.eval_run GROUP BY ALL
)
SELECT r.eval_run, r.prev_eval_run, count(b.question_id) AS common_questions,
       avg(n.passes) FILTER (WHERE b.question_id IS NOT NULL) AS pass_rate, avg(b.passes) AS prev_pass_rate,
       count(*) FILTER (WHERE b.passes = 1 AND n.passes = 0) AS newly_failing,
       count(*) FILTER (WHERE b.passes = 0 AND n.passes = 1) AS newly_passing
FROM runs r JOIN results n ON n.eval_run = r.eval_run
LEFT JOIN results b ON b.eval_run = r.prev_eval_run AND b.question_id = n.question_id
GROUP BY ALL"""
