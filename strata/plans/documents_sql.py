"""Expected-result SQL (DuckDB dialect) for the manifest checks of the document lane."""

MANIFEST_GATE_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       coalesce((SELECT list_sort(list(DISTINCT filename)) FROM file_manifest WHERE status = 'error'),
                CAST([] AS VARCHAR[])) AS failed_files,
       count(*) FILTER (WHERE status = 'error') = 0 AS passed
FROM file_manifest"""

DOCUMENT_LANDING_AUDIT_SQL = r"""
WITH expected AS (SELECT DISTINCT filename, url, local_path FROM file_manifest),
matched AS (
  SELECT e.filename, e.url, e.local_path, f.path, f.length
  FROM expected e LEFT JOIN landed_files f ON f.path = 'file:' || e.local_path
),
per_source AS (
  SELECT filename, url, min(local_path) AS local_path,
         arg_min(length, local_path) FILTER (WHERE path IS NOT NULL) AS landed_length,
         bool_or(path IS NOT NULL) AS landed
  FROM matched GROUP BY filename, url
)
SELECT '2025-01-01T00:00:00+00:00' AS run_ts_utc, filename, url, local_path,
       CASE WHEN landed THEN 'success' ELSE 'error' END AS status,
       CAST(CASE WHEN landed THEN landed_length ELSE 0 END AS BIGINT) AS file_size_bytes,
       CASE WHEN landed THEN '' ELSE 'file not landed' END AS error
FROM per_source"""
