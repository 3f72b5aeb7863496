"""Scans and sinks: Parquet tables, CSV snapshots, landed binary files, survey payloads."""
