"""Stable, content-derived identifiers and hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*cols: Column | str) -> Column:
    """SHA-256 hex id of an ordered tuple of values.

    The tuple is serialised as a JSON array of strings, which is injective, so
    different tuples give different ids and equal tuples equal ids on every run.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.sha2(F.to_json(F.array(*parts)), 256)


def text_hash(col: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c, 256)
