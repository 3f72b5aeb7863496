"""County and state key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(col: Column | str, width: int) -> Column:
    """Text key of exactly ``width`` characters.

    The value is cast to text, trimmed of spaces and left-padded with zeros; a longer
    value keeps its first ``width`` characters (``lpad`` truncates). So ``1001`` gives
    ``01001``, the empty string ``00000`` and ``1234567`` ``12345``; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(F.trim(c.cast("string")), width, "0")


def pad_no_truncate(col: Column | str, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters, never cutting a longer value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def compose_county_key(state: Column | str, county: Column | str) -> Column:
    """Five-digit county key from a 2-digit state code and a 3-digit county code.

    Null when either part is null; padding never truncates.
    """
    return F.concat(pad_no_truncate(state, 2), pad_no_truncate(county, 3))


def is_proper_key(col: Column | str, width: int) -> Column:
    """Whether a key, without surrounding spaces, is 1 to ``width`` digits (0-9); false for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.trim(c.cast("string")).rlike(rf"\A[0-9]{{1,{width}}}\z"), F.lit(False))
