"""Survey API responses: JSON payloads that hold a header row and one row per county."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import compose_county_key

# Fields the indicator snapshot takes from each payload row, by header name.
INDICATOR_FIELDS = ["NAME", "S1701_C03_001E", "S1901_C01_012E", "state", "county"]

INDICATOR_SNAPSHOT_COLUMNS = INDICATOR_FIELDS + ["county_fips", "acs_year", "source_url"]


def strip_query_param(url: Column | str, name: str = "key") -> Column:
    """The URL without the query parameter ``name=...`` and the '&' that joins it."""
    c = F.col(url) if isinstance(url, str) else url
    # Parameter followed by another one: drop it with its trailing '&'.
    c = F.regexp_replace(c, rf"([?&]){name}=[^&#]*&", "$1")
    # Last parameter: drop it with its leading '&'.
    c = F.regexp_replace(c, rf"&{name}=[^&#]*", "")
    # Only parameter: keep the '?'.
    return F.regexp_replace(c, rf"\?{name}=[^&#]*", "?")


_VALUE = r'(?:null|"[^"\\]*+(?:\\.[^"\\]*+)*+")'
_ROW = rf"\[\s*+(?:{_VALUE}\s*+(?:,\s*+{_VALUE}\s*+)*+)?\]"
# A JSON array of arrays of strings or nulls, and nothing after it. Parsing alone would turn
# numbers and objects into strings and ignore what follows the closing bracket.
STRING_MATRIX = rf"^\s*+\[\s*+(?:{_ROW}\s*+(?:,\s*+{_ROW}\s*+)*+)?\]\s*+$"


def _reason(payload: Column, matrix: Column) -> Column:
    all_arrays = F.forall(matrix, lambda e: e.isNotNull())
    return (
        F.when(payload.isNull(), "null_payload")
        .when(matrix.isNull() | ~payload.rlike(STRING_MATRIX), "malformed_json")
        .when(~all_arrays, "malformed_json")
        .when(F.size(matrix) < 1, "no_header")
        .when(F.size(matrix) < 2, "no_data_rows")
    )


def payload_rows(responses: DataFrame,
                 fields: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split survey responses into indicator snapshot rows and a reject report.

    A payload is valid when it is non-null JSON, an array of arrays of strings or
    nulls, with a header element and at least one data element. Every data element
    of every valid response becomes one row (retries are not deduplicated); fields
    are looked up by header name, so a reordered header still maps correctly.

    ``fields`` are the header names to extract (the indicator fields by default; they
    must include ``state`` and ``county``, which compose the county key).
    Returns ``(rows, rejects)`` where rejects has ``request_id, reason``.
    """
    fields = list(fields or INDICATOR_FIELDS)
    matrix = F.from_json(F.col("payload"), "array<array<string>>")
    checked = responses.select(
        "request_id", "acs_year", "request_url",
        matrix.alias("matrix"),
        _reason(F.col("payload"), matrix).alias("reason"),
    )
    rejects = checked.where(F.col("reason").isNotNull()).select("request_id", "reason")

    valid = checked.where(F.col("reason").isNull())
    elements = valid.select(
        "acs_year", "request_url",
        F.element_at("matrix", 1).alias("header"),
        F.explode(F.slice("matrix", 2, F.size("matrix"))).alias("element"),
    )
    values = []
    for name in fields:
        pos = F.array_position(F.col("header"), name).cast("int")
        values.append(
            F.when(pos > 0, F.try_element_at(F.col("element"), pos)).alias(name))
    rows = elements.select(
        *values,
        F.col("acs_year").cast("int").alias("acs_year"),
        strip_query_param("request_url").alias("source_url"),
    ).select(
        *fields,
        compose_county_key(F.col("state"), F.col("county")).alias("county_fips"),
        "acs_year",
        "source_url",
    )
    return rows, rejects
