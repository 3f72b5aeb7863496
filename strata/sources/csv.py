"""CSV snapshots with a header row.

Quotes inside values are doubled (``escape='"'``), leading and trailing spaces are
kept, and values may span lines, so text survives a write and read unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace the CSV snapshot at ``path`` (a folder of part files)."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read a header CSV; with no schema the column types are inferred from the data.

    A file whose values may span lines is read by one task. Where no value does, as in bulk
    extracts, ``multi_line=False`` lets Spark split large files."""
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", multi_line)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
