"""Landed files read as rows of ``(path, modificationTime, length, content)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def binary_scan(spark: SparkSession, folder: str, pattern: str = "*",
                recursive: bool = True) -> DataFrame:
    """Every file under ``folder`` whose name matches ``pattern``, one row per file."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", str(recursive).lower())
            .load(folder))


def binary_stream(spark: SparkSession, folder: str, pattern: str = "*",
                  files_per_batch: int = 100) -> DataFrame:
    """Files arriving in ``folder`` as a stream (oldest first), ``files_per_batch`` per
    micro-batch."""
    return (spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .load(folder))
