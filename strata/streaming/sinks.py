"""Exactly-once micro-batch output.

Each micro-batch writes its rows into a partition named by its stream and batch id, and
replaces only that partition. A batch that is replayed after a failure (Structured
Streaming replays the last uncommitted batch with the same id and the same input)
overwrites what its first attempt may have written, so after any number of stops and
restarts every input row appears exactly once in the output. The stream's id is kept in
its checkpoint. A stream with a new checkpoint adds to the output and removes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STREAM_COLUMN = "stream_id"
BATCH_COLUMN = "batch_id"
# Stored size of the files that a job's micro-batch reads: enough work for many cores at once.
BYTES_PER_BATCH = 1 << 30


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    (df.withColumns({STREAM_COLUMN: F.lit(stream), BATCH_COLUMN: F.lit(batch_id).cast("bigint")})
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(STREAM_COLUMN, BATCH_COLUMN)
       .parquet(path))


def read_output(spark, path: str, schema: str | None = None) -> DataFrame:
    """All committed rows of a batch-partitioned output, without the batch columns.

    With a ``schema``, an output that no batch has written yet has no rows. Any other
    failure to read is raised."""
    try:
        return spark.read.parquet(path).drop(STREAM_COLUMN, BATCH_COLUMN)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def table_stream(spark: SparkSession, path: str, pattern: str = "*", files_per_batch: int = 1,
                 bytes_per_batch: int | None = None) -> DataFrame:
    """The rows of a Parquet table as a stream: ``files_per_batch`` files at a time or, if given,
    as many as make up ``bytes_per_batch`` (at least one). The table is a single file, or a folder
    of files of which those are read whose names match ``pattern``."""
    path = path.rstrip("/")
    schema = spark.read.option("pathGlobFilter", pattern).parquet(path).schema
    folder, _, name = path.rpartition("/")
    file = spark.read.format("binaryFile").load(path).select("path").first()
    if file is not None and file["path"].endswith(f"/{name}"):
        path, pattern = folder, name  # a stream reads folders only
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option("pathGlobFilter", pattern).option(*limit).parquet(path)
