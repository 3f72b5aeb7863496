"""Reading the input tables of a folder and writing job output tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_scan(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def files_fingerprint(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A fingerprint of the files of some tables: it changes when a file is added, removed or
    written again. Only the file listing is read, not the files."""
    paths = [f"{base_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").load(paths).select(
        F.xxhash64("path", "length", "modificationTime").alias("h"))
    n, xor, total = files.agg(F.count("h"), F.bit_xor("h"), F.sum(F.pmod("h", F.lit(2147483647)))).first()
    return f"{n}:{xor}:{total}"


def is_absent(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_if_exists(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table ``name`` of a folder, or None if the folder has none."""
    try:
        return table_scan(spark, base_dir, name)
    except AnalysisException as error:
        if not is_absent(error):
            raise
        return None


@dataclass(frozen=True)
class Lakehouse:
    """Tables stored as Parquet folders under ``root/schema``.

    ``overwrite`` is a full refresh (the table's rows and columns are replaced, so a
    rerun adds no rows); ``append`` keeps history; ``alias`` publishes a table under a
    second name as a view; ``write_version`` writes a new immutable version and points
    the table's name at it.
    """

    spark: SparkSession
    root: str
    schema: str = "strata"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.schema}/{name}"

    def overwrite(self, df: DataFrame, name: str,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh. With ``partition_by`` the table is written in one folder per
        key value, so filters on the key read only matching folders; the rows are
        first rebalanced on the key (adaptive execution splits a hot key over several
        files and merges small ones)."""
        if partition_by:
            (df.hint("rebalance", *partition_by).write.mode("overwrite")
               .partitionBy(*partition_by).parquet(self.path(name)))
            # Folder names carry no types: read them with the written ones ('007' is no number).
            return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a history table (one more set of files; nothing is read back)."""
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_if_exists(self, name: str) -> DataFrame | None:
        try:
            return self.read(name)
        except AnalysisException as error:
            if not is_absent(error):
                raise
            return None

    def replace_partitions(self, df: DataFrame, name: str, partition_col: str) -> None:
        """Overwrite only the partitions of ``name`` whose ``partition_col`` values occur
        in ``df``; the other partitions are left as they are. ``df`` must not read from
        ``name`` itself (cut its lineage first, for example with ``checkpoint``)."""
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(partition_col)
           .parquet(self.path(name)))

    def alias(self, name: str, alias: str) -> DataFrame:
        df = self.read(name)
        df.createOrReplaceTempView(alias)
        return df

    def write_version(self, df: DataFrame, name: str, inputs: str = "",
                      partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and repoint ``name`` to it.

        A version's folder is written once and never changed or removed, so readers of an
        older version are not disturbed; whoever owns the tables removes versions that nobody
        reads any more. The pointer is a one-row table naming the current version, its schema
        and ``inputs``, a fingerprint of what it was made from.
        """
        target = f"{self.path(name)}/versions/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:6]}"
        if partition_by:
            df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(target)
        else:
            df.write.parquet(target)
        pointer = self.spark.createDataFrame([(target, df.schema.json(), inputs)],
                                             "path string, schema string, inputs string")
        pointer.coalesce(1).write.mode("overwrite").parquet(f"{self.path(name)}/current")
        current = self._version(target, df.schema)
        current.createOrReplaceTempView(name)
        return current

    def _version(self, path: str, schema: StructType) -> DataFrame:
        # Folder names carry no types: read them with the written ones ('007' is no number).
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def read_current(self, name: str, inputs: str | None = None) -> DataFrame | None:
        """The version ``name`` currently points at, or None before its first version and, if
        ``inputs`` are given, where it was made from others."""
        try:
            pointer = self.spark.read.parquet(f"{self.path(name)}/current")
        except AnalysisException as error:
            if not is_absent(error):
                raise
            return None
        row = pointer.first()
        if row is None or inputs not in (None, row["inputs"]):
            return None
        return self._version(row["path"], StructType.fromJson(json.loads(row["schema"])))

    def up_to_date(self, name: str, inputs: str, build: Callable[[], DataFrame],
                   partition_by: list[str] | None = None) -> DataFrame:
        """The current version of ``name``, built anew only if it was made from other inputs."""
        found = self.read_current(name, inputs)
        return self.write_version(build(), name, inputs, partition_by) if found is None else found


@dataclass(frozen=True)
class Database:
    """Named tables in a database of Spark's catalog, which every later session can read.

    ``root`` is the shared folder that holds their files. A refresh writes a new folder and
    replaces the table, so that readers of the earlier files are not disturbed; whoever owns
    the database removes folders that no table names."""

    spark: SparkSession
    name: str
    root: str

    def create(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)}")

    def full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the rows and columns of a table."""
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("path", f"{self.root}/{table}/{uuid.uuid4().hex}").saveAsTable(self.full_name(table), "parquet")
        return self.spark.table(self.full_name(table)).select(*df.columns)

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a history table, which keeps its earlier rows even if the catalog lost it."""
        if not self.spark.catalog.tableExists(self.full_name(table)):
            columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema)
            self.spark.sql(f"CREATE TABLE {self.full_name(table)} ({columns}) USING parquet "
                           f"LOCATION '{self.root}/{table}/history'")
        df.write.mode("append").insertInto(self.full_name(table))

    def alias(self, table: str, second_name: str) -> None:
        """Publish a table under a second name, for as long as the database lasts."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(second_name)} AS "
                       f"SELECT * FROM {self.full_name(table)}")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
