"""Inputs shared by the jobs: the folder of landed tables and the job output area.

A job takes ``(spark, base_dir)``: ``base_dir`` holds the landed tables as Parquet
(``outcome_records``, ``acs_responses``, ``landed_files``, ...). Tables the jobs write
go under the cluster's shared folder (``spark.checkpoint.dir``), in a sub-folder
keyed by the input folder so that two inputs never share output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.conform import (
    SILVER_INDICATOR_COLUMNS, SILVER_OUTCOME_COLUMNS, conform_indicators, conform_outcomes,
)
from strata.operators.gold import gold_fact
from strata.operators.quality import (
    clean_rows, flag_rows, indicator_rules, outcome_rules, quarantine_rows,
)
from strata.session import shared_dir
from strata.sources.csv import csv_scan, csv_sink
from strata.sources.survey import payload_rows
from strata.sources.tables import Lakehouse, files_fingerprint, table_scan

# Run time used when a job is not given one, so that reruns are repeatable.
DEFAULT_RUN_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)

OUTCOME_SOURCE_SYSTEM = "cdc_places"
INDICATOR_SOURCE_SYSTEM = "census_acs"


def lakehouse(spark: SparkSession, base_dir: str) -> Lakehouse:
    """Output area for jobs reading ``base_dir``."""
    key = hashlib.sha256(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Lakehouse(spark, f"{shared_dir(spark)}/strata-{key}")


def stamp_lineage(df: DataFrame, source_path: str, source_system: str,
                  run_ts: datetime) -> DataFrame:
    """Add ``ingestion_ts`` (the run time), ``source_path`` and ``source_system``."""
    return df.withColumns({
        "ingestion_ts": F.lit(run_ts).cast("timestamp"),
        "source_path": F.lit(source_path),
        "source_system": F.lit(source_system),
    })


@dataclass
class StructuredInputs:
    """Bronze and Silver DataFrames of one structured run (lazy, not yet written).

    Indicators are loaded when first asked for, so jobs on outcomes alone need no survey data.
    """

    outcome_bronze: DataFrame
    load_indicators: Callable[[], DataFrame]
    run_ts: datetime
    strict_keys: bool = False

    @cached_property
    def indicator_bronze(self) -> DataFrame:
        return self.load_indicators()

    @property
    def outcomes_flagged(self) -> DataFrame:
        return flag_rows(conform_outcomes(self.outcome_bronze, self.strict_keys), outcome_rules())

    @property
    def indicators_flagged(self) -> DataFrame:
        return flag_rows(conform_indicators(self.indicator_bronze), indicator_rules())

    @property
    def silver_outcomes(self) -> DataFrame:
        return clean_rows(self.outcomes_flagged, SILVER_OUTCOME_COLUMNS)

    @property
    def silver_indicators(self) -> DataFrame:
        return clean_rows(self.indicators_flagged, SILVER_INDICATOR_COLUMNS)

    @property
    def outcome_quarantine(self) -> DataFrame:
        return quarantine_rows(self.outcomes_flagged, SILVER_OUTCOME_COLUMNS,
                               outcome_rules(), self.run_ts)

    @property
    def indicator_quarantine(self) -> DataFrame:
        return quarantine_rows(self.indicators_flagged, SILVER_INDICATOR_COLUMNS,
                               indicator_rules(), self.run_ts)

    @property
    def gold(self) -> DataFrame:
        return gold_fact(self.silver_outcomes, self.silver_indicators)


def responses_fingerprint(responses: DataFrame) -> str:
    """A content fingerprint of the survey responses (one aggregate over the table):
    row count, XOR and bounded sum of row hashes. Equal tables give equal prints."""
    row_hash = F.xxhash64(*[F.col(c) for c in responses.columns])
    row = responses.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(row_hash).alias("x"),
        F.sum(F.pmod(row_hash, F.lit(2147483647))).alias("s"),
    ).first()
    return hashlib.sha256(f"{row['n']}:{row['x']}:{row['s']}".encode()).hexdigest()[:16]


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its success marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def land_indicator_snapshot(spark: SparkSession, base_dir: str, snapshot_root: str
                            ) -> tuple[DataFrame, DataFrame, str]:
    """Turn the survey responses into the indicator CSV snapshot under ``snapshot_root``.

    The snapshot folder is named by a fingerprint of the responses and written once:
    landing the same responses again reuses it, and different responses get a new
    folder, so a snapshot is never replaced while a query still reads it.
    Returns the snapshot rows, the reject report of invalid responses and the path.
    """
    responses = table_scan(spark, base_dir, "acs_responses")
    rows, rejects = payload_rows(responses)
    path = f"{snapshot_root.rstrip('/')}/{responses_fingerprint(responses)}"
    if not _complete(spark, path):
        csv_sink(rows, path)
    return rows, rejects, path


def load_indicator_bronze(spark: SparkSession, snapshot_path: str, run_ts: datetime) -> DataFrame:
    """Indicator Bronze: the CSV snapshot read with inferred types, lineage stamped."""
    return stamp_lineage(csv_scan(spark, snapshot_path), snapshot_path,
                         INDICATOR_SOURCE_SYSTEM, run_ts)


def structured_inputs(spark: SparkSession, base_dir: str,
                      run_ts: datetime = DEFAULT_RUN_TS, strict_keys: bool = False) -> StructuredInputs:
    """The Bronze and Silver DataFrames of a folder; the indicator snapshot is landed on
    first use.

    ``outcome_records`` is the outcome Bronze table as landed. ``strict_keys`` quarantines
    outcome rows whose location is not 1 to 5 digits.
    """
    def indicators() -> DataFrame:
        _, _, snapshot = land_indicator_snapshot(
            spark, base_dir, lakehouse(spark, base_dir).path("landing/indicator_snapshots"))
        return load_indicator_bronze(spark, snapshot, run_ts)

    return StructuredInputs(table_scan(spark, base_dir, "outcome_records"), indicators, run_ts, strict_keys)


# The Gold fact, stored in versions that are partitioned by measure.
GOLD_TABLE = "gold_health_equity"
GOLD_INPUTS = ("outcome_records", "acs_responses")


def write_gold(spark: SparkSession, base_dir: str, gold: DataFrame) -> DataFrame:
    """Store ``gold`` as the current Gold table."""
    return lakehouse(spark, base_dir).write_version(
        gold, GOLD_TABLE, files_fingerprint(spark, base_dir, *GOLD_INPUTS), ["measure_id"])


def gold_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored Gold table; it is built first only if there is none or its landed tables have
    changed since. The DataFrame stays on its version, whatever is stored later, and a filter
    on the measure reads the folders of that measure only."""
    return lakehouse(spark, base_dir).up_to_date(
        GOLD_TABLE, files_fingerprint(spark, base_dir, *GOLD_INPUTS),
        lambda: structured_inputs(spark, base_dir).gold, ["measure_id"])
