"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins at run time
# (a side that turns out small is broadcast, skewed partitions are split) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python text steps receive whole documents (up to about a megabyte each); smaller
    # Arrow batches bound the memory of one batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
}


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of input on ``cores`` cores.

    Scans split files into ``target_partition_bytes`` pieces; the initial shuffle width
    gives every shuffle partition about that much data (and at least two waves of tasks
    per core), and adaptive execution coalesces partitions that turn out smaller and
    splits skewed ones. For 100 TB and 256 MB targets that is about 400,000 initial
    shuffle partitions, coalesced at run time.
    """
    width = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "strata",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``extra``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder set on the context).
    Jobs never fall back to a machine-local folder: without the setting they fail.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder the session names.

    A session can carry ``spark.checkpoint.dir`` in its SQL settings while its context
    has no checkpoint folder (the setting was made after the context started); the
    context is then pointed at that same folder.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
