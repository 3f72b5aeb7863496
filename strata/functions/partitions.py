"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_text_work(df: DataFrame) -> DataFrame:
    """Give per-row text work at least one partition per core.

    ``df`` is a file scan (with filters and projections only): counting its splits
    plans no job, whereas on a plan with an exchange it would run the exchange early.
    Large inputs already arrive in many splits and are left alone (no shuffle); a small
    table read from one or two files is spread round-robin, so that decoding, regular
    expressions and chunking are not confined to one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
