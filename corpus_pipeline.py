"""Turns a documents table into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and returns a
DataFrame; all but the last return the columns they were given. ``run`` applies them to
the ``documents`` table of a folder and writes each result to the cluster's shared folder
before the next step reads it, so that a lost executor never repeats earlier steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, near_duplicates, packing, quality
from strata.session import shared_dir
from strata.sources.tables import table_scan


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the rules on text statistics and repeated lines."""
    return quality.keep_good_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, table_scan(spark, base_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    docs = table_scan(spark, base_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
