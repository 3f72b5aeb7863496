"""Exact confirmation of candidate pairs of similar documents, on their whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, saved
from strata.llm.shingles import SHINGLE_WORDS, shingle_sets

# Least Jaccard similarity of linked documents.
SIMILARITY_PERCENT = 80
# So many members are compared with one copy of their centre by a task.
MEMBERS_PER_PART = 1000


def similar_sizes(one: str, two: str) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return ((100 * F.col(one) >= SIMILARITY_PERCENT * F.col(two))
            & (100 * F.col(two) >= SIMILARITY_PERCENT * F.col(one)))


def _whole_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.record_batch([*batch.select(["a", "part", "b"]).columns, pa.array(sets, pa.binary())],
                                  names=["a", "part", "b", "shingles"])
    return run


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members similar enough to their centre, whose own set comes before theirs."""
    place, centres = None, []
    for batch in batches:
        found = []
        for a, part, b, shingles in zip(*[batch.column(c).to_pylist() for c in ("a", "part", "b")],
                                        batch.column("shingles")):
            if place != (a, part):
                place, centres = (a, part), []
            one = np.frombuffer(shingles.as_buffer(), dtype=np.uint64)
            if b is None:
                centres.append(one.copy())
                continue
            for two in centres:
                both = np.sort(np.concatenate((one, two)))
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= SIMILARITY_PERCENT * (len(both) - common):
                    found.append((a, b))
                    break
        yield pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def confirmed(pairs: DataFrame, docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Those ``pairs`` (a, b) of document ids whose sets of ``width``-word shingles are similar
    enough. Every centre ``a`` meets its members in parts of bounded size, each with the
    centre's own set."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_PART).alias("parts"))
    placed = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
    wanted = placed.withColumn("node", F.col("b")).unionByName(
        placed.select("a", "part").distinct().withColumns({"b": F.lit(None).cast("long"), "node": F.col("a")}))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(broadcast_if_small(wanted), "node")
    return saved(texts.select("a", "part", "b", "text")
                 .mapInArrow(_whole_sets(width), "a long, part long, b long, shingles binary")
                 .repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
                 .mapInArrow(_linked, "a long, b long").distinct())
