"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Every document is its token ids and one end id. Documents longer than a sequence are cut
into full pieces and a rest; all others stay whole. Pieces are then packed in two steps:

* Large pieces, over a third of the capacity, fit at most twice into a sequence. Each is
  matched with the largest other one that still fits beside it.
* Smaller pieces follow in order of falling length, each into the sequence with the
  smallest gap that holds it; a new sequence starts only when no gap does.

Pieces of one length are interchangeable, so the packing is planned on the number of
pieces per length, and whole runs of alike sequences are filled at once. The plan's size
depends on the capacity, not on the number of documents. Pieces are numbered within their
length by Spark and look up their place in the plan.

Odd input: a null or empty text is a piece of the end id alone; rows that repeat a doc_id are
packed each on its own; other columns are not read; an empty table gives no sequences.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import number_in_groups, saved
from strata.llm.tokens import KeptTokenizer
from strata.sources.tables import table_scan

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
# About so many pieces are numbered by one task.
PIECES_PER_PART = 200_000


class _Sequences:
    """Runs of alike sequences by the gap they have left, and what was placed in them."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.gaps: list[int] = []
        self.opened = 0
        self.placed: list[tuple[int, int, int, int]] = []  # length, count, sequence, offset

    def _leave(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in self.runs:
                self.runs[gap] = []
                insort(self.gaps, gap)
            self.runs[gap].append((first, count))

    def open(self, lengths: list[int], count: int) -> None:
        """Start ``count`` sequences that each begin with pieces of ``lengths``."""
        offset = 0
        for length in lengths:
            self.placed.append((length, count, self.opened, offset))
            offset += length
        self._leave(self.capacity - offset, self.opened, count)
        self.opened += count

    def fill(self, length: int, count: int) -> None:
        """Place ``count`` pieces, each into the smallest gap that holds it."""
        while count:
            at = bisect_left(self.gaps, length)
            if at == len(self.gaps):
                self.open([], -(-count // (self.capacity // length)))
                continue
            gap = self.gaps[at]
            first, size = self.runs[gap].pop()
            if not self.runs[gap]:
                del self.runs[gap], self.gaps[at]
            used = min(size, count)
            self.placed.append((length, used, first, self.capacity - gap))
            self._leave(gap - length, first, used)
            self._leave(gap, first + used, size - used)
            count -= used


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, given their ``counts`` per length.

    Rows are (length, first number, sequence, offset): pieces of that length numbered from
    there on go into consecutive sequences at that offset. Sorted by length and number.
    """
    left = {length: n for length, n in counts.items() if n}
    sequences = _Sequences(capacity)
    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        one = large[-1]
        fitting = bisect_left(large, capacity - one + 1) - 1
        other = large[fitting] if fitting >= 0 else None
        if other == one and left[one] == 1:
            other = large[fitting - 1] if fitting else None
        if other is None:
            sequences.open([one], left[one])
            left[one] = 0
        else:
            pairs = left[one] // 2 if other == one else min(left[one], left[other])
            sequences.open([one, other], pairs)
            left[one] -= pairs
            left[other] -= pairs
        large = [length for length in large if left[length]]
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        sequences.fill(length, left[length])
    placed = np.array(sorted(sequences.placed), dtype=np.int64).reshape(-1, 4)
    earlier = np.cumsum(placed[:, 1]) - placed[:, 1]
    starts = np.searchsorted(placed[:, 0], placed[:, 0])
    placed[:, 1] = earlier - earlier[starts]
    return placed


def _pieces(kept: Broadcast[KeptTokenizer], capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = kept.value.get(), np.array([END_ID], dtype="<u4")
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                ids = np.concatenate((ids.astype("<u4"), end))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _places(plan: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give numbered pieces their sequence and offset."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            wanted = (batch.column("length").to_numpy() << 48) + batch.column("number").to_numpy()
            row = np.searchsorted(keys, wanted, side="right") - 1
            sequence = plan[row, 2] + wanted - keys[row]
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(plan[row, 3])],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``docs`` with their place: sequence_id, and offset in the sequence.

    ``tokenizer_dir`` holds the vocabulary; by default the folder named by the environment
    variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        definition = f.read()
    pieces = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(docs.sparkSession.sparkContext.broadcast(KeptTokenizer(definition)), capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    parts = max(1, sum(counts.values()) // PIECES_PER_PART)
    numbered = number_in_groups(pieces, ["length"], ["doc_id", "piece"],
                                F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)), "number")
    return numbered.mapInArrow(
        _places(plan_packing(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of ``documents`` packed into sequences of 4,096 tokens."""
    return pack_documents(table_scan(spark, base_dir, "documents"))
