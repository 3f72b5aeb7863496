"""Stretches of text that repeat with a period, and texts without the repetitions.

A run is a stretch of consecutive words in which words ``q`` apart are identical, for the
smallest such period ``q``, at least four periods and six words long, that no neighbouring
word extends. Runs are found with string synchronising sets (Kempa and Kociumaka, 2019):

1. Regions of periods under eight words are detected separately, by comparing all words
   with those 1 to 7 places on.
2. For each scale ``t`` = 8, 16, 32, ... positions are selected by the hashes of the ``t``
   words from each position on: one is selected if its hash, or that ``t`` places on, is the
   least of all between them. The choice depends on the next ``2 t`` words only, so equal
   contexts are selected alike wherever they stand, and any ``t`` neighbours that begin
   ``3 t`` words have one selected.
3. In a run of period ``q`` from ``t`` to ``2 t`` a selected position is followed by the same
   context ``q`` places on. Neighbouring selected positions of equal context so propose
   every such period, a few for each run.
4. A proposal is extended by comparing the words themselves, in growing steps.

The texts of a batch are searched together, with a word of its own between them. Work and
memory grow with a text's length times its logarithm; no text is cut.

Odd input: a null or empty text has no words and no runs; repeated rows and null ids give a row
each; words are compared as written, letter case included; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shingles import mix

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Periods below the first scale are detected by comparison.
FIRST_SCALE = 8
# Texts are searched together up to about so many words.
BLOCK_WORDS = 100_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of True that have at least ``least`` places."""
    at = np.flatnonzero(equal)
    if not len(at):
        return at, at
    cuts = np.flatnonzero(np.diff(at) != 1) + 1
    starts, ends = at[np.r_[0, cuts]], at[np.r_[cuts, len(at)] - 1] + 1
    long = ends - starts >= least
    return starts[long], (ends - starts)[long]


def _short_period_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of periods below the first scale."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, FIRST_SCALE):
        least = max(LEAST_WORDS, LEAST_PERIODS * period) - period
        for start, length in zip(*_stretches(words[period:] == words[:-period], least)):
            # A multiple of a stretch's smallest period covers the same words.
            found.setdefault((int(start), int(start + length) + period), period)
    return [(start, end, period) for (start, end), period in found.items()]


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    n = len(values) - width + 1
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max, dtype=np.uint64)))
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(onward[:n], before[width - 1:width - 1 + n])


def _proposals(prefix: np.ndarray, down: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods (``scale`` to twice that) proposed by equal contexts at one scale."""
    def hashes(at: np.ndarray | slice, length: int) -> np.ndarray:
        first = np.arange(len(prefix) - length)[at]
        return mix((prefix[first + length] - prefix[first]) * down[first])

    names = hashes(slice(None), scale)
    least = _least_ahead(names, scale + 1)
    selected = np.flatnonzero((names[:len(least)] == least) | (names[scale:] == least))
    contexts = hashes(selected, 2 * scale)
    order = np.argsort(contexts, kind="stable")
    ordered, places = contexts[order], selected[order]
    apart = places[1:] - places[:-1]
    good = np.flatnonzero((ordered[1:] == ordered[:-1]) & (apart >= scale) & (apart < 2 * scale))
    places, apart = places[:-1][good], apart[good]
    # Proposals of one period with common words belong to one run.
    order = np.lexsort((places, apart))
    places, apart = places[order], apart[order]
    new = np.ones(len(places), dtype=bool)
    new[1:] = (apart[1:] != apart[:-1]) | (places[1:] - places[:-1] > 2 * scale)
    return places[new], apart[new]


def _agreeing(one: np.ndarray, two: np.ndarray) -> int:
    """How many values two arrays share from their start on, compared in growing steps."""
    n, at, step = min(len(one), len(two)), 0, 64
    while at < n:
        other = one[at:min(at + step, n)] != two[at:min(at + step, n)]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, 2 * step
    return n


def _runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) in an array of word numbers; ``longest`` is the length
    of the longest text in it."""
    found = _short_period_runs(words)
    if longest < LEAST_PERIODS * FIRST_SCALE:
        return found
    steps = np.full(len(words), _BASE, dtype=np.uint64)
    steps[0] = 1
    up = np.cumprod(steps)
    steps[1:] = _INVERSE
    down = np.cumprod(steps)
    prefix = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * up, out=prefix[1:])
    scale = FIRST_SCALE
    while LEAST_PERIODS * scale <= longest:
        ends: dict[int, int] = {}
        for place, period in zip(*(x.tolist() for x in _proposals(prefix, down, scale))):
            if place < ends.get(period, 0):
                continue
            end = place + period + _agreeing(words[place:], words[place + period:])
            start = place - _agreeing(words[:place][::-1], words[:place + period][::-1])
            ends[period] = end - period
            if end - start >= LEAST_PERIODS * period:
                found.append((start, end, period))
        scale *= 2
    return found


def text_runs(texts: pa.Array) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words of each text, and its runs (start, length, period) in order."""
    at = 0
    while at < len(texts):
        numbers: dict[bytes, int] = {}
        parts, held, longest = [], 0, 0
        while at < len(texts) and (not parts or held < BLOCK_WORDS):
            words = (texts[at].as_py() or "").encode().split()
            parts.append(words)
            held, longest, at = held + len(words) + 1, max(longest, len(words)), at + 1
        new = count()
        joined = np.empty(held, dtype=np.int64)
        starts = np.cumsum([0, *(len(words) + 1 for words in parts)])
        for words, start in zip(parts, starts.tolist()):
            for word in set(words).difference(numbers):
                numbers[word] = next(new)
            joined[start:start + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            joined[start + len(words)] = next(new)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in parts]
        for start, end, period in _runs(joined, longest):
            text = int(np.searchsorted(starts, start, side="right")) - 1
            runs[text].append((start - int(starts[text]), end - start, period))
        yield from ((words, sorted(own, key=lambda r: (r[0], r[2]))) for words, own in zip(parts, runs))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside of runs and those of each run's first period, joined by spaces."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        runs, texts = [], []
        for words, own in text_runs(batch.column(1)):
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
            texts.append(without_repeats(words, own))
        yield pa.record_batch({"doc_id": batch.column(0), "runs": pa.array(runs, kind),
                               "collapsed": pa.array(texts, pa.binary()).cast(pa.string())})


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For each row its doc_id, its ``runs`` in order, and the ``collapsed`` text in which
    each run keeps its first period only."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _found, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row the number of runs, the one with most periods (of equal ones the first,
    then that of the smaller period; nulls without a run), and digests of runs and text."""
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"),
        (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
