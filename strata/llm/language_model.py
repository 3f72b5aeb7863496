"""Document scores by prediction by partial matching (PPM).

The model predicts each byte of a text from the five before it. Where the longest context
has not been followed by the byte, it pays for an escape and goes on to the next shorter
one, in which all bytes that the longer one has seen are excluded. Counts come from all
training documents; the escape of a context is weighted by its number of distinct successors.
Texts are read as their words: A-Z in lower case, one space between words, an end symbol.

The score is the log10 probability of the whole text. Beside it stands that of a plain
word-frequency model over the same words, where a word seen c times among N with V distinct
ones has the probability (c + 1) / (N + V + 1).

Up to ``max_grams`` different byte runs, every task holds the whole model. Beyond that it
holds the probabilities of the most frequent runs, and the others are worked out once each
from tables of all counts and joined. Words are looked up likewise. The scores are the same.

Odd input: a null or empty text has only the end symbol; a null doc_id counts as training;
repeated rows are each counted and scored; other columns than doc_id and text are not read;
without training rows every byte is equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import saved
from strata.llm.shingles import mix, word_blocks
from strata.sources.tables import table_scan

ORDER = 5
MAX_GRAMS = 6_000_000
FREQUENT_WORDS = 500_000
FOLDS, HELD_OUT_FOLD = 7, 2
# Counts are merged within a task once so many are waiting.
MERGE_AT = 3_000_000

EDGE = 0xFF  # before and after each text; no byte of UTF-8
END_WORD = 1  # stands for the end symbol among word hashes
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_GRAM, _WORD = 0, 1


def _streams(texts: pa.Array) -> Iterator[tuple]:
    """Blocks of (bytes, first and end of each text's predicted bytes, word hashes, spans, more).

    Each text's bytes follow ORDER bytes of context."""
    tail = None
    for data, hashes, first, _, spans, more in word_blocks(texts):
        counts = np.diff(spans)
        keep = np.zeros(len(data) + 1, dtype=bool)
        keep[:-1] = ~np.isin(data, np.array([32, 9, 10, 11, 12, 13], dtype=np.uint8))
        opens = np.array(spans[:-1])[counts > 0]  # each text's first word has no space before it
        spaced = np.ones(len(first), dtype=bool)
        if tail is None:
            spaced[opens] = False
        keep[first[spaced] - 1] = True
        data = _LOWER[data]
        data[first[spaced] - 1] = 32
        kept = np.flatnonzero(keep[:-1])
        begins = np.full(len(counts), len(data))
        begins[counts > 0] = first[opens] - (tail is not None)
        begins = np.minimum.accumulate(begins[::-1])[::-1]
        sizes = np.diff(np.append(np.searchsorted(kept, begins), len(kept)))
        steps = sizes + ORDER + (0 if more else 1)
        starts = np.cumsum(steps) - steps + ORDER
        stream = np.full(int(steps.sum()), EDGE, dtype=np.uint8)
        stream[np.arange(len(kept)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)] = data[kept]
        if tail is not None:
            stream[:ORDER] = tail
        tail = stream[-ORDER:].copy() if more else None
        yield stream, starts, starts + sizes + (0 if more else 1), hashes, spans, more


def _grams(stream: np.ndarray) -> np.ndarray:
    """The run of ORDER + 1 bytes that ends at each byte from ORDER on."""
    n = len(stream) - ORDER
    grams = np.zeros(n, dtype=np.int64)
    for k in range(ORDER + 1):
        grams = (grams << 8) | stream[k:n + k]
    return grams


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([c for _, c in parts])[order]
    if not len(keys):
        return keys, counts
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte runs and words in a task's training texts."""
    waiting: dict[int, list] = {_GRAM: [], _WORD: []}

    def counts(kind: int) -> pa.RecordBatch:
        keys, n = _merge(waiting[kind])
        waiting[kind] = []
        return pa.record_batch({"kind": pa.array(np.full(len(keys), kind, np.int32)),
                                "key": pa.array(keys), "n": pa.array(n)})

    for batch in batches:
        for stream, starts, ends, hashes, _, more in _streams(batch.column(0)):
            real = np.zeros(len(stream) + 1, dtype=np.int8)
            np.add.at(real, starts, 1)
            np.add.at(real, ends, -1)
            grams = _grams(stream)[np.cumsum(real)[ORDER:-1] > 0]
            words = hashes.view(np.int64)
            if not more:
                words = np.concatenate((words, np.full(len(starts), END_WORD)))
            for kind, found in ((_GRAM, grams), (_WORD, words)):
                if len(found):
                    waiting[kind].append(np.unique(found, return_counts=True))
                    if sum(len(k) for k, _ in waiting[kind]) > MERGE_AT:
                        yield counts(kind)
    for kind in waiting:
        if waiting[kind]:
            yield counts(kind)


class _Lookup:
    """Finds the row of integer keys in a table, by buckets of their mixed bits."""

    def __init__(self, keys: np.ndarray) -> None:
        self.bits = max(1, int(len(keys)).bit_length())
        bucket = self._bucket(keys)
        self.order = np.argsort(bucket, kind="stable")
        self.keys = np.append(keys[self.order], -1)
        self.starts = np.searchsorted(bucket[self.order], np.arange((1 << self.bits) + 1)).astype(np.int32)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Rows in bucket order, -1 where a key is missing."""
        bucket = self._bucket(wanted)
        at, end = self.starts[bucket], self.starts[bucket + 1]
        row = np.where((at < end) & (self.keys[at] == wanted), at, -1)
        open_ = np.flatnonzero((row < 0) & (at + 1 < end))
        at, end, step = at[open_], end[open_], 1
        while len(open_):
            hit = self.keys[at + step] == wanted[open_]
            row[open_[hit]] = at[hit] + step
            step += 1
            go_on = ~hit & (at + step < end)
            open_, at, end = open_[go_on], at[go_on], end[go_on]
        return row


class ByteModel:
    """Log10 probabilities of bytes given the ORDER bytes before them."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        log = lambda x: np.log10(np.maximum(x, 1)).astype(np.float32)
        self.levels = []  # by context length: lookup of runs, their log counts, contexts and their costs
        runs = {ORDER: (grams, counts)}
        for k in range(ORDER - 1, -1, -1):
            longer, n = runs[k + 1]
            runs[k] = _merge([(longer & ((1 << 8 * (k + 1)) - 1), n)])
        below = None
        for k in range(ORDER + 1):
            keys, n = runs[k]
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] >> 8 != keys[:-1] >> 8)))[:len(keys)]
            contexts = keys[starts] >> 8
            total = np.add.reduceat(n, starts) if len(keys) else n
            distinct = np.diff(np.append(starts, len(keys)))
            rest_total, rest_distinct = np.zeros_like(total), np.zeros_like(total)
            if below is not None and len(keys):
                low_keys, low_n, low_contexts, low_total, low_distinct = below
                shorter = np.searchsorted(low_keys, keys & ((1 << 8 * k) - 1))
                around = np.searchsorted(low_contexts, contexts & ((1 << 8 * (k - 1)) - 1))
                rest_total = low_total[around] - np.add.reduceat(low_n[shorter], starts)
                rest_distinct = low_distinct[around] - distinct
            below = keys, n, contexts, total, distinct
            find_run, find_context = _Lookup(keys), _Lookup(contexts)
            own, rest = log(total + distinct), log(rest_total + rest_distinct)
            costs = np.stack([own, log(distinct) - own, rest,
                              np.where(rest_distinct > 0, log(rest_distinct) - rest, 0)], axis=1)
            which = np.repeat(np.arange(len(contexts)), distinct)
            self.levels.append((find_run, log(n)[find_run.order], (log(n) - own[which])[find_run.order],
                                find_context, costs[find_context.order].astype(np.float32)))
        self.unseen = -np.log10(max(1, 256 - len(runs[0][0])))

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each run."""
        find_run, _, direct, _, _ = self.levels[ORDER]
        row = find_run.find(grams)
        result = direct[row].astype(np.float64) if len(direct) else np.zeros(len(grams))
        left = np.flatnonzero(row < 0)
        paid = np.zeros(len(left))
        total, escape = np.full(len(left), np.nan), np.zeros(len(left))  # set by a longer context
        for k in range(ORDER, -1, -1):
            find_run, log_n, _, find_context, costs = self.levels[k]
            run = grams[left] & ((1 << 8 * (k + 1)) - 1)
            context = find_context.find(run >> 8)
            known = context >= 0
            if not known.any():
                continue
            cost = costs[context]
            first = known & np.isnan(total)
            total[first], escape[first] = cost[first, 0], cost[first, 1]
            row = find_run.find(run)
            hit = row >= 0
            result[left[hit]] = paid[hit] + log_n[row[hit]] - total[hit]
            paid[known] += escape[known]
            total[known], escape[known] = cost[known, 2], cost[known, 3]
            left, paid, total, escape = left[~hit], paid[~hit], total[~hit], escape[~hit]
        result[left] = paid + self.unseen
        return result


class FrequentRuns:
    """Known log10 probabilities of some runs; NaN for all others."""

    def __init__(self, runs: np.ndarray, scores: np.ndarray) -> None:
        self.find_run = _Lookup(runs)
        self.scores = np.append(scores[self.find_run.order], np.nan).astype(np.float32)

    def score(self, grams: np.ndarray) -> np.ndarray:
        return self.scores[self.find_run.find(grams)].astype(np.float64)


def _last(run: Column | str, size: int) -> Column:
    """The last ``size`` bytes of a run."""
    return (F.col(run) if isinstance(run, str) else run).bitwiseAND(F.lit((1 << 8 * size) - 1))


class RunTables:
    """The model of ``ByteModel`` as tables, for any number of runs.

    Every join is between runs and their endings one byte shorter, or between runs and their
    contexts, so that at most 256 rows share a key."""

    def __init__(self, grams: DataFrame) -> None:
        self.runs = {ORDER: grams.select(F.col("key").alias("run"), "n")}
        for k in range(ORDER - 1, -1, -1):
            self.runs[k] = saved(self.runs[k + 1].groupBy(_last("run", k + 1).alias("run")).agg(F.sum("n").alias("n")))
        self.contexts: dict[int, DataFrame] = {}
        log = lambda x: F.log10(F.greatest(x, F.lit(1)))
        for k in range(ORDER + 1):
            runs, context = self.runs[k], F.shiftright("run", 8).alias("context")
            sums = [F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")]
            if k:
                below = self.runs[k - 1].toDF("low_run", "low_n")
                low = self.contexts[k - 1].select(F.col("context").alias("low_context"), F.col("total").alias("low_total"),
                                                  F.col("distinct").alias("low_distinct"))
                found = (runs.join(below, _last("run", k) == F.col("low_run"))
                         .groupBy(context).agg(*sums, F.sum("low_n").alias("seen"))
                         .join(low, _last("context", k - 1) == F.col("low_context"))
                         .withColumn("rest_total", F.col("low_total") - F.col("seen"))
                         .withColumn("rest_distinct", F.col("low_distinct") - F.col("distinct")))
            else:
                found = runs.groupBy(context).agg(*sums).withColumns({"rest_total": F.lit(0), "rest_distinct": F.lit(0)})
            own, rest = log(F.col("total") + F.col("distinct")), log(F.col("rest_total") + F.col("rest_distinct"))
            self.contexts[k] = saved(found.select(
                "context", "total", "distinct", own.alias("own"), (log(F.col("distinct")) - own).alias("escape"), rest.alias("rest"),
                F.when(F.col("rest_distinct") > 0, log(F.col("rest_distinct")) - rest).otherwise(0.0).alias("rest_escape")))

    def frequent(self, least: int) -> DataFrame:
        """The runs seen at least ``least`` times and their log10 probabilities."""
        return (self.runs[ORDER].where(F.col("n") >= least)
                .join(self.contexts[ORDER], F.shiftright("run", 8) == F.col("context"))
                .select("run", (F.log10("n") - F.col("own")).alias("score")))

    def score(self, wanted: DataFrame) -> DataFrame:
        """The log10 probability of the last byte of each ``run`` of ``wanted``, from the shortest context up.

        ``left`` is what is paid below a context in which the byte has not been seen."""
        unseen = -float(np.log10(max(1, 256 - self.runs[0].count())))
        answers = None
        for k in range(ORDER + 1):
            asked = (wanted.select(_last("run", k + 1).alias("run")).distinct()
                     .join(self.runs[k], "run", "left")
                     .join(self.contexts[k], F.shiftright("run", 8) == F.col("context"), "left"))
            left, shorter = F.lit(unseen), F.lit(unseen)
            if answers is not None:
                asked = asked.join(answers.toDF("low_run", "low_n", "low_left", "low_score"), _last("run", k) == F.col("low_run"))
                left = (F.when(F.col("low_n").isNotNull(), F.log10("low_n") - F.col("rest"))
                        .otherwise(F.col("rest_escape") + F.col("low_left")))
                shorter = F.col("low_score")
            answers = asked.select("run", "n", left.alias("left"), F.when(F.col("own").isNull(), shorter)
                                   .when(F.col("n").isNotNull(), F.log10("n") - F.col("own"))
                                   .otherwise(F.col("escape") + left).alias("score"))
        return answers.select("run", "score")


def _score(model, words) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_model, (find_word, log_word) = model.value, words.value
        for batch in batches:
            rows, score, base, n, rare, runs = [], 0.0, 0.0, 0, [], []
            for stream, starts, ends, hashes, spans, more in _streams(batch.column(1)):
                grams = _grams(stream)
                values = byte_model.score(grams)
                open_ = np.isnan(values)
                values = np.concatenate(([0.0], np.cumsum(np.where(open_, 0.0, values))))
                keys = hashes.view(np.int64)
                row = find_word.find(keys)
                known = np.where(row >= 0, log_word[row], 0.0) if len(log_word) else np.zeros(len(keys))
                for k, (a, b) in enumerate(zip(spans[:-1], spans[1:])):
                    start, end = starts[k] - ORDER, ends[k] - ORDER
                    score += values[end] - values[start]
                    runs.append(grams[start:end][open_[start:end]])
                    base += known[a:b].sum()
                    n += b - a
                    rare.append(keys[a:b][row[a:b] < 0])
                    if not more:
                        rows.append((score, base, n + 1, np.concatenate(rare), np.concatenate(runs)))
                        score, base, n, rare, runs = 0.0, 0.0, 0, [], []
            yield pa.record_batch({
                "doc_id": batch.column(0), "score": pa.array([r[0] for r in rows], pa.float64()),
                "frequent": pa.array([r[1] for r in rows], pa.float64()), "n_tokens": pa.array([r[2] for r in rows], pa.int64()),
                "rare": _lists([r[3] for r in rows]), "runs": _lists([r[4] for r in rows])})
    return run


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)], dtype=np.int32),
                                    np.concatenate([*values, np.empty(0, np.int64)]))


def _least_count(counts: DataFrame, limit: int) -> int:
    """A count that at most ``limit`` rows reach; 1 if all rows are within the limit."""
    least, total = 1, counts.count()
    while total > limit:
        least *= 2
        total = counts.where(F.col("n") >= least).count()
    return least


def _by_key(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two columns of ``pairs``, in order of the first."""
    keys, values = (column.to_numpy() for column in pairs.toArrow().columns)
    order = np.argsort(keys)
    return keys[order], values[order]


def score_documents(docs: DataFrame, held_out: str = "held_out", max_grams: int = MAX_GRAMS,
                    frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Scores of every row of ``docs`` by models trained on the rows not ``held_out``."""
    context = docs.sparkSession.sparkContext
    counts = saved(docs.where(~F.col(held_out)).select("text")
                   .mapInArrow(_count, "kind int, key long, n long")
                   .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    every = float(np.log10(size["tokens"] + size["distinct"] + 1))
    grams = counts.where(F.col("kind") == _GRAM).select("key", "n")
    least_run = _least_count(grams, max_grams)
    tables = RunTables(grams) if least_run > 1 else None
    model = context.broadcast(FrequentRuns(*_by_key(tables.frequent(least_run))) if tables else ByteModel(*_by_key(grams)))
    least = _least_count(words, frequent_words)
    keys, n = _by_key(words.where(F.col("n") >= least))
    find = _Lookup(keys)
    scored = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_score(model, context.broadcast((find, np.log10(n + 1.0)[find.order] - every))),
                    "doc_id long, score double, frequent double, n_tokens long, rare array<long>, runs array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    ends = int(n[keys == END_WORD][0]) if (keys == END_WORD).any() else (
        words.where(F.col("key") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    rare = (scored.select("row", F.explode("rare").alias("key"))
            .join(words.where(F.col("n") < least), "key", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0) - every).alias("rare_score"),
                                F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")))
    score = F.col("score")
    if tables:
        runs = scored.select("row", F.explode("runs").alias("run"))
        rest = (runs.join(tables.score(saved(runs.select("run").distinct())).withColumnRenamed("score", "run_score"), "run")
                .groupBy("row").agg(F.sum("run_score").alias("rest_score")))
        scored, score = scored.join(rest, "row", "left"), score + F.coalesce("rest_score", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - F.lit(int(not ends))).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rare_score", F.lit(0.0)) + float(np.log10(ends + 1)) - every).alias("base_score"),
        score.alias("score"))


def is_held_out() -> Column:
    """One document in seven, by its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")),
                  F.lit(FOLDS)) == HELD_OUT_FOLD


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every row of ``documents`` by models trained on six documents in seven."""
    docs = table_scan(spark, base_dir, "documents").select("doc_id", "text", is_held_out().alias("held_out"))
    return score_documents(docs).select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known",
                                        "train_tokens", "base_score", "score")
