"""Benchmark passages inside training documents, found with spaced seeds.

Texts are compared as words, lower-cased and without punctuation. A seed is a mask over
seven neighbouring words of which two are ignored, so a substituted word there leaves the
hash unchanged. Items and documents are hashed at every word; a join of the hashes gives
hits, each with one alignment of an item to a document. The item's words are then compared
at that alignment and those beside it. A stretch is where at least five of seven neighbouring
words are the same. Inserted and missing words shift the alignment, so the stretches of near
alignments are joined. A document leaks the item if they have ``min_words`` equal words, or
``min_share`` of a shorter item; so it does if that share of the whole item is the same at
one alignment.

Odd input: null texts have no words and neither leak nor are leaked; items of fewer than
seven words cannot be told from chance and match nothing; repeated items are reported by
each item_id; repeated documents are reported once per doc_id and text; other columns are
not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, let, plain_words, row_key, same_row, windows
from strata.sources.tables import table_scan

# Positions of the words that each seed looks at.
SEEDS = ((0, 1, 3, 5, 6), (0, 1, 2, 4, 6), (0, 2, 3, 4, 6))
SPAN = 7
MIN_SAME = 5
MIN_SHARE = 0.6
MIN_WORDS = 13
# Stretches are joined if their alignments differ by at most so many words.
MAX_SHIFT = 10


def _seeds(df: DataFrame, keys: list[str], place: str) -> DataFrame:
    """One row per seed at every word: its hash and the word where it starts."""
    hashes = F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w))
    spans = let(hashes, lambda h: windows(h, SPAN, 1, F.size(h) - SPAN))
    seeds = F.array(*[F.xxhash64(F.lit(i), *[F.col(f"w{k}") for k in seed]) for i, seed in enumerate(SEEDS)])
    return (df.select(*keys, F.inline(spans))
            .select(*keys, F.col("at").alias(place), F.explode(seeds).alias("seed")))


def _stretches(same: Column) -> Column:
    """The places of the equal words that lie in a stretch; ``same`` has 1 for each equal word."""
    either = lambda values: F.coalesce(F.greatest(*values), F.lit(False))
    dense = F.transform(same, lambda _, i: sum(
        (F.coalesce(F.get(same, i + k), F.lit(0)) for k in range(SPAN)), F.lit(0)) >= MIN_SAME)
    return let(dense, lambda d: F.filter(
        F.transform(same, lambda x, i: F.when((x == 1) & either([F.get(d, i - k) for k in range(SPAN)]), i)),
        lambda i: i.isNotNull()))


def leaked_passages(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE,
                    min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item that it leaks: where the item starts (in words,
    from 0; below 0 if its first words are missing there), how many words agree, and the item's words."""
    items = benchmark.select("item_id", "text", F.xxhash64("item_id", "text").alias("_item"))
    keyed = docs.select("doc_id", "text").withColumns(row_key("text"))
    start = F.col("place") - F.col("item_place")
    hits = (_seeds(keyed, ["_id", "_print"], "place")
            .join(broadcast_if_small(_seeds(items, ["_item"], "item_place")), "seed")
            .select("_id", "_print", "_item", start.alias("start")).distinct()
            .groupBy("_id", "_print", "_item").agg(F.collect_list("start").alias("starts")))
    hits = broadcast_if_small(hits).withColumnsRenamed({"_id": "_hit_id", "_print": "_hit_print"})
    targets = items.select("item_id", "_item", plain_words(F.col("text")).alias("item"))
    beside = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.array(s - 1, s, s + 1))))
    same = lambda ws, at: F.transform("item", lambda w, i: F.coalesce((F.get(ws, at + i) == w).cast("int"), F.lit(0)))
    compared = let(plain_words(F.col("text")), lambda ws: F.transform(beside, lambda at: let(
        same(ws, at), lambda x: F.struct(at.alias("start"), F.size(F.array_remove(x, 0)).alias("agreeing"),
                                         _stretches(x).alias("places")))))
    aligned = (keyed.join(hits, same_row("_", "_hit_")).join(targets, "_item")
               .select("doc_id", "_print", "item_id", "_item",
                       F.size("item").alias("item_words"), F.inline(compared)))
    near = (Window.partitionBy("doc_id", "_print", "_item").orderBy("start")
            .rangeBetween(0, MAX_SHIFT))
    first = F.struct(F.coalesce(F.get("places", F.lit(0)), F.col("item_words")).alias("place"), "start")
    joined = F.size(F.array_distinct(F.flatten(F.collect_list("places").over(near))))
    needed = min_share * F.col("item_words")
    return (aligned.withColumns({"joined": joined, "first": F.min(first).over(near)})
            .where((F.col("agreeing") >= needed) | (F.col("joined") >= F.least(F.lit(min_words), needed)))
            .groupBy("doc_id", "_print", "item_id", "_item")
            .agg(F.max(F.struct(F.greatest("agreeing", "joined").alias("matched_words"), "item_words",
                                F.col("first.start").alias("start"))).alias("best"))
            .select("doc_id", "_print", "item_id", "best.start", "best.matched_words", "best.item_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with their own columns."""
    leaks = leaked_passages(docs, benchmark).select(
        F.col("doc_id").alias("_leak_id"), F.col("_print").alias("_leak_print")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), *[c.alias(n) for n, c in row_key("text").items()])
    return rows.join(broadcast_if_small(leaks), same_row("_", "_leak_"), "left_anti").select("_row.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item leaked by a row of ``documents``."""
    return leaked_passages(table_scan(spark, base_dir, "documents"),
                           table_scan(spark, base_dir, "benchmark")).drop("_print")
