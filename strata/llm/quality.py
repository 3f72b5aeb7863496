"""Quality rules on text statistics and on lines that a host repeats across documents.

The first rules look at one document: too few words, or too much of it covered by
three-word runs that it repeats. The last looks across documents. Lines are normalised and
hashed, and each host's distinct documents are counted per line. A line in more than
``max_documents`` of them is page furniture (menus, notices, headers); a document left
with less than ``min_share_left`` of its words once such lines are removed is depleted
and rejected.

Copies of one text count as one document, or they would make all of its lines look like
furniture. Documents that differ anywhere count each.

Odd input: a null text is an empty one and fails the rules; a null source is a host of
its own; repeated rows are judged alike and all returned; a null doc_id is a value like
any other; columns other than doc_id, text and source are not read. An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import (
    WHITE_SPACE, WHITE_SPACE_RUN, broadcast_if_small, let, row_key, same_row, words,
)
from strata.sources.tables import table_scan

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DOCUMENTS = 50
MIN_SHARE_LEFT = 0.3


def _shift(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits)


def repeated_run_words(tokens: Column) -> Column:
    """How many words lie in a three-word run that occurs at least twice in ``tokens``.

    Each run's hash and position share one long, so that a sort of longs brings equal
    runs together; the position takes only the bits that this text's length needs.
    """
    def positions(ws: Column, bits: Column) -> Column:
        runs = F.transform(F.slice(ws, F.lit(1), F.size(ws) - 2), lambda w, i: _shift(
            "shiftleft", F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)), bits)
            .bitwiseOR(i.cast("long")))
        key = lambda x: _shift("shiftrightunsigned", x, bits)
        place = lambda x: x - _shift("shiftleft", key(x), bits)
        return let(F.sort_array(runs), lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (key(x) == key(F.get(s, k + 1))) | ((k > 0) & (key(x) == key(F.get(s, k - 1)))),
                place(x))),
            lambda p: p.isNotNull()))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    return let(tokens, lambda ws: F.when(F.size(ws) < 4, F.lit(0).cast("long")).otherwise(
        let(F.length(F.bin(F.size(ws))), lambda bits: let(F.sort_array(positions(ws, bits)), covered))))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol, line and repetition counts of each text, and ``base_failed``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = let(words(F.col(text)), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"), repeated_run_words(ws).alias("n_repeat_words")))
    return (docs
            .withColumn("_counts", counts)
            .withColumns({
                "n_words": F.col("_counts.n_words"),
                "word_chars": F.length(F.regexp_replace(body, WHITE_SPACE_RUN, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"),
                "n_repeat_words": F.col("_counts.n_repeat_words"),
            })
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
            .drop("_counts"))


def _document_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its hash, its words, and whether it is the first such
    line of its document."""
    normal = lambda line: F.lower(F.regexp_replace(F.btrim(line, F.lit(WHITE_SPACE)), WHITE_SPACE_RUN, " "))
    hashed = F.transform(
        F.filter(F.transform(F.split("text", "\n"), normal), lambda line: line != ""),
        lambda line: F.struct(F.xxhash64(line).alias("line"),
                              (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
                              .alias("words")))
    marked = let(F.sort_array(hashed), lambda s: F.transform(s, lambda x, k: F.struct(
        x["line"].alias("line"), x["words"].alias("words"),
        ((k == 0) | (F.get(s, k - 1)["line"] != x["line"])).alias("first"))))
    return (docs.select(F.coalesce("source", F.lit("")).alias("_host"), F.xxhash64("text").alias("_text"),
                        *[c.alias(n) for n, c in row_key("text", "source").items()], marked.alias("_lines"))
            .select("_host", "_id", "_print", "_text", F.inline("_lines")))


def depleted_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS,
                       min_share_left: float = MIN_SHARE_LEFT) -> DataFrame:
    """Row keys of the documents that consist mostly of lines their host repeats."""
    lines = _document_lines(docs)
    repeated = (lines.where("first").select("_host", "line", "_text").distinct()
                .groupBy("_host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents)
                .select("_host", "line", F.lit(True).alias("repeated")))
    return (lines.join(broadcast_if_small(repeated), ["_host", "line"], "left")
            .groupBy("_id", "_print")
            .agg(F.sum(F.when(F.col("repeated"), F.col("words")).otherwise(0)).alias("removed"),
                 F.sum("words").alias("all"))
            .where(F.col("all") - F.col("removed") < min_share_left * F.col("all"))
            .select("_id", "_print", F.lit(True).alias("depleted")))


def judge_quality(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` with its text statistics, ``base_failed`` and ``kept``."""
    gone = broadcast_if_small(depleted_documents(docs, **limits))
    gone = gone.withColumnsRenamed({"_id": "_gone_id", "_print": "_gone_print"})
    rows = text_statistics(docs).withColumns(row_key("text", "source"))
    return (rows.join(gone, same_row("_", "_gone_"), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull())
            .drop("_id", "_print", "_gone_id", "_gone_print", "depleted"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns."""
    judged = judge_quality(docs.select("doc_id", "text", "source", F.struct("*").alias("_row")))
    return judged.where("kept").select("_row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every row of ``documents``."""
    docs = table_scan(spark, base_dir, "documents").select("doc_id", "text", "source")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
