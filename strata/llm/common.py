"""Helpers shared by the corpus operators: words, local bindings, size-checked joins
and gapless numbering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import use_shared_checkpoints

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"

# A side of a join is broadcast only after its rows were counted and found to be fewer.
MAX_BROADCAST_ROWS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space (none for null)."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
                          .otherwise(F.split(t, WHITE_SPACE_RUN)))


def plain_words(text: Column) -> Column:
    """The words of a text in lower case and without punctuation."""
    return words(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")))


def windows(values: Column, width: int, step: int, last: Column | None = None) -> Column:
    """Structs (at, w0, w1, ...) of ``width`` neighbours of an array from every ``step``-th
    place on, up to ``last``; null beyond the array's end. Inlined as rows, their values are
    ordinary columns, on which expressions run compiled."""
    last = F.size(values) - 1 if last is None else last
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last, F.lit(step)),
        lambda i: F.struct(i.alias("at"), *[F.get(values, i + k).alias(f"w{k}") for k in range(width)])))


def row_key(*columns: str) -> dict[str, Column]:
    """Two columns that tell documents apart even where ids are null or repeated."""
    return {"_id": F.col("doc_id"), "_print": F.xxhash64("doc_id", *columns)}


def same_row(one: str, other: str) -> Column:
    """Whether the row keys with these column prefixes are equal."""
    return (F.col(f"{one}id").eqNullSafe(F.col(f"{other}id"))
            & (F.col(f"{one}print") == F.col(f"{other}print")))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so that
    a lost executor costs no recomputation and several readers see the same rows."""
    use_shared_checkpoints(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` saved, and marked for broadcast if it has at most ``max_rows`` rows.

    Beyond the limit it is returned unmarked and Spark joins it by a shuffle; the rows
    joined are the same."""
    kept = saved(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def number_in_groups(df: DataFrame, group: list[str], order: list[str], part: Column,
                     name: str) -> DataFrame:
    """Add ``name``: a number from 0 without gaps within each ``group``.

    ``part`` splits every group into bounded parts that are numbered in order of its
    value, so that a group holding much of the data is numbered by many tasks: rows are
    numbered inside their part, and start at the number of rows in earlier parts.
    """
    df = saved(df.withColumn("_part", part))
    counts = df.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_part").alias("_p"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(group):
        same = same & (F.col(c) == F.col(f"_g{i}"))
    return (df.withColumn("_inside", inside).join(broadcast_if_small(starts), same)
              .withColumn(name, F.col("_start") + F.col("_inside") - 1)
              .drop("_part", "_p", "_start", "_inside", *[f"_g{i}" for i in range(len(group))]))
