"""Shards of near-equal bytes by a histogram sort.

Rows are ordered by a 126-bit key: a hash of their text, then one of the row itself, so
equal texts lie side by side. Shard boundaries are found without moving rows. Each pass
counts the exact bytes below 1,024 evenly spaced keys inside every range that still holds
a boundary, and narrows the range to the step in which the boundary must lie. A boundary
is settled once a counted key is within ``tolerance`` of its share. Coarse keys come
first, so equal texts are split between shards only where a group is too large for one.
Then every row gets its shard by comparison, and the rows are exchanged once to be numbered.

Odd input: null texts are empty ones; repeated rows are separate rows; all columns given are
returned; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import number_in_groups, saved
from strata.sources.tables import table_scan

SHARDS = 24
TOLERANCE = 0.001
HALF_BITS = 63
PROBE_BITS = 10
ROWS_PER_PART = 200_000


def _half(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 1)


def _at_least(key: int) -> Column:
    """Whether a row's key is ``key`` or more."""
    high, low = key >> HALF_BITS, key & ((1 << HALF_BITS) - 1)
    if high >> HALF_BITS:
        return F.lit(False)
    return (F.col("_high") > high) | ((F.col("_high") == high) & (F.col("_low") >= low))


def _step(first: int, width: int) -> Column:
    """The number of the step of ``width`` keys, counted from ``first``, that holds a row."""
    name, shift = ("_high", HALF_BITS) if width >> HALF_BITS else ("_low", 0)
    start = (first >> shift) & ((1 << HALF_BITS) - 1)
    return F.shiftright(F.col(name) - F.lit(start), (width >> shift).bit_length() - 1)


def _step_width(width: int) -> int:
    """How far apart the keys counted in a range of ``width`` keys lie."""
    return max(1 << HALF_BITS if width > 1 << HALF_BITS else 1, width >> PROBE_BITS)


def find_splitters(keyed: DataFrame, size: str, shards: int, tolerance: float) -> list[int]:
    """The first key of each shard but the first."""
    total = keyed.agg(F.sum(size)).first()[0] or 0
    # Per boundary: the first key and width of the range that holds it, and the bytes before.
    ranges = {i: (0, 1 << 2 * HALF_BITS, 0) for i in range(1, shards)} if total else {}
    found = dict.fromkeys(range(1, shards), 1 << 2 * HALF_BITS)
    while ranges:
        active = sorted({(first, width) for first, width, _ in ranges.values()})
        number = reduce(
            lambda case, r: case.when(
                _at_least(r[1][0]) & ~_at_least(r[1][0] + r[1][1]),
                F.struct(F.lit(r[0]).alias("range"),
                         _step(r[1][0], _step_width(r[1][1])).alias("step"))),
            enumerate(active), F.when(F.lit(False), F.lit(None)))
        counts: dict[tuple[int, int], list[tuple[int, int, int]]] = {r: [] for r in active}
        for row in (keyed.groupBy(number.alias("at")).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n"))
                    .where("at is not null").collect()):
            counts[active[row["at"]["range"]]].append((row["at"]["step"], row["bytes"], row["n"]))
        for i, (first, width, before) in list(ranges.items()):
            step = _step_width(width)
            share = total * i / shards
            for place, amount, n in sorted(counts[first, width]):
                if before + amount >= share:
                    break
                before += amount
            low, high = share - before, before + amount - share
            if min(low, high) <= tolerance * total / shards or n == 1 or step == 1:
                found[i] = first + (place + (high < low)) * step
                del ranges[i]
            else:
                ranges[i] = (first + place * step, step, before)
    return [found[i] for i in range(1, shards)]


def shard_by_bytes(rows: DataFrame, content: Column, size: str, shards: int = SHARDS,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, a number from 0 without gaps within the shard.

    ``content`` is what makes rows belong together, and ``size`` names their bytes."""
    keyed = saved(rows.withColumns({
        "_high": _half(F.xxhash64(content)),
        "_low": _half(F.xxhash64(F.monotonically_increasing_id()))}))
    splitters = find_splitters(keyed, size, shards, tolerance)
    shard = reduce(lambda n, key: n + _at_least(key).cast("int"), splitters, F.lit(0))
    parts = max(1, keyed.count() // shards // ROWS_PER_PART)
    return number_in_groups(keyed.withColumn("shard", shard), ["shard"], ["_high", "_low"],
                            F.pmod("_low", F.lit(parts)), "slot").drop("_high", "_low")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of ``documents`` in one of 24 shards of near-equal bytes."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = table_scan(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_content"))
    return shard_by_bytes(rows, F.col("_content"), "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
