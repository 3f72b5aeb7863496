"""Near-duplicate documents by compressed MinHash sketches (HyperMinHash; Yu and Weber, 2017).

Two documents are linked when the Jaccard similarity of their sets of two-word shingles is
at least 0.8; each group of linked documents keeps the one with the smallest id.

1. Every shingle falls into one of ``k`` buckets by its hash. A bucket's register keeps the
   least remaining hash as its count of leading zeros and ten more bits. A sketch has 128
   registers: sets too small to fill as many buckets are hashed several times into fewer.
   ``k`` follows from the set's size, in steps of two; a set near the next step is sketched
   for both, so that linked documents always have sketches of one kind.
2. The registers are banded by fours. Linked documents agree in a band with a probability
   of at least 0.41, and miss each other in all 32 bands once in twenty million pairs.
3. The similarity of a pair that shares a band is estimated from its registers, less the
   agreement that the shortened registers show by chance. Pairs estimated below 0.55 (seven
   standard deviations under 0.8) go no further.
4. The others are confirmed on their whole shingle sets, so no pair is linked by mistake.

A family of thousands of copies would give millions of pairs. Documents of a band first meet
only its best-connected member, the one most like the original of a family. Those that this
leaves in different groups are compared in blocks of bounded size, each within one task: a bit
map of each set gives an upper bound of the overlap, and only pairs that pass become rows.

Odd input: a null or empty text has no shingles and is linked with nothing; a null doc_id is
not linked, gets a null component and is kept; rows that repeat a doc_id stand for one
document, linked by any of their texts, and are all returned; columns other than doc_id and
text are not read; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, saved
from strata.llm.components import connected_components
from strata.llm.shingles import fingerprint, mix, parity_map, shingle_sets
from strata.llm.verification import SIMILARITY_PERCENT, confirmed, similar_sizes
from strata.sources.tables import table_scan

SHINGLE_WORDS = 2
REGISTERS = 128
BAND_REGISTERS = 4
# Bits kept of a bucket's least hash after its leading zeros.
MANTISSA_BITS = 10
# A set has at least so many shingles per bucket, unless it has fewer than that.
LEAST_LOAD = 4
LEAST_ESTIMATE = 0.55
# Rows that are compared with each other in one task: askers, and those they ask.
BLOCK_ASKERS = 500
BLOCK_MEMBERS = 4000
EMPTY = np.uint16(0xFFFF)

SKETCH_COLUMNS = ("doc_id long, n long, print binary, bits binary, first boolean, level int, "
                  "registers binary, bands array<long>")


def _levels(n: int) -> list[int]:
    """The kinds of sketch (as powers of two of buckets) that a set of ``n`` shingles has."""
    if not n:
        return []
    top = REGISTERS.bit_length() - 1
    own = min(top, max(0, (n // LEAST_LOAD).bit_length() - 1))
    partner = min(top, max(0, (-(-5 * n // 4) // LEAST_LOAD).bit_length() - 1))
    return sorted({own, partner})


def _registers(sets: list[np.ndarray], level: int) -> np.ndarray:
    """The sketch of each set, a row of registers each, with 2 ** ``level`` buckets."""
    buckets, rounds = 1 << level, REGISTERS >> level
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    out = np.full((len(sets), REGISTERS), EMPTY, dtype=np.uint16)
    for turn in range(rounds):
        hashes = mix(values + np.uint64(0x9E3779B97F4A7C15 * (turn + 1) % (1 << 64)))
        place = owner * REGISTERS + turn * buckets + (hashes & np.uint64(buckets - 1)).astype(np.int64)
        # A float's exponent and first bits are the leading zeros and the mantissa.
        least = ((hashes >> np.uint64(11)) + np.uint64(1)).astype(np.float64)
        code = (least.view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)
        np.minimum.at(out.reshape(-1), place, code.astype(np.uint16))
    return out


def _band_keys(registers: np.ndarray, level: int) -> np.ndarray:
    """A hash per band of each sketch, different for every band and kind of sketch."""
    bands = np.ascontiguousarray(registers).view(np.uint64)
    salt = mix(np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(1000 * (level + 1)))
    return mix(mix(bands) ^ salt).astype(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document one row per kind of sketch; the first one stands for the document."""
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            sets = list(shingle_sets(part.column(1), SHINGLE_WORDS))
            kinds = [_levels(len(s)) for s in sets]
            rows, levels, registers, bands = [], [], [], []
            for level in sorted({level for kind in kinds for level in kind}):
                having = [i for i, kind in enumerate(kinds) if level in kind]
                sketch = _registers([sets[i] for i in having], level)
                rows += having
                levels += [level] * len(having)
                registers += [r.tobytes() for r in sketch]
                bands += list(_band_keys(sketch, level))
            without = [i for i, kind in enumerate(kinds) if not kind]
            rows += without
            blank = [None] * len(without)
            yield pa.record_batch({
                "doc_id": part.column(0).take(pa.array(rows, pa.int64())),
                "n": pa.array([len(sets[i]) for i in rows], pa.int64()),
                "print": pa.array([fingerprint(sets[i]) for i in rows], pa.binary()),
                "bits": pa.array([parity_map(sets[i]) for i in rows], pa.binary()),
                "first": pa.array([not kinds[i] or kinds[i][0] == level
                                   for i, level in zip(rows, levels + blank)], pa.bool_()),
                "level": pa.array(levels + blank, pa.int32()),
                "registers": pa.array(registers + blank, pa.binary()),
                "bands": pa.array(bands + blank, pa.list_(pa.int64()))})


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of two sets without a common shingle agree, with ``a`` and ``b``
    shingles a bucket: summed over counts of leading zeros, each with cells of one width."""
    a, b = (np.asarray(x, dtype=np.float64)[:, None] for x in (a, b))
    low = 0.5 ** np.arange(1, 54)
    width = low / (1 << MANTISSA_BITS)
    return (width * a * b / (a + b) * (np.exp(-(a + b) * low) - np.exp(-2 * (a + b) * low))).sum(axis=1)


def estimated_similarity(one: np.ndarray, two: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, corrected for chance agreement."""
    used = (one != EMPTY) | (two != EMPTY)
    share = ((one == two) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
    chance = chance_agreement(a, b)
    return (share - chance) / (1 - chance)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose estimated similarity is not clearly below the limit."""
    for batch in batches:
        if not len(batch):
            continue
        one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
        buckets = 2.0 ** batch.column("level").to_numpy()
        near = estimated_similarity(one, two, batch.column("na").to_numpy() / buckets,
                                    batch.column("nb").to_numpy() / buckets)
        yield batch.select(["a", "b"]).filter(pa.array(near >= LEAST_ESTIMATE))


def _blocks(apart: DataFrame) -> DataFrame:
    """The documents of each band dealt into blocks, so that every one outside of the band's
    largest group (``asks``) meets all others of the band in some block."""
    sizes = apart.groupBy("band").agg(F.ceil(F.count_if("asks") / BLOCK_ASKERS).alias("blocks"),
                                      F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("parts"))
    dealt = apart.join(broadcast_if_small(sizes), "band")
    block, part = (F.pmod(F.xxhash64("node"), n) for n in ("blocks", "parts"))
    every_block, every_part = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("blocks", "parts"))
    columns = ["band", "level", "node", "component", "n", "bits", "bands"]
    return (dealt.where("asks").select(*columns, "asks", block.alias("block"), every_part.alias("part"))
            .unionByName(dealt.select(*columns, F.lit(False).alias("asks"), every_block.alias("block"), part.alias("part"))))


def _block_pairs(block: pa.Table) -> pa.Table:
    """The pairs of different groups in a block whose bit maps allow a link. A pair that shares
    several bands is given by the first of them."""
    asks = block["asks"].to_numpy()
    node, component, n = (block[c].to_numpy() for c in ("node", "component", "n"))
    bits, band = block["bits"].to_pylist(), block["band"][0].as_py()
    bands = block["bands"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    lengths = np.array([len(b) for b in bits])
    pairs = []
    for own in np.unique(lengths[asks]).tolist():
        one = np.flatnonzero(asks & (lengths == own))
        mine = np.frombuffer(b"".join([bits[i] for i in one]), dtype=np.uint64).reshape(len(one), -1)
        for other in np.unique(lengths[~asks]).tolist():
            if max(own, other) > 2 * min(own, other):  # maps of similar sets are one step apart at most
                continue
            two = np.flatnonzero(~asks & (lengths == other))
            theirs = np.frombuffer(b"".join([bits[i] for i in two]), dtype=np.uint64).reshape(len(two), -1)
            words = min(mine.shape[1], theirs.shape[1])
            a, b = (np.bitwise_xor.reduce(x.reshape(len(x), -1, words), axis=1) for x in (mine, theirs))
            apart = np.zeros((len(one), len(two)), dtype=np.int64)
            for word in range(words):
                apart += np.bitwise_count(a[:, word, None] ^ b[None, :, word])
            total = n[one][:, None] + n[two][None, :]
            most = (total - apart) // 2
            able = (100 * most >= SIMILARITY_PERCENT * (total - most)) & (component[one][:, None] != component[two][None, :])
            i, k = (rows[found] for rows, found in zip((one, two), np.nonzero(able)))
            first = bands[i, (bands[i] == bands[k]).argmax(axis=1)] == band
            pairs.append((node[i[first]], node[k[first]]))
    a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*pairs) if pairs else ((), ())))
    level = block["level"].to_numpy()[:1].repeat(len(a))
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b), "level": level})


def _links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b, level) of documents that are similar enough."""
    side = sketches.select("node", "level", "n", "registers")
    both = (pairs.join(side.toDF("a", "level", "na", "registers_a"), ["a", "level"])
            .join(side.toDF("b", "level", "nb", "registers_b"), ["b", "level"])
            .where(similar_sizes("na", "nb")))
    near = saved(both.select("a", "b", "level", "na", "nb", "registers_a", "registers_b")
                 .mapInArrow(_promising, "a long, b long").distinct())
    return confirmed(near, docs, SHINGLE_WORDS)


def minhash_components(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    reached over links, its own if it has none) and kept, true for one document a group."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = saved(docs.mapInArrow(_sketches, SKETCH_COLUMNS))
    rows = sketched.where("first").select("doc_id", "n", "print")

    # Equal sets are one node, named by its smallest id.
    known = rows.where("n > 0 and doc_id is not null")
    names = saved(known.groupBy("print").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last")))
    copied = broadcast_if_small(names.where("node < last").select("print", "node"))
    copies = broadcast_if_small(known.join(copied, "print").where("doc_id != node").select("doc_id", "print"))
    sketches = (sketched.where("n > 0 and doc_id is not null")
                .join(copies, ["doc_id", "print"], "left_anti").withColumnRenamed("doc_id", "node"))

    # Each node is compared with the best-connected node of the bands it shares.
    entries = sketches.select("node", "level", F.explode("bands").alias("band"))
    sizes = entries.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = saved(entries.join(broadcast_if_small(sizes), "band"))
    known_by = shared.groupBy("node").agg(F.sum("size").alias("known_by"))
    centres = (shared.join(known_by, "node").groupBy("band")
               .agg(F.max_by("node", F.struct("known_by", -F.col("node"))).alias("centre")))
    nearest = (shared.join(broadcast_if_small(centres), "band").where("centre != node")
               .groupBy("node", "centre", "level").agg(F.count(F.lit(1)).alias("bands")).groupBy("node")
               .agg(F.max_by(F.struct("centre", "level"), F.struct("bands", -F.col("centre"))).alias("to")))
    links = _links(nearest.select(F.col("to.centre").alias("a"), F.col("node").alias("b"), "to.level"), sketches, docs)

    # Nodes that share a band and are still apart: all others of a band with its largest group.
    placed = shared.drop("size").join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    largest = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                    F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").drop("groups"))
    apart = saved(placed.join(broadcast_if_small(largest), "band")
                  .withColumn("asks", F.col("component") != F.col("main")).drop("main")
                  .join(sketches.select("node", "level", "n", "bits", "bands"), ["node", "level"]))
    rest = (_blocks(apart).groupBy("band", "block", "part").applyInArrow(_block_pairs, "a long, b long, level int")
            .groupBy("a", "b").agg(F.min("level").alias("level")))
    links = links.unionByName(_links(rest, sketches, docs))

    named = (names.join(connected_components(links), "node", "left")
             .select("print", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (rows.join(named, "print", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def minhash_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``, and which document it keeps."""
    return minhash_components(table_scan(spark, base_dir, "documents"))
