"""Groups of near-duplicate documents: a similarity join on word shingles by prefixes.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles
is at least 0.8. The join is exact and has these steps:

1. Documents with equal sets become one member; only their smallest id goes on.
2. Shingles get one global order in which frequent ones come last. Linked sets share a
   shingle among the first fifth of each (the prefix), so only prefixes are compared.
   Frequent shingles are found with a counter table of fixed size over all documents;
   it decides the order only, so collisions in it cost time and never a link.
3. Members with equal prefixes and equal size become one group, which takes part in the join
   as a single row per prefix shingle. Pairs of groups are dropped by size, by where in the
   prefixes their shared shingle stands, and by bit maps that bound the overlap from above.
4. Remaining pairs of groups are expanded to members and verified on the whole sets.

A large family of near copies would give a number of pairs that is the square of its size.
Since the result is the connected group, pairs are first taken between each group and one
centre per shared shingle; once those links are joined up, only pairs between groups that
are still apart are compared, all of them. Groups that share a very common shingle meet in
blocks of bounded size, and a pair is taken up at its first shared shingle only.

Odd input: a null or empty text has no shingles and is linked with nothing; a null doc_id is
not linked and gets a null component; rows that repeat a doc_id stand for one document,
linked by any of their texts, and are all returned; columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, saved
from strata.llm.components import connected_components
from strata.llm.shingles import LEAST_MAP_BITS, fingerprint, parity_map, shingle_sets
from strata.llm.verification import SIMILARITY_PERCENT, confirmed, similar_sizes
from strata.sources.tables import table_scan

COUNTERS = 1 << 21
COUNTER_BLOCKS = 64
# Groups that share a shingle are compared in blocks: so many that ask, and that they ask.
BLOCK_ASKERS = 500
BLOCK_GROUPS = 4000
# So many shingles before a prefix entry tell whether two groups have met already.
ENTRIES_BEFORE = 8
SKETCH_WORDS = LEAST_MAP_BITS // 64


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's shingles fall on each counter, in blocks of counters."""
    counts = np.zeros(COUNTERS, dtype=np.uint32)
    for batch in batches:
        for found in shingle_sets(batch.column(0)):
            np.add.at(counts, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
    blocks = [b.tobytes() for b in counts.reshape(COUNTER_BLOCKS, -1)]
    yield pa.record_batch({"block": pa.array(range(COUNTER_BLOCKS), pa.int32()),
                           "part": pa.array(np.random.default_rng(int(counts.sum())).integers(0, 256, COUNTER_BLOCKS), pa.int32()),
                           "counts": pa.array(blocks, pa.binary())})


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counter blocks that meet in one task, holding one sum per block."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(2)):
            values = np.frombuffer(counts.as_buffer(), dtype=np.uint32)
            sums[block] = sums[block] + values if block in sums else values
    yield pa.record_batch({"block": pa.array(list(sums), pa.int32()),
                           "part": pa.array([0] * len(sums), pa.int32()),
                           "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})


def frequent_counters(docs: DataFrame) -> bytes:
    """A bit per counter, set if clearly more shingles fall on it than on the average one."""
    schema = "block int, part int, counts binary"
    blocks = (docs.select("text").mapInArrow(_count_shingles, schema)
              .repartition("block", "part").mapInArrow(_add_counts, schema)
              .repartition("block").mapInArrow(_add_counts, schema))
    counts = np.zeros((COUNTER_BLOCKS, COUNTERS // COUNTER_BLOCKS), dtype=np.uint32)
    for row in blocks.toLocalIterator():  # COUNTERS values, whatever the input
        counts[row["block"]] = np.frombuffer(row["counts"], dtype=np.uint32)
    mean = counts.mean()
    return np.packbits(counts.ravel() > mean + 8 * np.sqrt(mean) + 20).tobytes()


def _folded(bits: bytes) -> np.ndarray:
    """A bit map of any length as ``SKETCH_WORDS`` numbers."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, dtype=np.uint64).reshape(-1, SKETCH_WORDS))


def _signatures(frequent: bytes):
    """For each document: set size, fingerprint of the set, bit map and prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = np.unpackbits(np.frombuffer(frequent, dtype=np.uint8)).astype(bool)
        for batch in batches:
            sizes, prints, maps, prefixes = [], [], [], []
            for found in shingle_sets(batch.column(1)):
                n = len(found)
                sizes.append(n)
                prints.append(fingerprint(found))
                maps.append(parity_map(found))
                length = n - -(-SIMILARITY_PERCENT * n // 100) + 1 if n else 0
                is_late = late[(found % np.uint64(COUNTERS)).astype(np.int64)]
                first = found[~is_late][:length]
                prefixes.append(np.concatenate(
                    (first, found[is_late][:length - len(first)])).astype(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n": pa.array(sizes, pa.int64()),
                "sketch": pa.array([_folded(m).view(np.int64) for m in maps], pa.list_(pa.int64())),
                "print": pa.array(prints, pa.binary()), "bits": pa.array(maps, pa.binary()),
                "prefix": pa.ListArray.from_arrays(ends, np.concatenate([*prefixes, np.empty(0, np.int64)]))})
    return run


def _bits_apart(one: pa.Scalar, two: pa.Scalar) -> int:
    """In how many bits two maps differ, the longer one folded to the length of the other."""
    one, two = sorted((np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, two)), key=len)
    return int(np.bitwise_count(one ^ np.bitwise_xor.reduce(two.reshape(-1, len(one)))).sum())


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose bit maps allow the overlap that a link needs."""
    for batch in batches:
        if not len(batch):
            continue
        total = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
        apart = np.array([_bits_apart(a, b) for a, b in zip(batch.column("bits_a"), batch.column("bits_b"))])
        most = (total - apart) // 2
        keep = 100 * most >= SIMILARITY_PERCENT * (total - most)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _is_early(at: str, n: str) -> Column:
    """Whether a place in a prefix is among the first ninth of its set. Of two linked sets the
    smaller one has a shared shingle there."""
    most = 2 * SIMILARITY_PERCENT
    return F.col(at) < F.col(n) - F.ceil(most * F.col(n) / (100 + SIMILARITY_PERCENT)) + 1


def _able(one: str, two: str) -> Column:
    """Whether the folded bit maps of two groups allow a link; true where a group has none."""
    apart = sum(F.bit_count(F.get(f"sketch{one}", F.lit(i)).bitwiseXOR(F.get(f"sketch{two}", F.lit(i))))
                for i in range(SKETCH_WORDS))
    total = F.col(f"n{one}") + F.col(f"n{two}")
    return F.coalesce(100 * (total - apart) >= SIMILARITY_PERCENT * (total + apart), F.lit(True))


def _groups_apart(shared: DataFrame, parts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Pairs of group parts that share a prefix shingle and lie in different components.

    ``parts`` has a row per group and component of its members. At every shingle all parts outside
    of its most frequent component (they ask) meet the parts of other components. Sizes, bit maps and
    earlier entries come from the groups' first members only for entries that are compared."""
    placed = shared.join(parts, "group")
    main = (placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                    F.sum("size").alias("all"), F.max("size").alias("most"))
            .where("all > most")
            .select("shingle", "main", F.ceil((F.col("all") - F.col("most")) / BLOCK_ASKERS).alias("rows"),
                    F.ceil(F.col("all") / BLOCK_GROUPS).alias("columns")))
    apart = saved(placed.join(main, "shingle"))
    before = F.slice("prefix", F.greatest(F.col("at") - ENTRIES_BEFORE, F.lit(0)) + 1,
                     F.least("at", F.lit(ENTRIES_BEFORE)))
    known = firsts.join(broadcast_if_small(apart.select("group").distinct()), "group", "left_semi").select(
        "group", "n", "prefix", F.when(F.col("several").isNull(), F.col("sketch")).alias("sketch"))
    apart = saved(apart.join(known, "group").where(F.get("prefix", "at") == F.col("shingle"))
                  .select(*apart.columns, "n", "sketch", _is_early("at", "n").alias("early"), before.alias("before")))
    place, own = F.xxhash64("group", "component"), ["group", "component", "n", "sketch", "early", "before"]
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asking = apart.where("component != main").select(
        "shingle", F.pmod(place, "rows").alias("row"), every("columns").alias("column"),
        *[F.col(c).alias(f"{c}_a") for c in own])
    asked = apart.select(
        "shingle", every("rows").alias("row"), F.pmod(place, "columns").alias("column"),
        (F.col("component") == F.col("main")).alias("in_main"), *[F.col(c).alias(f"{c}_b") for c in own])
    once = F.col("in_main") | (F.col("component_a") < F.col("component_b"))
    return (asking.join(asked, ["shingle", "row", "column"])
            .where((F.col("component_a") != F.col("component_b")) & once & similar_sizes("n_a", "n_b")
                   & F.when(F.col("n_a") <= F.col("n_b"), F.col("early_a")).otherwise(F.col("early_b"))
                   & ~F.arrays_overlap("before_a", "before_b") & _able("_a", "_b"))
            .select("group_a", "component_a", "group_b", "component_b").distinct())


def _verified(pairs: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of members that are linked."""
    maps = members.select("node", "n", "bits")
    possible = (pairs.join(maps.toDF("a", "na", "bits_a"), "a").join(maps.toDF("b", "nb", "bits_b"), "b")
                .where(similar_sizes("na", "nb")))
    possible = saved(possible.select("a", "b", "na", "nb", "bits_a", "bits_b")
                     .mapInArrow(_possible, "a long, b long"))
    return confirmed(possible, docs)


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id
    reached over links (its own if it has none)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(docs.mapInArrow(
        _signatures(frequent_counters(docs)),
        "doc_id long, n long, sketch array<long>, print binary, bits binary, prefix array<long>"))

    # 1. Equal sets are one member, named by its smallest id.
    known = signed.where("n > 0 and doc_id is not null")
    names = saved(known.groupBy("print").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last")))
    copied = names.where("node < last").select("print", "node")
    copies = broadcast_if_small(known.select("doc_id", "print").join(broadcast_if_small(copied), "print")
                                .where("doc_id != node").select("doc_id", "print"))
    members = known.join(copies, ["doc_id", "print"], "left_anti").withColumnRenamed("doc_id", "node")

    # 2., 3. Groups of equal prefix and size, named by their first member.
    members = members.withColumn("key", F.xxhash64("prefix"))
    groups = (members.groupBy("n", "key").agg(F.min("node").alias("group"), F.count(F.lit(1)).alias("size"))
              .where("size > 1").drop("size"))
    inside = broadcast_if_small(members.select("node", "n", "key").join(broadcast_if_small(groups), ["n", "key"]))
    families = broadcast_if_small(inside.select("group").distinct().withColumn("several", F.lit(True)))
    firsts = (members.join(inside.where("node != group"), ["node", "n", "key"], "left_anti")
              .withColumnRenamed("node", "group").join(families, "group", "left"))
    entries = firsts.select("group", "n", "several", F.posexplode("prefix").alias("at", "shingle"))

    # The shingles that several groups share, and the first one of each group of several members.
    starts_family = F.max(F.coalesce("several", F.lit(False)) & (F.col("at") == 0))
    centres = (entries.groupBy("shingle")
               .agg(F.min("group").alias("centre"), F.max("group").alias("last"), F.max(_is_early("at", "n")).alias("any_early"),
                    starts_family.alias("starts_family"))
               .where("centre < last and any_early or starts_family").select("shingle", "centre"))
    shared = saved(entries.select("group", "at", "shingle").join(centres, "shingle"))

    # 4. Links to the centre that shares most of a group's prefix, and from its first member to others.
    nearest = (shared.where("centre != group").groupBy("group", "centre").agg(F.count(F.lit(1)).alias("common"))
               .groupBy("group").agg(F.max_by("centre", F.struct("common", -F.col("centre"))).alias("a")))
    pairs = nearest.select("a", F.col("group").alias("b")).unionByName(
        inside.where("node != group").select(F.col("group").alias("a"), F.col("node").alias("b")))
    links = _verified(pairs, members, docs)

    # All pairs that share a shingle and are still apart, those within a group included.
    placed = saved(members.select("node", "n", "key").join(inside, ["node", "n", "key"], "left")
                   .join(connected_components(links), "node", "left")
                   .select("node", F.coalesce("group", "node").alias("group"),
                           F.coalesce("component", "node").alias("component")))
    found = _groups_apart(shared.drop("centre"), placed.select("group", "component").distinct(), firsts)
    side = lambda name: placed.toDF(name, f"group_{name}", f"component_{name}")
    rest = (found.join(side("a"), ["group_a", "component_a"]).join(side("b"), ["group_b", "component_b"])
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.unionByName(_verified(rest, members, docs))

    named = (names.join(connected_components(links), "node", "left")
             .select("print", F.coalesce("component", "node").alias("component")))
    return (signed.select("doc_id", F.col("n").alias("n_shingles"), "print").join(named, "print", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set size and near-duplicate component of every row of ``documents``."""
    return near_duplicate_components(table_scan(spark, base_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component the document that names it, with
    its own columns. Of rows that repeat its doc_id each different text stays once; rows without an
    id all stay."""
    found = saved(near_duplicate_components(docs).where("doc_id is not null"))
    keep = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    drop = found.join(keep, "doc_id", "left_anti").select("doc_id").distinct()
    repeated = broadcast_if_small(keep.where("rows > 1").select("doc_id"))
    rest = docs.join(broadcast_if_small(drop), "doc_id", "left_anti")
    once = (rest.join(repeated, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text"]).drop("_text"))
    return rest.join(repeated, "doc_id", "left_anti").unionByName(once)
