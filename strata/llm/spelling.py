"""Spelling variants: frequent words and the rarer words one letter away from them.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
A word's form is its most frequent near word, if that is at least ten times as frequent;
its root is the last of the forms that follow from one another.

One edit changes the letter counts of a word by at most two in total: a replaced letter
raises one count and lowers another, an inserted one raises one. Near words are therefore
searched with k-d trees over vectors of letter counts, one tree for each word length:

1. Upper trees are grown on a sample of at most 200,000 words. They only decide how evenly
   the words are spread: every word is placed in one leaf of the tree of its length, and
   sent as a query to all other leaves whose box a near word can lie in.
2. Each leaf, a few ten thousand words, is one task's work. The tree is continued there down
   to small boxes, and queries reach only the boxes that one edit allows.
3. Words of such a box pass if their letter counts are at most two apart, and then if their
   letters agree in order.

Letters are ASCII letters, of which A to Z are lower-cased, and U+00C0 to U+00FF. Odd input:
null and empty texts have no words; repeated rows count each time; a word without near words
has no form and is its own root; an empty table gives no rows; columns other than those named
are not read.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, saved

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 7
LEAST_COUNT = 2
FORM_RATIO = 10
SAMPLE_WORDS = 200_000
# Words of a leaf of the upper trees, and of a small box.
LEAF_WORDS = 30_000
BOX_WORDS = 48
# Counts per word: the 26 letters, and six for all others together.
DIMENSIONS = 32
# So many letters of candidate pairs are compared at once.
PAIR_LETTERS = 1 << 24

_DIMENSION = np.array([c - ord("a") if ord("a") <= c <= ord("z") else 26 + c % 6 for c in range(256)])


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of letters in the texts, with A to Z in lower case: doc_id, word."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTER_RUN), 0)).alias("word"))


@dataclass
class Box:
    """A node of a k-d tree: words whose count of letter ``axis`` is at most ``cut`` are in
    ``low``, others in ``high``. A leaf has its number, or the rows of its words."""

    axis: int = -1
    cut: int = 0
    low: Box | None = None
    high: Box | None = None
    content: int | np.ndarray = -1


def grow(counts: np.ndarray, rows: np.ndarray, most: int) -> Box:
    """A tree over ``rows`` of letter counts with at most ``most`` rows a leaf, unless
    they are equal."""
    own = counts[rows]
    spread = own.var(axis=0) if len(rows) > most else np.zeros(1)
    if spread.any():
        axis = int(spread.argmax())
        sizes = np.bincount(own[:, axis]).cumsum()[:-1]
        cut = int(np.abs(sizes - len(rows) / 2).argmin())
        low = own[:, axis] <= cut
        return Box(axis, cut, grow(counts, rows[low], most), grow(counts, rows[~low], most))
    return Box(content=rows)


def reached(box: Box, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int | np.ndarray, np.ndarray]]:
    """The leaves, each with the rows of ``counts`` that reach it: those that get into its box
    by raising counts by ``more`` and lowering counts by ``fewer`` in total."""
    rows = np.arange(len(counts))
    stack = [(box, rows, np.full(len(rows), more, np.int16), np.full(len(rows), fewer, np.int16))]
    while stack:
        box, rows, up, down = stack.pop()
        if not len(rows):
            continue
        if box.low is None:
            yield box.content, rows
            continue
        # With one step each way, what is spent on a letter once never counts twice.
        over = counts[rows, box.axis].astype(np.int16) - box.cut
        lower, higher = down - np.maximum(over, 0), up - np.maximum(1 - over, 0)
        for side, left_up, left_down, able in ((box.low, up, lower, lower >= 0), (box.high, higher, down, higher >= 0)):
            stack.append((side, rows[able], left_up[able], left_down[able]))


def letters_of(words: list[str]) -> list[bytes]:
    return [w.encode("latin-1") for w in words]


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word has each letter, up to 255 times."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    place = owner * DIMENSIONS + _DIMENSION[np.frombuffer(b"".join(words), dtype=np.uint8)]
    return np.minimum(np.bincount(place, minlength=len(words) * DIMENSIONS), 255).astype(np.uint8).reshape(-1, DIMENSIONS)


def _marks(counts: np.ndarray) -> np.ndarray:
    """Letter counts as 128 bits a word; words differ in no more bits than counts."""
    ones = (np.uint64(1) << np.minimum(counts, 4).astype(np.uint64)) - np.uint64(1)
    shifts = np.arange(DIMENSIONS // 2, dtype=np.uint64) * np.uint64(4)
    return (ones.reshape(len(counts), 2, -1) << shifts).sum(axis=2, dtype=np.uint64)


def _one_edit(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter or, if ``two`` is longer by one,
    by one letter inserted into ``one``."""
    if one.shape[1] == two.shape[1]:
        return (one != two).sum(axis=1) == 1
    n = one.shape[1]
    ahead, behind = one != two[:, :-1], one != two[:, 1:]
    first = np.where(ahead.any(axis=1), ahead.argmax(axis=1), n)
    last = np.where(behind.any(axis=1), n - behind[:, ::-1].argmax(axis=1), 0)
    return last <= first


def _letters(words: list[bytes], rows: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join([words[i] for i in rows.tolist()]), dtype=np.uint8).reshape(len(rows), -1)


def near_pairs(words: list[bytes], counts: np.ndarray, tree: Box, asking: np.ndarray,
               longer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (asking, found) of near words, for ``asking`` rows of one length and a ``tree`` of
    words of the same length, or ``longer`` by 1."""
    if not len(asking):
        return
    marks, own = _marks(counts), counts[asking]
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def checked() -> tuple[np.ndarray, np.ndarray]:
        a, b = (np.concatenate(x) for x in zip(*held))
        held.clear()
        good = _one_edit(_letters(words, a), _letters(words, b))
        return a[good], b[good]

    waiting, most = 0, max(1, PAIR_LETTERS // len(words[asking[0]]))
    for content, rows in reached(tree, own, 1, 1 - longer):
        there = marks[content]
        for at in range(0, len(rows), 1 << 14):
            ask = asking[rows[at:at + (1 << 14)]]
            apart = (np.bitwise_count(marks[ask, 0][:, None] ^ there[:, 0])
                     + np.bitwise_count(marks[ask, 1][:, None] ^ there[:, 1]))
            a, b = np.nonzero(apart <= 2 - longer)
            for cut in range(0, len(a), most):
                held.append((ask[a[cut:cut + most]], content[b[cut:cut + most]]))
                waiting += len(held[-1][0])
                if waiting >= most:
                    yield checked()
                    waiting = 0
    if held:
        yield checked()


def _upper_trees(vocabulary: DataFrame) -> dict[int, Box]:
    """A tree for each word length, with numbered leaves, grown on a bounded sample."""
    total = vocabulary.count()
    share = min(1.0, 0.9 * SAMPLE_WORDS / max(total, 1))
    words = letters_of([r[0] for r in vocabulary.select("word").sample(share, 1).limit(SAMPLE_WORDS).collect()])
    counts, lengths = letter_counts(words), np.array([len(w) for w in words])
    trees = {}
    for length in np.unique(lengths).tolist():
        trees[length] = grow(counts, np.flatnonzero(lengths == length), max(20, int(LEAF_WORDS * share)))
        stack, number = [trees[length]], 0
        while stack:
            box = stack.pop()
            if box.low is None:
                box.content, number = number, number + 1
            else:
                stack += [box.low, box.high]
    return trees


def _placed(trees: dict[int, Box]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each word to its own leaf (``home``), and as a query to the others in reach."""
    single = Box(content=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = letters_of(batch.column(0).to_pylist())
            counts, lengths = letter_counts(words), np.array([len(w) for w in words], dtype=np.int64)
            rows, leaves, tree_lengths, homes = [], [], [], []

            def add(at: np.ndarray, leaf: np.ndarray | int, length: int, home: bool) -> None:
                rows.append(at)
                leaves.append(np.broadcast_to(leaf, len(at)))
                tree_lengths.append(np.full(len(at), length))
                homes.append(np.full(len(at), home))

            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                home = np.zeros(len(own), dtype=np.int64)
                for leaf, at in reached(trees.get(length, single), counts[own], 0, 0):
                    home[at] = leaf
                add(own, home, length, True)
                for leaf, at in reached(trees.get(length, single), counts[own], 1, 1):
                    at = at[home[at] < leaf]  # of two leaves, the words of one ask the other
                    add(own[at], leaf, length, False)
                for leaf, at in reached(trees.get(length + 1, single), counts[own], 1, 0):
                    add(own[at], leaf, length + 1, False)
            at = pa.array(np.concatenate([np.empty(0, np.int64), *rows]))
            yield pa.record_batch({
                "length": pa.array(np.concatenate([np.empty(0, np.int64), *tree_lengths])),
                "leaf": pa.array(np.concatenate([np.empty(0, np.int64), *leaves])),
                "word": batch.column(0).take(at), "n": batch.column(1).take(at),
                "home": pa.array(np.concatenate([np.empty(0, bool), *homes]))})
    return run


def _leaf_neighbours(leaf: pa.Table) -> pa.Table:
    """What one leaf knows of its words and of those that ask: near words and the best of them."""
    leaf = leaf.combine_chunks()
    words, n = letters_of(leaf["word"].to_pylist()), leaf["n"].to_numpy()
    home, lengths = leaf["home"].to_numpy(), np.array([len(w) for w in words])
    counts = letter_counts(words)
    mine = np.flatnonzero(home)
    near = np.zeros(len(words), dtype=np.int64)
    best = np.full(len(words), -1, dtype=np.int64)
    # Places in order of falling count, then of letters: the first near word is the best.
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), dtype=np.int64)
    place = np.empty(len(words), dtype=np.int64)
    place[order] = np.arange(len(words))
    least = np.full(len(words), len(words), dtype=np.int64)
    if len(mine):
        tree, own_length = grow(counts, mine, BOX_WORDS), lengths[mine[0]]
        for asking, longer in ((mine, 0), (np.flatnonzero(~home & (lengths == own_length)), 0),
                               (np.flatnonzero(lengths < own_length), 1)):
            for a, b in near_pairs(words, counts, tree, asking, longer):
                near += np.bincount(a, minlength=len(words))
                np.minimum.at(least, a, place[b])
                if asking is not mine:  # words of the leaf itself are found from both sides
                    near += np.bincount(b, minlength=len(words))
                    np.minimum.at(least, b, place[a])
    found = least < len(words)
    best[found] = order[least[found]]
    keep = np.flatnonzero(home | found)
    chosen = pa.array(best[keep], mask=~found[keep])
    return pa.table({"word": leaf["word"].take(pa.array(keep)),
                     "n": pa.array(n[keep], mask=~home[keep]), "near": pa.array(near[keep]),
                     "best": leaf["word"].take(chosen), "best_n": leaf["n"].take(chosen)})


def _roots(forms: DataFrame) -> DataFrame:
    """The last form (``root``) that follows from each word with a form. Counts rise tenfold from
    form to form, so a few doublings of the steps reach every end."""
    steps = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = broadcast_if_small(steps.select(F.col("word").alias("root"), F.col("root").alias("next")))
        longer = steps.join(onward, "root", "left")
        if longer.where("next is not null").isEmpty():
            return steps
        steps = saved(longer.select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each distinct ``word`` of at least seven letters that occurs twice or more: its
    ``form`` and ``root``, its count ``n``, the number of near words and the count of its form."""
    vocabulary = saved(words.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word")
                       .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT))
    leaves = vocabulary.mapInArrow(_placed(_upper_trees(vocabulary)),
                                   "length long, leaf long, word string, n long, home boolean")
    best = F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    near = (leaves.groupBy("length", "leaf")
            .applyInArrow(_leaf_neighbours, "word string, n long, near long, best string, best_n long")
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min(best).alias("best")))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    known = saved(near.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near",
                              F.when(is_form, -F.col("best.n")).alias("form_n")))
    roots = broadcast_if_small(_roots(known.where("form is not null")))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of whole texts."""
    return spelling_variants(letter_runs(docs))
