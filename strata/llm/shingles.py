"""Hashed words and word shingles of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in blocks of about this many bytes, which bounds the scratch arrays.
BLOCK_BYTES = 1 << 18
# Bit maps of sets are at least so long.
LEAST_MAP_BITS = 256

_random = np.random.default_rng(20240501)
_ODD = _random.integers(1, 1 << 63, SHINGLE_WORDS + 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _LENGTH, _SHORT = _ODD[SHINGLE_WORDS:]
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# One random value per byte; upper-case ASCII letters share those of lower case.
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest block needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> None:
        if len(self.up) < n:
            n = 1 << n.bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))


def _word_hashes(data: np.ndarray, begins: np.ndarray, powers: _Powers) -> tuple[np.ndarray, ...]:
    """Hashes, first bytes and end bytes of the words of ``data``; no word crosses an index in ``begins``."""
    n = len(data)
    if not n:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    powers.upto(n)
    gap = _SPACE[data]
    breaks = np.ones(n + 1, dtype=bool)
    breaks[1:n] = gap[:-1]
    breaks[begins] = True
    first = np.flatnonzero(~gap & breaks[:-1])
    breaks[1:n] = gap[1:]
    breaks[begins] = True
    last = np.flatnonzero(~gap & breaks[1:]) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers.up[:n], out=total[1:])
    value = (total[last] - total[first]) * powers.down[first]
    return mix(value + (last - first).astype(np.uint64) * _LENGTH), first, last


def _shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The shingle starting at each word that has enough words after it."""
    n = len(hashes) - width + 1
    total = hashes[:n] * _ODD[0]
    for k in range(1, width):
        total += hashes[k:n + k] * _ODD[k]
    return mix(total) >> np.uint64(1)


def _set_of(hashes: np.ndarray, shingles: np.ndarray, width: int) -> np.ndarray:
    if len(hashes) >= width:
        ordered = np.sort(shingles)
        return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
    if not len(hashes):
        return np.empty(0, dtype=np.uint64)
    sums = (hashes * _ODD[:len(hashes)]).sum(keepdims=True) + len(hashes) * np.full(1, _SHORT)
    return mix(sums) >> np.uint64(1)


def _cut(data: np.ndarray, at: int) -> int:
    """The end of a block of one text from ``at``, moved on to the next white space."""
    end = min(at + BLOCK_BYTES, len(data))
    while end < len(data):
        gaps = np.flatnonzero(_SPACE[data[end:end + BLOCK_BYTES]])
        if len(gaps):
            return end + int(gaps[0])
        end = min(end + BLOCK_BYTES, len(data))
    return end


def word_blocks(texts: pa.Array) -> Iterator[tuple]:
    """The words of ``texts`` in blocks of bounded size.

    A block is (bytes, word hashes, first bytes, end bytes, spans, more): the words of its
    k-th text are those from spans[k] to spans[k + 1]. A long text is cut at white space
    and fills blocks of its own, all but the last of which say that ``more`` follows.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    powers, i = _Powers(), 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + BLOCK_BYTES, side="right")) - 1)
        block = data[ends[i]:ends[j]]
        if j == i + 1 and len(block) > BLOCK_BYTES:
            at = 0
            while at < len(block):
                end = _cut(block, at)
                hashes, first, last = _word_hashes(block[at:end], np.zeros(1, dtype=np.int64), powers)
                yield block[at:end], hashes, first, last, [0, len(hashes)], end < len(block)
                at = end
        else:
            begins = ends[i:j + 1] - ends[i]
            hashes, first, last = _word_hashes(block, begins, powers)
            yield block, hashes, first, last, np.searchsorted(first, begins).tolist(), False
        i = j


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes (below 2**63) of its shingles of ``width``
    words (at most SHINGLE_WORDS).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A
    text of fewer words than a shingle is one shingle; one without words, or null, has none.
    """
    begun: list[np.ndarray] = []
    for _, hashes, _, _, spans, more in word_blocks(texts):
        if more or begun:
            begun.append(hashes)
            if more:
                continue
            hashes, spans, begun = np.concatenate(begun), [0, sum(map(len, begun))], []
        shingles = _shingles(hashes, width) if len(hashes) >= width else hashes[:0]
        for a, b in zip(spans[:-1], spans[1:]):
            yield _set_of(hashes[a:b], shingles[a:max(a, b - width + 1)], width)


def fingerprint(found: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles; none for the empty set."""
    if not len(found):
        return b""
    return mix(found).sum().tobytes() + np.bitwise_xor.reduce(mix(found + np.uint64(77))).tobytes()


def parity_map(found: np.ndarray) -> bytes:
    """A bit per bucket of shingles, set if an odd number of them fall into it. Two maps
    differ in no more bits than the sets differ in shingles. There are about as many
    buckets as shingles, a power of two of them."""
    bits = max(LEAST_MAP_BITS, 1 << len(found).bit_length())
    buckets = (mix(found) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=bits) & 1).tobytes()
