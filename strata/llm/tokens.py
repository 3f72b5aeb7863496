"""Token ids of many texts with a tokenizer that works word by word."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.shingles import word_blocks

# Words whose ids are remembered; beyond this the memory starts anew.
MAX_KNOWN_WORDS = 1 << 20


class KeptTokenizer:
    """A tokenizer that is built once in each Python process that uses it.

    As the value of a broadcast variable it outlives the tasks of a reused worker, and with it
    the words that these have met. Only the definition is sent."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.built: WordTokenizer | None = None

    def __reduce__(self) -> tuple:
        return KeptTokenizer, (self.definition,)

    def get(self) -> WordTokenizer:
        if self.built is None:
            self.built = WordTokenizer(self.definition)
        return self.built


class WordTokenizer:
    """Encodes texts with a tokenizer whose ids of a text are those of its words in turn.

    That holds for vocabularies that drop white space and mark word ends. Each distinct
    word is then encoded once, and texts are put together from remembered ids.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core; the tokenizer's own threads would compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        # An open-addressed table: the hash of a word, and where its ids lie in ``ids``.
        self.keys = np.zeros(2 * MAX_KNOWN_WORDS, dtype=np.uint64)
        self.starts = np.zeros(len(self.keys), dtype=np.int64)
        self.lengths = np.zeros(len(self.keys), dtype=np.int32)
        self.ids = np.zeros(8192, dtype=np.uint32)
        self.known = self.used = 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash in the table, or the free one that it would take."""
        last = len(self.keys) - 1
        slots = (hashes & np.uint64(last)).astype(np.int64)
        held = self.keys[slots]
        taken = np.flatnonzero((held != hashes) & (held != 0))
        while len(taken):
            slots[taken] = (slots[taken] + 1) & last
            held = self.keys[slots[taken]]
            taken = taken[(held != hashes[taken]) & (held != 0)]
        return slots

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Add words that are not in the table, each once."""
        found = self._encode(texts)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        starts = self.used + np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=total)
        self.used += total
        self.known += len(found)
        left = np.arange(len(found))
        while len(left):  # of several words that would take one slot, the first gets it
            slots, winners = np.unique(self._slots(hashes[left]), return_index=True)
            rows = left[winners]
            self.keys[slots], self.starts[slots], self.lengths[slots] = hashes[rows], starts[rows], lengths[rows]
            left = np.delete(left, winners)

    def _words(self, data: np.ndarray, hashes: np.ndarray, first: np.ndarray,
               last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's words, and where each word's ids start (one entry more)."""
        slots = self._slots(hashes)
        new = np.flatnonzero(self.keys[slots] != hashes)
        if self.known + len(new) > MAX_KNOWN_WORDS:
            self._forget()
            new = np.arange(len(hashes))
        if len(new):
            distinct, example = np.unique(hashes[new], return_index=True)
            raw, at = data.tobytes(), new[example]
            self._learn(distinct, [raw[a:b].decode("utf-8", "replace")
                                   for a, b in zip(first[at].tolist(), last[at].tolist())])
            slots[new] = self._slots(hashes[new])
        lengths = self.lengths[slots]
        ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        places = np.arange(ends[-1]) + np.repeat(self.starts[slots] - ends[:-1], lengths)
        return self.ids[places], ends

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        begun: list[np.ndarray] = []
        for data, hashes, first, last, spans, more in word_blocks(texts):
            # Names of special tokens inside a text keep their letter case, unlike words.
            if b"<|" in data.tobytes():
                raw, cut = data.tobytes(), [*first.tolist(), len(data)]
                parts = [np.array(self._encode([raw[cut[a]:last[b - 1]].decode("utf-8", "replace")])[0], dtype=np.uint32)
                         if b > a else np.empty(0, dtype=np.uint32) for a, b in zip(spans[:-1], spans[1:])]
            else:
                ids, ends = self._words(data, hashes, first, last)
                parts = [ids[ends[a]:ends[b]] for a, b in zip(spans[:-1], spans[1:])]
            for k, part in enumerate(parts):
                begun.append(part)
                if not (more and k == len(parts) - 1):
                    yield np.concatenate(begun) if len(begun) > 1 else part
                    begun = []
