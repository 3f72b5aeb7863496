"""Chat formatting on the level of tokens.

A turn becomes ``<|turn|>role<|text|>text<|end|>``. The three control strings are reserved
token ids that no text can produce: role and text are encoded on their own and the ids are
put around them. So that the written form can be read back as well, ``<|`` inside a text
gets a backslash in the middle (and ``<\\|`` one more). The loss mask covers the text of
assistant turns; it is the running sum of +1 where such a text begins and -1 where it ends.

A conversation is formatted turn by turn in order, so its length does not matter for memory.

Odd input: null roles and texts are empty; rows with a null conv_id are one conversation;
rows that repeat a turn follow each other, ordered by role and text; other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
TRAINED_ROLE = "assistant"
# Longer texts are encoded in pieces, which keeps the splitter's work linear.
PIECE_CHARS = 20_000
FORMATTED = "conv_id long, role string, ids array<int>, loss array<tinyint>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _encoding(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _format(ranks_file: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file)
        turn, begin, end = range(encoding.n_vocab, encoding.n_vocab + len(CONTROLS))

        def encode(text: str) -> list[int]:
            text = escape(text)
            pieces = (text[i:i + PIECE_CHARS] for i in range(0, len(text), PIECE_CHARS))
            return [i for piece in pieces for i in encoding.encode_ordinary(piece)]

        for batch in batches:
            ids, masks = [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                name, words = encode(role or ""), encode(text or "")
                ids.append(np.array([turn, *name, begin, *words, end], dtype=np.int32))
                edges = np.zeros(len(ids[-1]) + 1, dtype=np.int8)
                if role == TRAINED_ROLE:
                    edges[len(name) + 2] += 1
                    edges[len(name) + 2 + len(words)] -= 1
                masks.append(np.cumsum(edges, dtype=np.int8)[:-1])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"), "role": batch.column("role"),
                "ids": pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)])),
                "loss": pa.ListArray.from_arrays(ends, np.concatenate([*masks, np.empty(0, np.int8)]))})
    return run


def _ranks(tokenizer_dir: str | None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per turn: its token ids and loss mask (1 where a token is trained on).

    Turns of a conversation follow each other in order within one partition."""
    ordered = (turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_format(_ranks(tokenizer_dir)), FORMATTED)


class _Conversation:
    """Running digests of one conversation as it is read back."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def row(self) -> dict[str, object]:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read_back(ranks_file: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file)
        first_control = encoding.n_vocab
        decode = lambda ids: encoding.decode_bytes(ids.tolist()).decode("utf-8")
        now: _Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, ids, loss in zip(batch.column("conv_id").to_pylist(), batch.column("ids"), batch.column("loss")):
                if now is None or now.conv_id != conv_id:
                    if now:
                        done.append(now.row())
                    now = _Conversation(conv_id)
                ids, mask = ids.values.to_numpy(), loss.values.to_numpy().astype(bool)
                turn, begin, end = np.flatnonzero(ids >= first_control)
                role, text = decode(ids[turn + 1:begin]), decode(ids[begin + 1:end])
                now.turns += 1
                now.chars += len(role) + len(text) + sum(map(len, CONTROLS))
                now.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                trained = unescape(decode(ids[mask]))
                now.loss_chars += len(trained)
                now.loss.update(trained.encode())
            yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], DIGESTS)
    return run


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format ``turns``, read the token ids back, and return one row of digests per conversation."""
    return format_conversations(turns, tokenizer_dir).mapInArrow(
        _read_back(_ranks(tokenizer_dir)),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
