"""Small made-up documents and brute-force versions shared by the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sentence(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def frame(spark, rows):
    """Documents with a column that clashes with names used inside the operators."""
    return spark.createDataFrame(
        [(i, text, "en", source, 0, "x") for i, text, source in rows],
        "doc_id long, text string, lang string, source string, n_chars long, n string")
