"""Periodic runs, MinHash groups and spelling variants against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from strata.llm import minhash, periodic, spelling
from tests.llm.rows import WORD, frame, lower, sentence

ODD = [(900, None, "a"), (901, "", None), (902, " \n\t ", "a"), (None, "no id here at all", "a"),
       (903, "one", "a"), (903, "one", "a")]


def _runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((start, end - start, q) for (start, end), q in found.items()), key=lambda r: (r[0], r[2]))


def _repeating(rng):
    words = [rng.choice("ab") for _ in range(rng.randrange(30))]
    for _ in range(rng.randrange(3)):
        period = rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 31, 33, 70])
        block = [rng.choice("abcdefgh") for _ in range(period)]
        words += [block[i % period] for i in range(rng.randrange(3 * period, 7 * period))]
    return " ".join(words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, _repeating(rng), "a") for i in range(400)] + ODD
    rows += [(1000, "x " * 3000, "a"), (1001, "A a " * 40, "a"), (1002, " ".join(map(str, range(120_000))) + " z" * 9, "a")]
    texts = {i: text for i, text, _ in rows}
    got = periodic.run_digests(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = WORD.findall(texts[r["doc_id"]] or "")
        runs = [(119_999 + 1, 9, 1)] if r["doc_id"] == 1002 else _runs(words)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join(f"{start},{length},{q}\n" for start, length, q in runs)
        assert tuple(r)[1:5] == (len(runs), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert r["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic.run_digests(frame(spark, rows).limit(0)).count() == 0


def _pair_sets(rows):
    for i, text, _ in rows:
        words = WORD.findall(lower(text or ""))
        yield i, set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()


def test_minhash_groups_equal_brute_force(spark):
    rng = random.Random(6)
    rows = list(ODD)
    for family in range(60):
        words = sentence(rng, rng.choice([1, 2, 4, 6, 11, 30, 70, 130, 600]))
        for copy in range(rng.randrange(1, 9)):
            changed = list(words)
            for _ in range(int(len(words) * rng.choice([0, 0.02, 0.05, 0.1]))):
                changed[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
            rows.append((10 * family + copy, " ".join(changed).replace("w1", rng.choice("wW") + "1"), "a"))
    rng.shuffle(rows)
    sets = dict(_pair_sets(rows))
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if (None not in (a, b) and component[a] < component[b] and both
                        and 100 * both >= 80 * len(sets[a] | sets[b])):
                    component[b], changed = component[a], True
    got = minhash.minhash_components(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["doc_id"]
        assert tuple(r)[1:] == (len(sets[i]), component[i], i is None or i == component[i])
    assert any(not r["kept"] for r in got)
    assert minhash.minhash_components(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.8, 1.0])
@pytest.mark.parametrize("size", [40, 3000])
def test_estimates_are_near_the_similarity(similarity, size):
    rng = np.random.default_rng(7)
    common = int(2 * size * similarity / (1 + similarity))
    found = []
    for _ in range(40):
        values = rng.integers(0, 1 << 63, 2 * size - common, dtype=np.uint64)
        level = minhash._levels(size)[0]
        one, two = minhash._registers([values[:size], values[size - common:]], level)
        load = np.array([size / 2 ** level])
        found.append(minhash.estimated_similarity(one[None], two[None], load, load)[0])
    assert abs(np.mean(found) - similarity) < 0.03


def _near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("leaf_words", [spelling.LEAF_WORDS, 40])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, leaf_words):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    rng = random.Random(8)
    words = ["".join(rng.choice("abceéÀß") for _ in range(rng.choice([6, 7, 8, 9, 12]))) for _ in range(90)]
    for word in list(words):
        for _ in range(6):
            at = rng.randrange(len(word))
            words.append(word[:at] + rng.choice(["", "x", word[at] + "e", "a"]) + word[at + 1:])
    words += ["e" * 400, "e" * 401]
    texts = [(i, " ".join(w for w in rng.choices(words, [i % 7 ** (k % 4) + 1 for k in range(len(words))], k=600)), "a")
             for i in range(20)]
    texts += [(30, "Repeated-REPEATED, repeatee repeatee " + "repeated " * 30 + "e" * 400 + " " + "e" * 401, "a")] * 2 + ODD
    counts = Counter(w for _, text, _ in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(text or "")))
    known = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [x for x in known if _near(w, x)] for w in known}
    best = {w: min(xs, key=lambda x: (-known[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if known[x] >= 10 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    docs = frame(spark, texts)
    got = {r["word"]: tuple(r)[1:] for r in spelling.document_spellings(docs).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert form["repeatee"] == "repeated"
    assert spelling.document_spellings(docs.limit(0)).count() == 0
