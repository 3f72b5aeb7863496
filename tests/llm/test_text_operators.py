"""Quality rules, near duplicates, decontamination and licence notices on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from strata.llm import decontamination, licenses, near_duplicates, quality
from strata.llm.components import connected_components
from tests.llm.rows import WORD, frame, lower, sentence

ODD = [(900, None, "a"), (901, "", None), (902, " \n\t ", "a"), (None, "no id here at all", "a"),
       (903, "one", "a"), (903, "one", "a")]


def test_quality_statistics_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(sentence(rng, rng.randrange(0, 90), 12)) + "\n# x $\nsame\nsame", "a") for i in range(60)]
    got = {r["doc_id"]: r for r in quality.judge_quality(frame(spark, rows)).collect()}
    for i, text, _ in rows:
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) for d in range(3) if runs[tuple(words[k:k + 3])] > 1}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(covered))
        assert (got[i]["n_symbols"], got[i]["n_dup_lines"]) == (2, 1)
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_documents_of_repeated_lines_are_rejected_and_copies_are_not(spark):
    rng = random.Random(2)
    menu = [" ".join(sentence(rng, 30)) for _ in range(3)]
    own = [(i, "\n".join([*menu, " ".join(sentence(rng, 60 + i))]), "host") for i in range(80)]
    thin = (500, "\n".join(menu), "host")
    copied = " ".join(sentence(rng, 70))
    copies = [(1000 + i, copied, "host") for i in range(200)]
    docs = frame(spark, [*own, thin, *copies, *ODD])
    kept = {r["doc_id"] for r in quality.judge_quality(docs).where("kept").collect()}
    assert kept == {i for i, _, _ in own + copies}
    good = quality.keep_good_documents(docs)
    assert good.columns == docs.columns and good.count() == 280
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_kept_documents_equal_brute_force(spark):
    rng = random.Random(12)
    notices = [" ".join(sentence(rng, n)) for n in (20, 40, 60)]
    rows = []
    for i in range(700):
        lines = rng.sample(notices, rng.randrange(4)) + [" ".join(sentence(rng, rng.randrange(1, 26))) for _ in range(rng.randrange(3))]
        rows.append((i, "\n".join(lines + lines[:rng.randrange(2)]).replace("w1", rng.choice(["w1", "W1"])), rng.choice(["big", "big", "small"])))
    rows += [(1000 + k, rows[k % 5][1], "big") for k in range(300)] + ODD
    lines_of = lambda text: [" ".join(WORD.findall(line)).lower() for line in (text or "").split("\n") if WORD.search(line)]
    having = {}
    for _, text, host in rows:
        for line in lines_of(text):
            having.setdefault((host or "", line), set()).add(text)
    got = quality.judge_quality(frame(spark, rows)).select("doc_id", "text", "source", "base_failed", "kept").collect()
    assert len(got) == len(rows)
    for _, text, host, failed, kept in got:
        words = [(len(line.split()), len(having[host or "", line]) > 50) for line in lines_of(text)]
        left, total = sum(n for n, often in words if not often), sum(n for n, _ in words)
        assert kept == (not failed and not left < 0.3 * total), text
    assert 0 < sum(r["kept"] for r in got) < sum(not r["base_failed"] for r in got)


def _components(rows):
    sets = {}
    for i, text, _ in rows:
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                one, two = sorted((root(a), root(b)))
                parent[two] = one
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows, passage = [], sentence(rng, 40)
    for family in range(12):
        base = sentence(rng, rng.choice([3, 8, 60, 150]))
        for _ in range(rng.choice([1, 4, 25])):
            words = list(base)
            for _ in range(rng.randrange(0, 5)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
            if family % 3 == 0:
                words += passage
            rows.append((len(rows), " ".join(words), "a"))
    rows += [(len(rows) + i, text, "a") for i, text in enumerate([None, "", "A b", "a  B", "One two three four five"])]
    docs = frame(spark, rows)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates.near_duplicate_components(docs).collect()}
    expected = _components(rows)
    assert got == expected
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in expected.values()})


def test_near_duplicates_of_odd_rows(spark):
    docs = frame(spark, ODD)
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert len(found) == len(ODD)
    assert all(r["component_id"] == r["doc_id"] for r in found)
    assert near_duplicates.keep_one_per_group(docs).count() == len(ODD) - 1
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_leaks_survive_substitutions(spark):
    rng = random.Random(4)
    items = [(i, " ".join(sentence(rng, rng.randrange(15, 50)))) for i in range(20)] + [(98, None), (99, "too short")]
    rows = [(i, " ".join(sentence(rng, 120)), "a") for i in range(40)]
    leaked = set()
    for i, (item, text) in enumerate(items[:20]):
        words = text.split()
        words[len(words) // 2] = "Changed!"
        rows.append((100 + i, " ".join(sentence(rng, i)) + "\n" + " ".join(words).upper() + ". " + "tail " * i, "a"))
        leaked.add((100 + i, item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, rows + ODD)
    got = decontamination.leaked_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == leaked
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 40 + len(ODD)
    assert decontamination.leaked_passages(docs.limit(0), benchmark).count() == 0


def test_parts_and_shifted_passages_leak(spark):
    rng = random.Random(6)
    long, medium, short = (sentence(rng, n) for n in (60, 14, 7))
    around = lambda before, words: " ".join([*sentence(rng, before), *words, *sentence(rng, 40)])
    texts = [around(20, long[:30]), around(0, long[25:]), around(9, [*long[:30], "new", *long[30:]]),
             around(5, [*medium[:7], "new", *medium[7:]]), around(8, medium[:6] + medium[7:]),
             around(10, short), around(11, short), around(12, long[:8])]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate([long, medium, short])],
                                      "item_id long, text string")
    found = decontamination.leaked_passages(frame(spark, [(i, t, "a") for i, t in enumerate(texts)]), benchmark)
    assert {(r["doc_id"], r["item_id"], r["start"], r["matched_words"]) for r in found.collect()} == {
        (0, 0, 20, 30), (1, 0, -25, 35), (2, 0, 9, 60), (3, 1, 5, 14), (4, 1, 8, 13), (5, 2, 10, 7), (6, 2, 11, 7)}


def test_license_notices(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(sentence(rng, 20 + i)) + f"\n{text} " + " ".join(sentence(rng, 31)), "a")
            for i, (_, text) in enumerate(licenses.TEMPLATES)]
    found = licenses.license_notices(frame(spark, [*rows, (99, " ".join(sentence(rng, 80)), "a"), *ODD])).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, n) for i, (n, _) in enumerate(licenses.TEMPLATES)}


def test_similar_licenses_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {} Public License, version {}."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
           "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
           "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
           "other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
           "CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission. ")
    texts = {gnu.format("General", "2"): {"GPL-2.0"}, gnu.format("General", "3.0"): {"GPL-3.0"},
             gnu.format("Lesser General", "3"): {"LGPL-3.0"}, gnu.format("Affero General", "3"): {"AGPL-3.0"},
             bsd.format(""): {"BSD", "BSD-2-Clause"}, bsd.format(third): {"BSD", "BSD-3-Clause"}}
    found = licenses.license_notices(frame(spark, [(i, text, "a") for i, text in enumerate(texts)])).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, n) for i, names in enumerate(texts.values()) for n in names}


def test_items_without_an_id_leak_too(spark):
    rng = random.Random(13)
    items = [(None, " ".join(sentence(rng, 20))), (None, " ".join(sentence(rng, 20))), (1, " ".join(sentence(rng, 20)))]
    docs = frame(spark, [(i, " ".join([*sentence(rng, 30), item, *sentence(rng, 30)]), "a") for i, (_, item) in enumerate(items)])
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.leaked_passages(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start"]) for r in got if r["item_id"]) == [(2, 1, 30)]
    assert {r["doc_id"] for r in got} == {0, 1, 2} and decontamination.drop_contaminated(docs, bench).count() == 0


def test_different_texts_of_one_id_are_all_kept(spark):
    rng = random.Random(14)
    one, two = (" ".join(sentence(rng, 30)) for _ in range(2))
    rows = frame(spark, [(1, one, "a"), (1, two, "a"), (1, two, "a"), (2, one, "a")])
    assert sorted((r["doc_id"], r["text"]) for r in near_duplicates.keep_one_per_group(rows).collect()) == sorted([(1, one), (1, two)])
