"""Packing, sharding, chat formatting, scoring, archives and article extraction."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import chat, html_article, language_model, packing, sharding, web_archive
from tests.llm.rows import WORD, frame, lower, sentence


def test_packing_round_trip(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(sentence(rng, rng.choice([0, 3, 40, 400, 3000]))), "a") for i in range(60)]
    rows += [(60, None, "a"), (61, "special <|endoftext|> name", "a"), (61, "again", "a"), (None, "no id", "a")]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    ids = defaultdict(list)
    for i, text, _ in rows:
        ids[i].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID])
    sequences, total = defaultdict(list), 0
    for r in packing.pack_documents(frame(spark, rows)).collect():
        pieces = [x[r["start"]:r["start"] + r["length"]] for x in ids[r["doc_id"]]]
        assert r["ids_crc32"] in [zlib.crc32(np.array(p, "<u4").tobytes()) for p in pieces]
        assert r["start"] == packing.CAPACITY * r["piece"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        total += r["length"]
    assert total == sum(len(x) for texts in ids.values() for x in texts)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert packing.pack_documents(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("counts", [{1: 10_000}, {7: 5}, {4: 3, 5: 3, 6: 4}, {10: 2, 3: 7, 1: 1}, {}])
def test_plans_place_every_piece_once(counts):
    plan = packing.plan_packing(counts, 10)
    assert {n: sum(1 for row in plan if row[0] == n) > 0 for n in counts} == dict.fromkeys(counts, True)


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(2)
    rows = [(i, "hot text" * 20 if i % 3 == 0 else "y" * rng.randrange(300), "a") for i in range(3000)]
    docs = frame(spark, rows).select("doc_id", "text", (F.octet_length("text") + 8).alias("size"))
    shards = defaultdict(list)
    for r in sharding.shard_by_bytes(docs, F.col("text"), "size", shards=7).collect():
        shards[r["shard"]].append((r["slot"], r["size"]))
    sizes = [sum(size for _, size in rows) for rows in shards.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())
    assert sharding.shard_by_bytes(docs.limit(0), F.col("text"), "size").count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some with texts like control strings.
    turns = [(1, 0, "system", "Be <|end|> kind"), (1, 1, "user", "<\\|turn|> \\\\ <|"), (1, 2, "assistant", "a<|text|>b\n"),
             (1, 3, "assistant", None), (2, 0, None, "é ñ 漢字 " * 9000), (None, 0, "assistant", "x"), (2, 0, "user", "")]
    frame_ = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(frame_).collect()}
    for conv in (1, 2, None):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        said = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def _brute_force(contexts, context, symbol):
    excluded, probability = set(), 1.0
    for k in range(language_model.ORDER, -1, -1):
        seen = {s: n for s, n in contexts.get(context[language_model.ORDER - k:], {}).items() if s not in excluded}
        if seen:
            total = sum(seen.values()) + len(seen)
            if symbol in seen:
                return probability * seen[symbol] / total
            probability *= len(seen) / total
            excluded |= set(seen)
    return probability / (256 - len(excluded))


@pytest.mark.parametrize("max_grams", [language_model.MAX_GRAMS, 60, 0])
def test_scores_equal_brute_force(spark, max_grams):
    rng = random.Random(3)
    rows = [(i, " ".join(sentence(rng, rng.randrange(0, 25), 30)).title(), "a") for i in range(40)] + [(40, None, "a")]
    docs = frame(spark, rows).select("doc_id", "text", (F.col("doc_id") % 4 == 0).alias("held_out"))
    contexts, words = defaultdict(Counter), Counter()
    normal = lambda text: b"\xff" * 5 + " ".join(WORD.findall(lower(text or ""))).encode() + b"\xff"
    for i, text, _ in rows:
        if i % 4:
            data = normal(text)
            words.update([*WORD.findall(lower(text or "")), "\n"])
            for at in range(5, len(data)):
                for k in range(6):
                    contexts[data[at - k:at]][data[at]] += 1
    total, distinct = sum(words.values()), len(words)
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, max_grams=max_grams, frequent_words=8).collect()}
    for i, text, _ in rows:
        data, tokens = normal(text), [*WORD.findall(lower(text or "")), "\n"]
        score = sum(math.log10(_brute_force(contexts, data[at - 5:at], data[at])) for at in range(5, len(data)))
        assert got[i]["score"] == pytest.approx(score, rel=1e-5)
        base = sum(math.log10((words[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(words[w] > 0 for w in tokens))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_damaged_archives_lose_only_the_damaged_record(pack):
    # Made-up records, one of them overwritten in the middle and the last cut off.
    records = [pack(web_archive.record(i, "http://a", b"page %d" % i * 400)) for i in range(6)]
    data = bytearray(b"".join(records))
    at = len(records[0]) + len(records[1]) // 2
    data[at:at + 4] = b"\x00\x01\x02\x03"
    found = list(web_archive.read_records(io.BytesIO(bytes(data[:-20]))))
    assert [r["page_id"] for r in found if "problem" not in r] == [0, 2, 3, 4]
    assert [(r["offset"], r["length"]) for r in found if "problem" in r] == [
        (len(records[0]), len(records[1])), (sum(map(len, records[:5])), len(records[5]) - 20)]


def test_members_of_several_records():
    # Made-up records, one of them with a damaged header, and then a member damaged near its end.
    records = [web_archive.record(i, "http://a", random.Random(i).randbytes(3000)) for i in range(6)]
    whole = gzip.compress(b"".join(records))
    spoilt = gzip.compress(b"XXXX" + records[0][4:] + b"".join(records[1:]))
    cut = whole[:-3500]
    found = list(web_archive.read_records(io.BytesIO(whole + spoilt + cut + whole)))
    assert [r.get("page_id", "gap") for r in found] == [*range(6), "gap", *range(1, 6), *range(4), "gap", *range(6)]
    starts = [0, len(whole), len(whole + spoilt), len(whole + spoilt + cut)]
    assert [r["offset"] for r in found] == [starts[0]] * 6 + [starts[1]] * 6 + [starts[2]] * 5 + [starts[3]] * 6
    assert found[16]["length"] == len(cut)


def test_archived_pages_are_stored_once(spark):
    rows = [(1, "u", "same"), (5, "u", "same"), (3, None, "same"), (-7, "u", "other"), (8, "u", None), (9, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = web_archive.write_archives(pages, spark.sparkContext.getCheckpointDir() + "/made-up-pages")
    got = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"])
           for r in web_archive.read_archives(files).collect()}
    assert got == {1: ("revisit", 5, 4), 3: ("revisit", 5, 4), 5: ("response", None, 4), -7: ("response", None, 5),
                   8: ("revisit", 9, 0), 9: ("response", None, 0)}


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><ul class="menu"><li><a href="/">Home</a>
</li></ul><div id="content"><h1>Title</h1><p>A first paragraph &amp; with a <a href="x">link</a> in it, and more to read.
<p>A second one that goes on for quite a while.</p><p>Short.</div><div class="sidebar"><p>Other things to read, long too.
</p></div><div class="comments"><p>A reader says something long here.</p></div><footer>End</footer></body></html>"""


def test_article_text():
    assert html_article.main_text(PAGE) == (
        "Title\nA first paragraph & with a link in it, and more to read.\n"
        "A second one that goes on for quite a while.\nShort.")
    assert [html_article.main_text(p) for p in (None, "", "a &lt; b", "<p>one<p>two<scr")] == ["", "", "a < b", "one\ntwo"]
    assert html_article.main_text("<a " * 200_000 + '<a "' * 200_000) == ""


@pytest.mark.parametrize("wrapper", [
    "<div class='content no-sidebar'>", "<div class='elementor-widget-container'>",
    "<div class='post-with-comments'>", "<form>", "<div id=widget><div class=menu-page>"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_articles_in_wrappers_that_look_like_furniture(wrapper, element):
    # A made-up page.
    text = "A long enough sentence of the article, with several words in it. " * 5
    page = (f"<body><nav><a href=/>Home</a></nav>{wrapper}<{element}><h1>Title</h1><p>{text}</p><div class=share>Share this</div>"
            f"<p>{text}</p></{element}><div class=comments><p>A comment</p></div>{'</div></div>' if 'div' in wrapper else '</form>'}"
            "<footer>Imprint</footer></body>")
    assert html_article.main_text(page) == f"Title\n{text.strip()}\n{text.strip()}"


def test_scores_without_training_texts(spark):
    docs = frame(spark, [(1, "two words", "a"), (2, None, "a")]).withColumn("held_out", F.lit(True))
    got = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    assert {i: (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for i, r in got.items()} == {1: (3, 0, 0, 0), 2: (1, 0, 0, 0)}
    assert math.isclose(got[1]["score"], -10 * math.log10(256)) and math.isclose(got[2]["score"], -math.log10(256))
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_pipeline_on_a_table_set(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 500 and packed.where("offset + length > 4096").count() == 0
