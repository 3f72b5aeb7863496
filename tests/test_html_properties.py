"""HTML text extraction on generated pages against Python's re and html modules."""

from __future__ import annotations

import random

from strata.operators import documents
from tests.test_documents import _python_boilerplate, _python_clean

# Made up for the test: fragments of HTML, entities, odd whitespace and invalid UTF-8.
FRAGMENTS = [
    b"<p>", b"</p>", b"<div class='x'>", b"</div>", b"<script>", b"</script>", b"<SCRIPT a=1>",
    b"</Script>", b"<style>", b"</style>", b"<nav>", b"</nav>", b"<header>", b"</header>",
    b"<footer>", b"</footer>", b"x=1;", b"a<b", b"b>c", b"&amp;", b"&lt;", b"&gt;", b"&nbsp;",
    b"&#8212;", b"&#x41;", b"&copy", b"&unknown;", b"&quot;", b"text", b"words here", b" ",
    b"\n", b"\r\n", b"\r", b"\t", b"\xc2\xa0", b"\xe3\x80\x80", b"\xe2\x80\xa8", b"\x1c",
    b"\xff", b"\xe2\x82", b"\xc3\xa9", b"\xf0\x9f\x98\x80", b"<", b">", b"\xef\xbf\xbd",
]


def _pages(n: int, seed: int):
    rnd = random.Random(seed)
    return [(f"file:/p{i}.html", b"".join(rnd.choice(FRAGMENTS) for _ in range(rnd.randint(0, 60))))
            for i in range(n)]


def test_clean_text_matches_python_on_generated_pages(spark):
    pages = _pages(300, 5)
    files = spark.createDataFrame(pages, "path string, content binary")
    got = {r["path"]: r["text"] for r in documents.html_text_clean(files).collect()}
    for path, raw in pages:
        assert got[path] == _python_clean(raw), raw


def test_boilerplate_matches_python_on_generated_pages(spark):
    pages = _pages(120, 9)
    files = spark.createDataFrame(pages, "path string, content binary")
    got = {r["path"]: (r["text"], r["removed_lines"])
           for r in documents.strip_boilerplate(files, 0.05).collect()}
    assert got == _python_boilerplate(dict(pages), 0.05)
