"""Document lane: text extraction, chunking and the documents and chunks tables."""

from __future__ import annotations

import html
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from strata.operators import documents
from strata.plans import documents as doc_jobs

RUN_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)


# ---------------------------------------------------------------------------
# Chunking vectors (size, overlap) -> chunks


def _naive_pack(pieces, sep, size, overlap):
    """Packing written the plain way: rebuild the joined window after every change."""
    out, window = [], []
    for piece in pieces:
        if window and len(sep.join(window + [piece])) > size:
            out.append(sep.join(window))
            while window and len(sep.join(window)) > overlap:
                window = window[1:]
        window = window + [piece]
    if window:
        out.append(sep.join(window))
    return out


def _naive_recursive(text, size, overlap, seps):
    t = text.strip()
    if not t:
        return []
    if len(t) <= size:
        return [t]
    usable = [s for s in seps if s != "" and s in t]
    first_empty = seps.index("") if "" in seps else len(seps)
    usable = [s for s in usable if seps.index(s) < first_empty]
    if not usable:
        step = size - overlap
        out, start = [], 0
        while True:
            piece = t[start:start + size].strip()
            if piece:
                out.append(piece)
            if start + size >= len(t):
                return out
            start += step
    sep = usable[0]
    rest = list(seps[seps.index(sep) + 1:])
    pieces = [p.strip() for p in t.split(sep) if p.strip()]
    out, run = [], []
    for p in pieces:
        if len(p) <= size:
            run.append(p)
        else:
            out += _naive_pack(run, sep, size, overlap) if run else []
            run = []
            out += _naive_recursive(p, size, overlap, rest)
    out += _naive_pack(run, sep, size, overlap) if run else []
    return out


# ---------------------------------------------------------------------------
# Spark operators on built rows


def _docs(spark, texts):
    rows = [(f"d{i}", t, f"u{i}", f"/p{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id string, content string, source_url string, source_path string")


# Made up for the test: blank, null, non-ASCII and separator-only texts.
ODD_TEXTS = [
    "abcdefghijklmnopqrstuvwxy", "   ", "", None, "aa\nbbb ccc ddd eee\nff",
    "One two. Three four. Five.", "　full-width　space　" * 30,
    "emoji \U0001F600 " * 80, "a" * 401, "tail\x1c\x1d",
]


# ---------------------------------------------------------------------------
# HTML text


def test_html_examples(spark):
    # Made up for the test, including deliberately invalid UTF-8 bytes.
    pages = [
        ("file:/a.html", b"<script>x=1</script><p>A &amp; B</p>"),
        ("file:/b.html", b"&lt;b&gt;hi"),
        ("file:/c.html", b"<p>a</p>\n\n<p>b</p>"),
        ("file:/d.PDF", b"%PDF-1.4 (x) Tj"),
        ("file:/e.htm", b"<STYLE a=1>p{}</style>ok\r\nnext\rlast \xff\xfe&nbsp;end&#8212;"),
    ]
    files = spark.createDataFrame(pages, "path string, content binary")
    clean = {r["path"]: r["text"] for r in documents.html_text_clean(files).collect()}
    actual = {r["path"]: r["text"] for r in documents.html_text_actual(files).collect()}
    assert "file:/d.PDF" not in clean
    assert clean["file:/a.html"] == "A & B"
    assert actual["file:/a.html"] == "x=1  A & B"
    assert clean["file:/b.html"] == "<b>hi" == actual["file:/b.html"]
    assert clean["file:/c.html"] == "a b"
    assert actual["file:/c.html"] == "a \n\n b"
    assert clean["file:/e.htm"] == "ok next last end—"


def _python_clean(raw: bytes) -> str:
    text = raw.decode("utf-8", errors="ignore").replace("�", "")
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    text = re.sub(r"(?is)<(script|style).*?</\1>", "", text)
    text = re.sub(r"<[^>]+>", " ", text)
    text = html.unescape(text)
    return re.sub(r"\s+", " ", text).strip()


def test_html_clean_matches_python_on_landed_files(spark, odd):
    files = spark.read.parquet(f"{odd}/landed_files.parquet")
    got = {r["path"]: r["text"] for r in documents.html_text_clean(files).collect()}
    raw = {r["path"]: bytes(r["content"]) for r in files.collect()
           if not r["path"].lower().endswith(".pdf")}
    assert set(got) == set(raw)
    for path, content in raw.items():
        assert got[path] == _python_clean(content), path


def test_raw_docs_table(spark, sf001):
    docs = doc_jobs.raw_docs_table(spark, sf001).toPandas()
    manifest = pd.read_parquet(f"{sf001}/file_manifest.parquet")
    files = pd.read_parquet(f"{sf001}/landed_files.parquet")
    landed = set(files["path"])
    ok = manifest[(manifest["status"] == "success")
                  & ("file:" + manifest["local_path"]).isin(landed)]
    assert len(docs) == len(ok[["filename", "url"]].drop_duplicates())
    assert docs["doc_id"].is_unique
    assert (docs["content_length"] == docs["content"].str.len()).all()
    assert set(docs["source_type"]) <= {"html", "pdf"}
    pdf_rows = docs[docs["filename"].str.lower().str.endswith(".pdf")]
    assert (pdf_rows["source_type"] == "pdf").all()


def test_strip_boilerplate_removes_shared_lines(spark):
    # Made-up pages sharing a navigation block and a footer line.
    nav = "<nav>Home | About</nav>"
    pages = [(f"file:/p{i}.html",
              f"{nav}\n<div>Site footer line</div>\n<p>unique {i}</p>\n<p>unique {i}</p>".encode())
             for i in range(10)]
    files = spark.createDataFrame(pages, "path string, content binary")
    out = {r["path"]: (r["text"], r["removed_lines"])
           for r in documents.strip_boilerplate(files, 0.5).collect()}
    for i in range(10):
        text, removed = out[f"file:/p{i}.html"]
        assert text == f"unique {i}\nunique {i}"
        assert removed == 1


def test_document_gate_and_profile(spark):
    docs = spark.createDataFrame(
        [("a", "f1", 0), ("b", "f2", 5), ("c", "f3", 3)],
        "doc_id string, filename string, content_length int")
    chunks = spark.createDataFrame([("c", 0), ("c", 1)], "doc_id string, chunk_index int")
    gate = {(r["doc_id"], r["reason"]) for r in documents.document_gate(docs, chunks).collect()}
    assert gate == {("a", "empty_text"), ("b", "no_chunks")}
    prof = documents.corpus_profile(docs, chunks).first()
    assert (prof["documents"], prof["chunks"], prof["docs_with_chunks"]) == (3, 2, 1)


def test_binary_scan_of_a_folder_feeds_the_same_operators(spark, tmp_path):
    from strata.sources.files import binary_scan
    # Made-up landed files for the test.
    (tmp_path / "a.html").write_bytes(b"<p>Alpha &amp; beta</p>")
    (tmp_path / "b.PDF").write_bytes(b"%PDF-1.4 raw")
    (tmp_path / "notes.txt").write_bytes(b"ignored")
    files = binary_scan(spark, str(tmp_path), "*.[hHpP]*")
    assert files.columns == ["path", "modificationTime", "length", "content"]
    texts = {r["path"].rsplit("/", 1)[1]: r["text"] for r in documents.html_text_clean(files).collect()}
    assert texts == {"a.html": "Alpha & beta"}


def _python_boilerplate(raw_by_path: dict[str, bytes], min_share: float):
    pages = {}
    for path, raw in raw_by_path.items():
        text = raw.decode("utf-8", errors="ignore").replace("�", "")
        text = text.replace("\r\n", "\n").replace("\r", "\n")
        text = re.sub(r"(?is)<(script|style|nav|header|footer).*?</\1>", "", text)
        lines = []
        for line in text.split("\n"):
            line = html.unescape(re.sub(r"<[^>]+>", " ", line))
            line = re.sub(r"\s+", " ", line).strip()
            if line:
                lines.append(line)
        pages[path] = lines
    spread = {}
    for lines in pages.values():
        for line in set(lines):
            spread[line] = spread.get(line, 0) + 1
    boiler = {line for line, n in spread.items() if n >= min_share * len(pages)}
    return {path: ("\n".join(l for l in lines if l not in boiler),
                   sum(1 for l in lines if l in boiler)) for path, lines in pages.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_strip_boilerplate_matches_python(spark, request, tables):
    base = request.getfixturevalue(tables)
    files = spark.read.parquet(f"{base}/landed_files.parquet")
    raw = {r["path"]: bytes(r["content"]) for r in files.collect()
           if not r["path"].lower().endswith(".pdf")}
    want = _python_boilerplate(raw, 0.1)
    got = {r["path"]: (r["text"], r["removed_lines"])
           for r in documents.strip_boilerplate(files, 0.1).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_document_content_matches_python(spark, request, tables):
    base = request.getfixturevalue(tables)
    docs = doc_jobs.raw_docs_table(spark, base).toPandas()
    files = {r["path"]: bytes(r["content"])
             for r in spark.read.parquet(f"{base}/landed_files.parquet").collect()}
    for _, d in docs.iterrows():
        raw = files["file:" + d["source_path"]]
        if d["source_type"] == "pdf":
            want = raw.decode("utf-8", errors="ignore").replace("�", "").strip()
        else:
            want = _python_clean(raw)
        assert d["content"] == want, d["filename"]
        assert d["content_length"] == len(want)
