"""Damaged payloads, very long runs of characters, and streams that start anew."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from strata.functions import text
from strata.functions.text import CODE_ELEMENTS, strip_unicode, without_elements
from strata.sources.survey import payload_rows
from strata.streaming.sinks import read_output, write_batch


def test_payloads_hold_only_strings_and_nulls(spark):
    # Made-up responses; all but the first are damaged or of the wrong types.
    good = '[["NAME","state","county"], ["A \\"b\\"",null,"001"]]'
    payloads = [good, '[["NAME","state","county"],["A",1,"001"]]', '[["NAME"],[{"a":"b"}]]', good + " tail",
                '[["NAME"],["A"]', '{"a":1}']
    responses = spark.createDataFrame(
        [(i, 2023, "http://a/?key=x", p) for i, p in enumerate(payloads)],
        "request_id long, acs_year int, request_url string, payload string")
    rows, rejects = payload_rows(responses)
    assert rows.count() == 1
    assert {(r["request_id"], r["reason"]) for r in rejects.collect()} == {(i, "malformed_json") for i in range(1, 6)}


def test_unclosed_elements_stay_and_are_read_once(spark):
    # Made-up markup with opening tags that nothing closes.
    run = "<script " * 100_000
    texts = [run, f"{run}</script>{run}<STYLE a>x</style>y", "<style>a<script>b</STYLE>c</script>d<script>e", None]
    started = time.monotonic()
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, content string")
    got = [r[0] for r in frame.orderBy("id").select(without_elements("content", CODE_ELEMENTS)).collect()]
    assert got == [run, run + "y", "c</script>d<script>e", None]
    assert time.monotonic() - started < 60


def test_batches_of_another_stream_are_kept(spark):
    path = spark.sparkContext.getCheckpointDir() + "/stream-output"
    assert read_output(spark, path, "a long").count() == 0
    for stream, n in (("one", 3), ("two", 4), ("two", 4)):
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", stream)
        write_batch(spark.range(n), path, 0)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert read_output(spark, path).count() == 7


def test_document_text_decodes_as_the_column_functions_do(spark):
    """The bytes are made up for the test: cut and overlong sequences, surrogates, U+FFFD and all line ends."""
    odd = [b"", b" \xc2\xa0a\r\nb\rc\n\xe3\x80\x80", b"a\xe2\x82b\xf0\x9f\x98c\xc0\xafd\xed\xa0\x80e\xf4\x90\x80\x80f",
           "\uFEFFx\uFFFDy\u2028".encode(), b"a\x00b\x1f", b"<p>a&amp\r\nb &lt;\xff i</p\r\n>\xe9", b"\xf0\x90\x80<b>\xe0\x80\x80</b>", None]
    rows = spark.createDataFrame([(v,) for v in odd], "v binary")
    for pdf, expected in ((True, text.strip_unicode(text.decode_utf8("v", normalize_newlines=False))),
                          (False, text.html_visible_text(text.decode_utf8("v")))):
        found = rows.select(text.document_text("v", F.lit(pdf)).alias("found"), expected.alias("expected")).collect()
        assert [r["found"] for r in found] == [r["expected"] for r in found]
