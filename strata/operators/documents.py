"""Landed document files: manifest checks, HTML text, the documents table and gates.

Files arrive as rows of ``(path, modificationTime, length, content)``, the schema of
Spark's ``binaryFile`` source, so a folder of landed files and a table of them are
handled alike. Text extraction works on each file's row alone, partly in Python functions
that hold a hundred files at a time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.ids import stable_id
from strata.functions.partitions import spread_for_text_work
from strata.functions.text import (
    CHROME_ELEMENTS, collapse_unicode_space, decode_utf8, document_text, html_tag_text,
    html_unescape_all, html_visible_text, pdf_shown_text, strip_unicode, tags_to_space, without_elements,
)

DOCUMENT_COLUMNS = [
    "doc_id", "filename", "source_url", "source_path", "source_type", "content",
    "content_length", "ingested_at_utc",
]


def iso_utc(ts: datetime) -> str:
    """ISO-8601 text of a run time."""
    return ts.isoformat()


def is_pdf_path(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).endswith(".pdf")


def manifest_gate(manifest: DataFrame) -> DataFrame:
    """Attempts, successes and errors over all manifest rows, the sorted distinct names
    of files with an error row, and ``passed`` when there is no error. One global
    aggregate; the set of failed names is deduplicated map-side."""
    error = F.col("status") == "error"
    return manifest.agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("status") == "success").cast("bigint").alias("successes"),
        F.count_if(error).cast("bigint").alias("errors"),
        F.array_sort(F.collect_set(F.when(error, F.col("filename")))).alias("failed_files"),
    ).withColumn("passed", F.col("errors") == 0)


def landing_audit(manifest: DataFrame, files: DataFrame,
                  run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """One manifest row per expected source ``(filename, url)``: success with the landed
    size, or error 'file not landed'. Nothing is fetched.

    Returns ``(manifest_rows, unexpected_files)``; the second lists landed files that
    no manifest row expects.
    """
    paths = files.select("path", "length")
    expected = manifest.select("filename", "url", "local_path").distinct()
    matched = expected.join(
        paths, F.concat(F.lit("file:"), expected["local_path"]) == paths["path"], "left")
    per_source = matched.groupBy("filename", "url").agg(
        F.min("local_path").alias("local_path"),
        F.min_by("length", F.when(F.col("path").isNotNull(), F.col("local_path")))
        .alias("landed_length"),
        F.max(F.col("path").isNotNull()).alias("landed"))
    rows = per_source.select(
        F.lit(iso_utc(run_ts)).alias("run_ts_utc"),
        "filename", "url", "local_path",
        F.when(F.col("landed"), "success").otherwise("error").alias("status"),
        F.when(F.col("landed"), F.col("landed_length")).otherwise(F.lit(0))
        .cast("bigint").alias("file_size_bytes"),
        F.when(F.col("landed"), "").otherwise("file not landed").alias("error"))
    wanted = manifest.select(F.concat(F.lit("file:"), "local_path").alias("path")).distinct()
    unexpected = paths.join(wanted, "path", "left_anti")
    return rows, unexpected


def successful_sources(manifest: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(filename, url)`` of success rows whose file landed, with the least
    local path; and the success rows whose file did not land."""
    ok = manifest.where(F.col("status") == "success").select(
        "filename", "url", "local_path",
        F.concat(F.lit("file:"), "local_path").alias("path"))
    landed_paths = files.select("path")
    landed = ok.join(landed_paths, "path", "left_semi")
    missing = ok.join(landed_paths, "path", "left_anti")
    sources = landed.groupBy("filename", "url").agg(F.min("local_path").alias("local_path"))
    return sources, missing


def html_text_clean(files: DataFrame) -> DataFrame:
    """Visible text of every HTML file (paths not ending in '.pdf', any case)."""
    html = spread_for_text_work(files.where(~is_pdf_path("path")).select("path", "content"))
    return html.select("path", html_visible_text(decode_utf8("content")).alias("text"))


def html_text_actual(files: DataFrame) -> DataFrame:
    """Text of every HTML file with tags turned to spaces and references decoded,
    keeping script bodies and inner whitespace."""
    html = spread_for_text_work(files.where(~is_pdf_path("path")).select("path", "content"))
    return html.select("path", html_tag_text(decode_utf8("content")).alias("text"))


def document_table(sources: DataFrame, files: DataFrame, run_ts: datetime) -> DataFrame:
    """The documents table: one row per landed source with its type and parsed text.

    HTML becomes its visible text; a PDF keeps its decoded bytes (line ends unchanged)
    as a fallback for a real text extractor upstream. ``doc_id`` hashes (url, filename).
    """
    src = sources.withColumn("path", F.concat(F.lit("file:"), "local_path"))
    joined = src.join(spread_for_text_work(files.select("path", "content")), "path", "inner")
    pdf = is_pdf_path("filename")
    docs = joined.select(
        stable_id("url", "filename").alias("doc_id"),
        "filename",
        F.col("url").alias("source_url"),
        F.col("local_path").alias("source_path"),
        F.when(pdf, "pdf").otherwise("html").alias("source_type"),
        document_text("content", pdf).alias("content"),
    )
    return docs.select(
        "doc_id", "filename", "source_url", "source_path", "source_type", "content",
        F.length("content").cast("int").alias("content_length"),
        F.lit(iso_utc(run_ts)).alias("ingested_at_utc"))


def pdf_text(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Readable text of every landed PDF source: the strings its operators show, line by line.

    ``undecoded`` marks files without any (empty ones, web pages named .pdf, text in compressed
    streams only); their text is the decoded file, as in the documents table, and no fit source
    for quotes."""
    pdfs = sources.where(is_pdf_path("filename")).withColumn("path", F.concat(F.lit("file:"), "local_path"))
    joined = pdfs.join(spread_for_text_work(files.select("path", "content")), "path", "inner").select(
        stable_id("url", "filename").alias("doc_id"), "filename", F.col("url").alias("source_url"), "content",
        pdf_shown_text("content").alias("shown"))
    return joined.select(
        "doc_id", "filename", "source_url",
        strip_unicode(decode_utf8(F.coalesce("shown", "content"), normalize_newlines=False)).alias("text"),
        F.col("shown").isNull().alias("undecoded"))


def page_lines(files: DataFrame) -> DataFrame:
    """Cleaned non-chrome lines of every HTML file: ``path`` and ``lines`` in order.

    Script, style, nav, header and footer elements are removed; the text is split at
    LF and each line has tags turned to spaces, references decoded, whitespace
    collapsed and ends stripped (empty lines stay in the array).
    """
    html = spread_for_text_work(files.where(~is_pdf_path("path")).select("path", "content")).select(
        "path", without_elements(decode_utf8("content"), CHROME_ELEMENTS).alias("body"))
    tagless = F.transform(F.split(F.col("body"), "\n"), lambda s: tags_to_space(s))
    cleaned = F.transform(html_unescape_all(tagless),
                          lambda s: strip_unicode(collapse_unicode_space(s)))
    return html.select("path", cleaned.alias("lines"))


def strip_boilerplate_lines(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Drop from each page the lines found on at least ``min_share`` of all pages.

    Line frequencies are counted on distinct ``(line, path)`` pairs with a map-side
    combined count, so a line present on every page is no hot spot. The boilerplate
    set is small by construction (at most the mean number of lines per page divided by
    ``min_share``) and is joined back by line text; kept lines are reassembled per page
    in their original order.
    """
    n_pages = pages.count()
    lines = pages.select("path", F.posexplode("lines").alias("pos", "line")) \
        .where(F.col("line") != "")
    spread = (lines.select("line", "path").distinct()
              .groupBy("line").agg(F.count(F.lit(1)).alias("files")))
    boiler = (spread.where(F.col("files") >= F.lit(min_share * n_pages))
              .select("line", F.lit(True).alias("boiler")))
    marked = lines.join(boiler, "line", "left")
    per_page = marked.groupBy("path").agg(
        F.array_sort(F.collect_list(F.when(F.col("boiler").isNull(),
                                           F.struct("pos", "line")))).alias("kept"),
        F.count_if(F.col("boiler").isNotNull()).cast("int").alias("removed_lines"))
    out = pages.select("path").join(per_page, "path", "left")
    return out.select(
        "path",
        F.coalesce(F.array_join(F.transform("kept", lambda s: s["line"]), "\n"), F.lit(""))
        .alias("text"),
        F.coalesce("removed_lines", F.lit(0)).cast("int").alias("removed_lines"))


def strip_boilerplate(files: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Page text without chrome elements and without lines repeated across pages."""
    return strip_boilerplate_lines(page_lines(files), min_share)


def document_gate(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Documents that must stop the lane: empty text, or otherwise no chunk."""
    chunked = chunks.select("doc_id").distinct()
    empty = F.col("content_length") == 0
    no_chunks = docs.where(~empty).join(chunked, "doc_id", "left_anti")
    return docs.where(empty).select("doc_id", "filename", F.lit("empty_text").alias("reason")) \
        .unionByName(no_chunks.select("doc_id", "filename", F.lit("no_chunks").alias("reason")))


def corpus_profile(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Documents, chunks, and distinct documents among the chunks, in one aggregate
    over the two tables stacked with a tag."""
    stacked = docs.select(F.lit("d").alias("_t"), F.lit(None).cast("string").alias("doc_id")) \
        .unionByName(chunks.select(F.lit("c").alias("_t"), "doc_id"))
    return stacked.agg(
        F.count_if(F.col("_t") == "d").cast("bigint").alias("documents"),
        F.count_if(F.col("_t") == "c").cast("bigint").alias("chunks"),
        F.countDistinct("doc_id").cast("bigint").alias("docs_with_chunks"))
