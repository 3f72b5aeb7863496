"""Web archives (WARC): writing pages, and reading archives that may be damaged.

The reader checks every record: the header must be readable, the length right, and the payload
must have its stated digest. When a check fails it searches for the next place where a valid
record begins (a gzip member or a version line), reads on from there, and reports the bytes in
between as a gap. One damaged record thus costs only itself. A gzip member may hold any number
of records; they and the gaps between them have the member's place in the file. Of a damaged
member the records before the damage are read, and the member is a gap as well. Memory is
bounded by the largest record or unpacked member.

Pages with equal payloads are stored once: the one with the largest page_id is a ``response``
and the others are ``revisit`` records that refer to it.

Odd input: a null page is an empty payload; rows that repeat the largest page_id of a payload
are all responses; a null url is an empty one; rows without page_id are not archived, since
nothing could refer to them; other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, saved
from strata.session import shared_dir
from strata.sources.tables import table_scan

FILE_BYTES = 64 << 20
READ_BYTES = 1 << 20
MIN_REVISIT_BYTES = 0
# Record ids are UUIDs with this upper half and the page_id as their lower half.
ID_SPACE = 0x5D0C7A52_9E1B_4F6A
ARCHIVE_DATE = "2025-01-01T00:00:00Z"
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = b"WARC/1."
RECORDS = ("path string, offset long, length long, problem string, record_type string, page_id long, "
           "refers_to long, uri string, payload_digest string, payload_bytes long, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=(ID_SPACE << 64) | (page_id & (1 << 64) - 1))}>"


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:uuid:([0-9a-fA-F-]{36})>", record_id or "")
    number = int(found[1].replace("-", ""), 16) if found else 0
    if number >> 64 != ID_SPACE:
        return None
    low = number & (1 << 64) - 1
    return low - (1 << 64) if low >> 63 else low


def record(page_id: int, uri: str, payload: bytes, refers_to: int | None = None) -> bytes:
    """One uncompressed record: a response, or a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {ARCHIVE_DATE}",
             "WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", uri), f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        sink, name, size, done = None, "", 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                if sink is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    sink = system.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(4, wbits=31)
                member = packer.compress(record(page_id, url or "", html.encode(), refers_to)) + packer.flush()
                sink.write(member)
                size += len(member)
                if size >= FILE_BYTES:
                    sink.close()
                    sink = None
                    done.append((f"{folder}/{name}", size))
        if sink is not None:
            sink.close()
            done.append((f"{folder}/{name}", size))
        yield pa.record_batch([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                              names=["path", "bytes"])
    return run


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` as compressed archives into ``folder`` (which all executors reach) and
    return the path and size of each file. A task that is repeated writes new files; only
    those of the attempt that counted are returned."""
    if "://" not in folder:
        folder = re.sub("^file:/*", "/", folder)
        folder = f"file://{folder}"
    body = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", body.alias("html"),
        F.sha1(F.encode(body, "UTF-8")).alias("sha1"), F.octet_length(body).alias("size"))
    repeated = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = rows.join(broadcast_if_small(repeated), "sha1", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    return saved(marked.mapInArrow(_write(folder), "path string, bytes long"))


class Damaged(Exception):
    """Why a record cannot be read."""


@dataclass
class _Window:
    """The part of a file that is being looked at; grows on demand and forgets what is done."""

    source: object
    data: bytes = b""
    start: int = 0
    ended: bool = False

    def more(self) -> bool:
        chunk = b"" if self.ended else self.source.read(READ_BYTES)
        self.ended = not chunk
        self.data += chunk
        return not self.ended

    def need(self, size: int) -> None:
        if len(self.data) < size:
            parts = [self.data]
            held = len(self.data)
            while held < size and not self.ended:
                chunk = self.source.read(max(READ_BYTES, size - held))
                self.ended = not chunk
                parts.append(chunk)
                held += len(chunk)
            self.data = b"".join(parts)

    def skip(self, size: int) -> None:
        self.data, self.start = self.data[size:], self.start + size


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(raw: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``at`` in ``raw``."""
    end = raw.find(b"\r\n\r\n", at) if raw.startswith(VERSION_LINE, at) else -1
    if end < 0:
        raise Damaged("no record header")
    headers = _headers(raw[at:end])
    if not headers.get("content-length", "").isdigit():
        raise Damaged("no content length")
    stop = end + 4 + int(headers["content-length"])
    if raw[stop:stop + 4] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    return headers, raw[end + 4:stop], stop + 4


def _checked(headers: dict[str, str], block: bytes) -> dict[str, object]:
    kind, payload, size = headers.get("warc-type"), block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            stated = _headers(http).get("content-length", "")
            payload, size = None, int(stated) if stated.isdigit() else None
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if payload is not None and stated and digest(payload) != stated:
        raise Damaged("wrong payload digest")
    return {"record_type": kind, "page_id": _page_id(headers.get("warc-record-id")),
            "refers_to": _page_id(headers.get("warc-refers-to")), "uri": headers.get("warc-target-uri"),
            "payload_digest": stated or (digest(payload) if payload is not None else None),
            "payload_bytes": size, "payload": payload}


def _member(window: _Window) -> tuple[bytes, int, str | None]:
    """The content and size of the gzip member at the start of the window, as far as it can
    be unpacked, and what is wrong with it."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], 0
    while not unpacker.eof:
        if at == len(window.data) and not window.more():
            return b"".join(parts), at, "cut-off member"
        chunk = window.data[at:at + READ_BYTES]
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return b"".join([*parts, *_until_damage(before, chunk)]), at, "damaged member"
        at += len(chunk)
    return b"".join(parts), at - len(unpacker.unused_data), None


def _until_damage(unpacker: object, chunk: bytes) -> Iterator[bytes]:
    """What ``chunk`` unpacks to before the byte that cannot be unpacked."""
    try:
        for k in range(len(chunk)):
            yield unpacker.decompress(chunk[k:k + 1])
    except zlib.error:
        return


def _inside(raw: bytes) -> Iterator[dict[str, object]]:
    """The valid records of an unpacked member, and a ``problem`` for each gap between them."""
    at, problem = 0, None
    while 0 <= at < len(raw):
        try:
            headers, block, end = _parse(raw, at)
            found = _checked(headers, block)
        except Damaged as error:
            problem = problem or str(error)
            at = raw.find(VERSION_LINE, at + 1)
            continue
        if problem:
            yield {"problem": problem}
            problem = None
        yield found
        at = end
    if problem:
        yield {"problem": problem}


def _next(window: _Window) -> tuple[Iterator[dict[str, object]], int, str | None]:
    """The records at the start of the window, their size in the file, and what is wrong with
    the gzip member that holds them."""
    window.need(len(VERSION_LINE))
    if window.data.startswith(GZIP_MAGIC):
        raw, size, damage = _member(window)
        rows, first = _inside(raw), []
        for row in rows:
            first.append(row)
            if "problem" not in row:
                return chain(first, rows), size, damage
        raise Damaged(damage or (first[0]["problem"] if first else "no record in member"))
    if not window.data.startswith(VERSION_LINE):
        raise Damaged("no record")
    while (end := window.data.find(b"\r\n\r\n")) < 0 and len(window.data) < READ_BYTES and window.more():
        pass
    length = _headers(window.data[:max(end, 0)]).get("content-length", "")
    if end >= 0 and length.isdigit():
        window.need(end + 8 + int(length))
    headers, block, size = _parse(window.data)
    return iter([_checked(headers, block)]), size, None


def _seek(window: _Window) -> None:
    """Move on to the next bytes that look like the start of a record, or to the end."""
    window.skip(1)
    while True:
        found = [at for mark in (GZIP_MAGIC, VERSION_LINE) if (at := window.data.find(mark)) >= 0]
        if found:
            return window.skip(min(found))
        window.skip(max(0, len(window.data) - len(VERSION_LINE) + 1))
        if not window.more():
            return window.skip(len(window.data))


def read_records(source: object) -> Iterator[dict[str, object]]:
    """The valid records of an archive in order, and the gaps between them (with ``problem``)."""
    window, gap, problem = _Window(source), None, None
    while True:
        window.need(1)
        if not window.data:
            break
        try:
            found, size, damage = _next(window)
        except Damaged as error:
            if gap is None:
                gap, problem = window.start, str(error)
            _seek(window)
            continue
        if gap is not None:
            yield {"offset": gap, "length": window.start - gap, "problem": problem}
            gap = None
        for row in found:
            if not (damage and "problem" in row):  # the whole member becomes a gap
                yield {"offset": window.start, "length": size, **row}
        if damage:
            gap, problem = window.start, damage
            _seek(window)
        else:
            window.skip(size)
    if gap is not None:
        yield {"offset": gap, "length": window.start - gap, "problem": problem}


def _read(with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([
        ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
        ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("uri", pa.string()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, place = pa.fs.FileSystem.from_uri(path)
            with system.open_input_stream(place, compression=None) as source:
                rows, held = [], 0
                for row in read_records(source):
                    held += len(row.get("payload") or b"") if with_payload else 100
                    rows.append(row | {"path": path} | ({} if with_payload else {"payload": None}))
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records and gaps of the archives in the first column of ``paths``, one task per file.

    A gap has a ``problem`` and no ``record_type``; its offset and length are bytes of the file."""
    files = max(1, paths.count())
    return paths.repartition(files).mapInArrow(_read(with_payload), RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and list the records as read back from the archives."""
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    files = write_archives(table_scan(spark, base_dir, "pages"), folder)
    return read_archives(files, with_payload=False).where("record_type is not null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
