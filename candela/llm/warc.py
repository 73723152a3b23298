"""Web archives: one gzip member per record, written and read back in sequence.

``write_archives`` stores each partition of records as one ``.warc.gz`` file and
returns the list of files.  A file counts only if it is on the list, so those of
tasks that failed or ran twice are never read.  ``read_archives`` reads the files in
parallel and each from start to end with bounded memory: a record is decompressed
piece by piece, framed by its Content-Length and checked against its digests.
``read_captures`` does the same for archives of other writers, such as a public crawl's.

Files are opened through Arrow's file systems, which take local and mounted folders
and the usual object stores and HDFS by their URIs.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from candela.llm.common import broadcast_if_small, read_table, stored
from candela.sources.workspace import new_run_dir

# Payloads from this size on are stored once.
LEAST_SHARED = 1000
PIECE = 1 << 16
END = b"\r\n\r\n"
# Some web servers end their headers with bare line feeds.
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
# Payload bytes held by a reading task before it hands rows on, besides the record being read.
HELD = 1 << 23


class BrokenArchive(ValueError):
    """An archive ends within a record, or a record contradicts its own headers."""


@dataclass(frozen=True)
class Record:
    """WARC and HTTP headers by lower-case name, the HTTP status and the payload.

    A revisit record has no payload of its own; records other than HTTP messages have no HTTP headers.
    """

    headers: dict[str, str]
    http: dict[str, str]
    status: int | None
    payload: bytes


def pack(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit when it refers to another page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%[]!~*()')}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(lines).encode() + END + block + END) + gzip.flush()


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The decompressed pieces of each gzip member of a stream."""
    rest = stream.read(PIECE)
    while rest:
        inflate = zlib.decompressobj(31)

        def pieces(inflate=inflate):
            nonlocal rest
            while not inflate.eof:
                if not rest:
                    raise BrokenArchive("the archive ends within a record")
                piece = inflate.decompress(rest, PIECE)
                rest = inflate.unconsumed_tail or inflate.unused_data or stream.read(PIECE)
                if piece:
                    yield piece

        yield pieces()


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields after the first line by lower-case name; values of a repeated name are joined by commas."""
    found: dict[str, str] = {}
    name = ""
    for line in lines.decode(errors="replace").split("\n")[1:]:
        if name and line[:1] in (" ", "\t"):
            found[name] += " " + line.strip()
        elif ":" in line:
            name, value = (x.strip() for x in line.split(":", 1))
            name = name.lower()
            found[name] = f"{found[name]}, {value}" if name in found else value
    return found


def _unchunked(body: bytes) -> bytes | None:
    """The content of a body sent in chunks; None if it does not consist of chunks, as many archives join them."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        length = body[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", length):
            return None
        if int(length, 16) == 0:
            return b"".join(parts)
        at = end + 2 + int(length, 16)
        parts.append(body[end + 2:at])
        at += 2
    return None


def _digest(value: str) -> tuple[str, bytes] | None:
    """Algorithm and bytes of a digest such as ``sha1:...``, in base 32 or hex; None for unknown algorithms."""
    name, _, text = value.partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return None
    if len(text) == 2 * hashlib.new(name).digest_size:
        return name, bytes.fromhex(text)
    return name, base64.b32decode(text.upper() + "=" * (-len(text) % 8))


def _agrees(value: str | None, *contents: bytes | None) -> bool:
    """Whether a digest is that of one of the contents, or there is none to check."""
    known = _digest(value) if value else None
    return known is None or any(hashlib.new(known[0], c).digest() == known[1] for c in contents if c is not None)


def _record(data: bytes) -> Record:
    head = data.find(END)
    if head < 0:
        raise BrokenArchive("a record has no end of headers")
    headers = _fields(data[:head])
    name, start = headers.get("warc-record-id"), head + len(END)
    stop = start + int(headers.get("content-length", -1))
    if not start <= stop <= len(data) or data[stop:].strip(b"\r\n"):
        raise BrokenArchive(f"{name} is not as long as it says")
    block = data[start:stop]
    if not _agrees(headers.get("warc-block-digest"), block):
        raise BrokenArchive(f"{name} does not match its digest")
    if not headers.get("content-type", "").lower().startswith("application/http"):
        http, status, payload, joined = {}, None, block, None
    else:
        blank = BLANK_LINE.search(block)
        lines, payload = (block[:blank.start()], block[blank.end():]) if blank else (block, b"")
        http, code = _fields(lines), re.match(rb"HTTP/\S+ +(\d{3})\b", lines)
        status = int(code[1]) if code else None
        joined = _unchunked(payload) if "chunked" in http.get("transfer-encoding", "").lower() else None
    # The digest of a revisit, a cut payload or a segment is that of the whole payload, which is not here.
    whole = headers.get("warc-type") != "revisit" and not headers.keys() & {"warc-truncated", "warc-segment-number"}
    if whole and not _agrees(headers.get("warc-payload-digest"), payload, joined):
        raise BrokenArchive(f"{name} does not match its digest")
    return Record(headers, http, status, payload if joined is None else joined)


def read_records(stream) -> Iterator[Record]:
    """The records of one archive in order, each framed by its length and checked by its digests."""
    for member in _members(stream):
        yield _record(b"".join(member))


def _page(urn: str | None) -> int | None:
    return None if urn in (None, "<urn:page:None>") else int(urn[len("<urn:page:"):-1])


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the page that holds an equal payload, if another does.

    Of equal payloads of at least 1000 bytes the one with the largest ``page_id`` is
    kept.  A NULL html is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= LEAST_SHARED, F.sha1("html")))
    keepers = rows.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1 AND keeper IS NOT NULL").drop("n")
    found = rows.join(broadcast_if_small(stored(keepers, "payloads")), "digest", "left")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return found.select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(records: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``mark_revisits`` rows as archives in ``folder``; the stored list of ``path`` and ``records``."""
    def write(batches):
        import pyarrow as pa
        from pyarrow import fs

        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        path, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    page, url, html, refers_to = (x.as_py() for x in row)
                    out.write(pack(page, url, html.encode(), refers_to, date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"name": [path.rpartition("/")[2]], "records": [count]})

    rows = records.select("page_id", "url", "html", "refers_to").mapInArrow(write, "name string, records long")
    return stored(rows, "archive-list").select(F.concat(F.lit(folder + "/"), "name").alias("path"), "records")


def _read(archives: DataFrame, columns: str, row: Callable[[Record], dict]) -> DataFrame:
    """``row`` of every record of the archives at ``path``, one task per archive."""
    schema = to_arrow_schema(T.StructType.fromDDL(columns))

    def read(batches):
        import pyarrow as pa
        from pyarrow import fs

        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(row(record))
                        held += len(record.payload)
                        if len(rows) == 1000 or held >= HELD:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, archives.count())).select("path").mapInArrow(read, columns)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives that ``write_archives`` lists, with the full payload's size and digest."""
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return _read(archives, columns, lambda r: {
        "page_id": _page(r.headers["warc-record-id"]), "payload_bytes": int(r.http["content-length"]),
        "payload_digest": _digest(r.headers["warc-payload-digest"])[1].hex(), "record_type": r.headers["warc-type"],
        "refers_to": _page(r.headers.get("warc-refers-to"))})


def read_captures(archives: DataFrame) -> DataFrame:
    """One row per record of any web archives: what was captured, when, and its payload.

    ``archives`` has a ``path`` per ``.warc.gz`` file with one gzip member per record.
    All record types are returned, ``warcinfo``, ``request`` and ``metadata`` included.
    ``status`` and ``http`` are set for HTTP messages.  Chunks of a payload are joined; a
    content encoding stays, as ``http`` says.  Headers that a record lacks are NULL, and a
    record that contradicts its length or digests raises ``BrokenArchive``.
    """
    columns = ("record_id string, record_type string, target_uri string, captured_at string, refers_to string, "
               "status int, http map<string, string>, payload binary")
    return _read(archives, columns, lambda r: {
        "record_id": r.headers.get("warc-record-id"), "record_type": r.headers.get("warc-type"),
        "target_uri": r.headers.get("warc-target-uri"), "captured_at": r.headers.get("warc-date"),
        "refers_to": r.headers.get("warc-refers-to"), "status": r.status, "http": list(r.http.items()), "payload": r.payload,
    }).withColumn("captured_at", F.try_to_timestamp("captured_at"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as web archives in the shared folder, and what reading them back gives."""
    records = mark_revisits(read_table(spark, root, "pages"))
    return read_archives(write_archives(records, new_run_dir(spark, "warc")))
