from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyarrow import fs

from candela.llm import warc
from candela.sources.workspace import new_run_dir

LONG = "<p>é</p>\r\n\r\n" * 200
# Pages made up for the test: (page_id, url, html).
PAGES = [(1, "http://a/ü b\r\nX: 1", LONG), (2, None, LONG), (5, "http://c", LONG), (3, "x", "short"), (4, "x", "short"),
         (6, "x", None), (7, "x", ""), (8, "x", "w" * 300_000), (None, "x", "n" * 2000), (None, "x", LONG)]


def test_pages_come_back_with_revisits(spark):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int")
    folder = new_run_dir(spark, "warc")
    got = warc.read_archives(warc.write_archives(warc.mark_revisits(pages), folder)).collect()
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        revisit = html == LONG and page != 5
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 5 if revisit else None))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert warc.read_archives(warc.write_archives(warc.mark_revisits(pages.limit(0)), folder)).count() == 0


def test_records_are_separate_members_and_faults_are_found():
    one, two = (warc.pack(i, "u", LONG.encode(), None, "2000-01-01T00:00:00Z") for i in (1, 2))
    assert gzip.decompress(one).startswith(b"WARC/1.1\r\n")
    assert [r.payload for r in warc.read_records(io.BytesIO(one + two))] == [LONG.encode()] * 2
    with pytest.raises(warc.BrokenArchive):
        list(warc.read_records(io.BytesIO(one + two[:-20])))
    # A record whose payload was deliberately corrupted.
    wrong = gzip.compress(gzip.decompress(one).replace(b"<p>", b"<q>", 1))
    with pytest.raises(warc.BrokenArchive, match="digest"):
        list(warc.read_records(io.BytesIO(wrong)))


def member(kind: str, name: int, block: bytes, *lines: str) -> bytes:
    """A record as other writers make them, with a UUID for its id."""
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:00000000-0000-0000-0000-{name:012}>",
            "WARC-Date: 2020-02-03T04:05:06Z", *lines, f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_archives_of_other_writers(spark):
    # A crawl made up for the test.
    body, web = b"<p>one</p>\n\ntwo", "Content-Type: application/http; msgtype="
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nSet-Cookie: a\r\nset-cookie: b\r\n\r\n"
    parts = b"5;x=1\r\n" + body[:5] + b"\r\n" + b"%x\r\n" % len(body[5:]) + body[5:] + b"\r\n0\r\n\r\n"
    records = [
        member("warcinfo", 1, b"software: test\r\nformat: WARC\r\n\r\n", "Content-Type: application/warc-fields"),
        member("request", 2, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", web + "request", "WARC-Target-URI: http://a/"),
        member("response", 3, chunked + parts, web + "response", "warc-target-uri:http://a/", "WARC-Payload-Digest: " + sha1(body)),
        member("response", 4, chunked + parts, web + "response", "WARC-Payload-Digest: " + sha1(parts)),
        member("response", 5, chunked + body, web + "response", f"WARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}"),
        member("response", 6, b"HTTP/1.0 404\nServer: old\n\n" + body, web + "response", "WARC-Block-Digest: other:1"),
        member("revisit", 7, b"HTTP/1.1 304 Not Modified\r\n\r\n", web + "response", "WARC-Payload-Digest: " + sha1(body),
               "WARC-Refers-To: <urn:uuid:3>"),
        member("response", 8, b"HTTP/1.1 200 OK\r\n\r\n" + body[:4], web + "response", "WARC-Truncated: length",
               "WARC-Payload-Digest: " + sha1(body)),
        member("resource", 9, b"", "Content-Type: image/png"),
    ]
    path = new_run_dir(spark, "foreign") + "/a.warc.gz"
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(name, compression=None) as out:
        out.write(b"".join(records))
    got = {int(r.record_id[-13:-1]): r for r in warc.read_captures(spark.createDataFrame([(path,)], "path string")).collect()}
    assert [got[i].record_type for i in range(1, 10)] == [
        "warcinfo", "request", "response", "response", "response", "response", "revisit", "response", "resource"]
    assert [got[i].status for i in range(1, 10)] == [None, None, 200, 200, 200, 404, 304, 200, None]
    assert [bytes(got[i].payload) for i in range(2, 10)] == [b"", body, body, body, body, b"", body[:4], b""]
    assert bytes(got[1].payload).startswith(b"software") and not got[1].http
    assert got[3].http["set-cookie"] == "a, b" and got[3].target_uri == "http://a/" and got[4].target_uri is None
    assert got[7].refers_to == "<urn:uuid:3>" and got[1].captured_at.year == 2020

    # A block whose digest was deliberately made wrong.
    with pytest.raises(warc.BrokenArchive, match="digest"):
        list(warc.read_records(io.BytesIO(member("resource", 1, b"x", "WARC-Block-Digest: " + sha1(b"y")))))
