"""Records derived from made-up responses."""

from __future__ import annotations

import gzip
import glob
import hashlib
import json
import zlib

import pytest

from tessera.llm import web_archive as W

PAGE = (
    "<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- <p>no</p> --><h1>One</h1><p>Two <b>bold</b>"
    "<br>three&nbsp;é</p><a href='/x?a=1&amp;b=2'>link</a><script>var a = '</p>';</script></body></html>"
).encode()


def response(payload=PAGE, record_id="<urn:uuid:1>", kind="response", extra=b"", length=None, fields=b""):
    http = b"HTTP/1.1 200 OK\r\n" + fields + b"Content-Type: text/html; charset=utf-8\r\nX-Two: a\r\nX-Two: b\r\n\r\n" + payload
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.org/\r\n"
    head += f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\nContent-Length: {len(http) if length is None else length}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n" + extra


def test_records_refer_to_their_source():
    metadata, conversion = W.derive(response())
    assert metadata["refers_to"] == conversion["refers_to"] == "<urn:uuid:1>"
    assert metadata["record_id"] != conversion["record_id"] and W.derive(response())[0] == metadata
    head, text = conversion["record"].split("\r\n\r\n", 1)
    assert text == "One\nTwo bold\nthree é\nlink"
    assert f"Content-Length: {len(text.encode())}" in head and "WARC-Refers-To: <urn:uuid:1>" in head
    found = json.loads(metadata["record"].split("\r\n\r\n", 1)[1])
    assert found["title"] == "A & B" and found["links"] == ["/x?a=1&b=2"] and found["http"]["x-two"] == "a, b"
    assert found["payload_digest_holds"] is True and found["block_digest_holds"] is None
    assert found["source"]["warc-target-uri"] == "http://a.org/"


@pytest.mark.parametrize(
    "head",
    ["<head><title>T</title>", "<HEAD lang=en>\n<meta name=a content='x > y'><title>T", "<head><title>T</title></head>", "<head><title>T</title><body>",
     "<head><!-- <p> --><title>T</title><link rel=a href=b><script>'</head><p>no'</script><style>p{}</style></head><body>"],
)
def test_pages_may_leave_out_the_end_of_the_head(head):
    metadata, conversion = W.derive(response(f"<html>{head}<p>Hello <a href=/x>you</a>".encode()))
    assert conversion["record"].split("\r\n\r\n", 1)[1] == "Hello you"
    found = json.loads(metadata["record"].split("\r\n\r\n", 1)[1])
    assert found["title"] == "T" and found["links"] == ["/x"]


def test_text_ends_the_head():
    assert W.page_text("<head><title>T</title>Hello<br>you") == "Hello\nyou"


def chunked(data, size=50):
    pieces = [data[k : k + size] for k in range(0, len(data), size)]
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


RAW = zlib.compressobj(wbits=-15)
RAW_DEFLATED = RAW.compress(PAGE) + RAW.flush()


@pytest.mark.parametrize(
    "fields, payload",
    [
        (b"Content-Encoding: gzip\r\n", gzip.compress(PAGE)),
        (b"Content-Encoding: GZIP\r\n", gzip.compress(PAGE[:99]) + gzip.compress(PAGE[99:])),
        (b"Content-Encoding: gzip\r\n", gzip.compress(PAGE)[:-8]),
        (b"Content-Encoding: deflate\r\n", zlib.compress(PAGE)),
        (b"Content-Encoding: deflate\r\n", RAW_DEFLATED),
        (b"Transfer-Encoding: chunked\r\n", chunked(PAGE)),
        (b"Transfer-Encoding: gzip, chunked\r\n", chunked(gzip.compress(PAGE))),
        (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n", chunked(gzip.compress(PAGE))),
        (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n", PAGE),
        (b"Content-Encoding: deflate\r\n", PAGE),
    ],
)
def test_codings_are_undone(fields, payload):
    metadata, conversion = W.derive(response(payload, fields=fields))
    assert conversion["record"].split("\r\n\r\n", 1)[1] == W.page_text(PAGE.decode())
    found = json.loads(metadata["record"].split("\r\n\r\n", 1)[1])
    assert found["links"] == ["/x?a=1&b=2"] and found["payload_digest_holds"] is True


def test_unknown_codings_are_reported():
    metadata, other = W.derive(response(b"\x0b\x02", fields=b"Content-Encoding: br\r\n"))
    assert metadata["record"] and other["record"] is None and other["problem"] == "unknown coding br"


def test_odd_sources(spark):
    deep = b"<div><script>" * 100_000
    rows = [None, b"", b"junk", response(kind="request"), response(length=10**9), response(b""), response(deep), response(b"<head><title>" * 100_000), response(b"\xff\xfe"), response()]
    frame = spark.createDataFrame([(k, r, "own") for k, r in enumerate(rows)], "id long, record binary, problem string")
    found = {}
    for r in W.derived_records(frame).collect():
        found.setdefault(r.id, []).append(r.problem)
    assert [found[k] for k in range(5)] == [["not a WARC record"]] * 3 + [["not a response"], ["cut short"]]
    assert all(found[k] == [None, None] for k in range(5, 10))
    assert W.derived_records(frame.limit(0)).count() == 0


def test_written_archive_can_be_read(spark, tmp_path):
    frame = spark.createDataFrame([(response(record_id=f"<urn:uuid:{k}>"),) for k in range(3)], "record binary")
    path = str(tmp_path / "archive")
    W.write_archive(W.derived_records(frame), path)
    data = b"".join(gzip.open(f).read() for f in glob.glob(path + "/*.gz"))
    count = 0
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        length = int(W.parse_headers(head)[1]["content-length"])
        assert rest[length : length + 4] == b"\r\n\r\n"
        data, count = rest[length + 4 :], count + 1
    assert count == 6


def test_pages_as_browsers_read_them():
    page = lambda body, kind="text/html": (W.page_text(W.decode_payload(body, kind)), W.page_links(W.decode_payload(body, kind)))
    assert page(b'<a title="a > b" href="/x">go</a>') == ("go", ["/x"])
    assert page(b'<a data-href="/wrong" href="/right">go</a><a title=" href=/no">x</a><abbr href="/no">y</abbr>') == ("goxy", ["/right"])
    assert page(b'<img alt="a > b">text <a HREF = /y?a=1&amp;b=2 >z</a>') == ("text z", ["/y?a=1&b=2"])
    assert page(b"<title>T</title>Hello") == ("Hello", [])
    assert page(b"<p title=\"never closed>text</p> <a href='/q'>a</a>")[1] == ["/q"]
    for charset in ("undefined", "idna", "nonsense", "utf-8"):
        assert page("é".encode(), f"text/html; charset={charset}")[0] == "é"
