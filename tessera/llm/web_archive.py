"""Metadata and plain-text records derived from archived web responses.

For every WARC ``response`` record two records are built that refer to it: a
``metadata`` record, which keeps the source's headers and digests and lists the
page's title and links, and a ``conversion`` record with the page's text.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.texts import column

# What follows a tag's name: attributes, whose quoted values may hold any character, and the end.
_REST = r"""(?:[\s/]++|[^\s/>=][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)?)?|=)*+>"""
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*+))?)?""")
_HIDDEN = r"<!--.*?(?:-->|\Z)|<(?P<{0}>script|style|noscript|template)\b.*?(?:</(?P={0})\s*>|\Z)"
# A title without an end tag ends at the next tag.
_HEAD_TITLE = r"<title\b[^<>]*>(?:(?:(?!<(?:body|/?head|title)\b).)*?</title\s*>|[^<]*)"
# Pages may leave </head> out: a head ends at the first text or element that cannot stand in it.
_HEAD = (
    rf"<head\b[^<>]*>(?:\s+|{_HIDDEN.format('inner')}|{_HEAD_TITLE}|<[!?][^<>]*>|</(?!head\b)[a-z][^<>]*>"
    r"""|<(?:meta|link|base|basefont|bgsound)\b(?:"[^"]*"|'[^']*'|[^"'>])*+>)*+"""
)
_DROPPED = re.compile(f"{_HIDDEN.format('outer')}|{_HEAD}|{_HEAD_TITLE}", re.S | re.I)
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    rf"|section|table|td|th|tr|ul)(?=[\s/>]){_REST}",
    re.I,
)
_TAG = re.compile(rf"</?[A-Za-z!?]{_REST}")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_ANCHOR = re.compile(rf"<a(?=[\s/])({_REST})", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_SPACE = re.compile(r"[^\S\n]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?(?:\n|\Z)")

RECORD_FIELDS = "record_type string, record_id string, refers_to string, target_uri string, record string, problem string"


def parse_headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line, and header fields by lower-case name; of repeated fields the values are joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).replace(b"\r\n", b"\n").decode("utf-8", "replace").split("\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            key = name.strip().lower()
            fields[key] = f"{fields[key]}, {value.strip()}" if key in fields else value.strip()
    return first, fields


def split_block(data: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first empty line."""
    end = re.search(rb"\r?\n\r?\n", data)
    return (data[: end.start()], data[end.end() :]) if end else (data, b"")


def digest_holds(label: str | None, data: bytes) -> bool | None:
    """Whether ``algorithm:value`` (base 32 or hexadecimal) is the digest of the data; null if it can't be told."""
    name, _, value = (label or "").partition(":")
    if name.lower().replace("-", "") not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(name.lower().replace("-", ""), data).digest()
    return value.lower() == digest.hex() or value.rstrip("=").upper() == base64.b32encode(digest).decode().rstrip("=")


def page_text(page: str) -> str:
    """Readable text of a page, one line for each block."""
    text = _TAG.sub("", _BREAK.sub("\n", _DROPPED.sub(" ", page.replace("\n", " "))))
    lines = (_SPACE.sub(" ", line).strip() for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_links(page: str) -> list[str]:
    """Targets of the page's links, in order."""
    links = []
    for anchor in _ANCHOR.finditer(_DROPPED.sub(" ", page)):
        for name, *values in _ATTRIBUTE.findall(anchor[1]):
            if name.lower() == "href":
                links.append(html.unescape("".join(values)).strip())
                break
    return [link for link in links if link]


def join_chunks(data: bytes) -> bytes:
    """The body that was sent in chunks; data that is not in chunks stays."""
    parts, at = [], 0
    while at < len(data):
        size = _CHUNK_SIZE.match(data, at)
        if not size:
            return data
        if not (length := int(size[1], 16)):
            break
        at = size.end() + length
        parts.append(data[size.end() : at])
        at += 2 if data.startswith(b"\r\n", at) else data.startswith(b"\n", at)
    return b"".join(parts)


def unzip(data: bytes) -> bytes:
    """What gzip data holds, up to where it is cut short or damaged; other data stays."""
    if not data.startswith(b"\x1f\x8b"):
        return data
    parts, source = [], gzip.GzipFile(fileobj=io.BytesIO(data))
    try:
        while part := source.read1(1 << 16):
            parts.append(part)
    except (EOFError, OSError, zlib.error):
        pass
    return b"".join(parts)


def inflate(data: bytes) -> bytes:
    """What deflated data holds, with or without a zlib header; other data stays."""
    for form in (zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            return zlib.decompressobj(form).decompress(data)
        except zlib.error:
            continue
    return data


# Crawlers often store a body already decoded under its old headers, so each of these leaves plain data as it is.
CODINGS = {"chunked": join_chunks, "gzip": unzip, "x-gzip": unzip, "deflate": inflate, "identity": bytes}


def undo_codings(data: bytes, field: str) -> tuple[bytes, str | None]:
    """The data without the codings that a header field lists, and the first that is unknown."""
    for name in reversed([n.strip().lower() for n in field.split(",") if n.strip()]):
        if name not in CODINGS:
            return data, name
        data = CODINGS[name](data)
    return data, None


def decode_payload(payload: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, UnicodeError):  # unknown, or no charset for pages
        return payload.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], content_type: str, block: str) -> dict[str, str | None]:
    refers_to = source["warc-record-id"]
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    data = block.encode("utf-8", "replace")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode(),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return {
        "record_type": kind,
        "record_id": record_id,
        "refers_to": refers_to,
        "target_uri": source.get("warc-target-uri"),
        "record": f"WARC/1.1\r\n{head}\r\n{data.decode()}",
        "problem": None,
    }


def derive(record: bytes | None) -> list[dict[str, str | None]]:
    """The two records derived from a response record, or one row that tells why there are none.

    If the page has an unknown coding, such a row replaces the conversion record
    and the metadata record has no title or links.
    """
    head, block = split_block(record or b"")
    version, source = parse_headers(head)
    length = source.get("content-length", "")
    problem = None
    if not version.startswith("WARC/"):
        problem = "not a WARC record"
    elif source.get("warc-type", "").lower() != "response":
        problem = "not a response"
    elif not source.get("warc-record-id"):
        problem = "no record id"
    elif not length.isdigit() or int(length) > len(block):
        problem = "cut short"
    names = ("record_type", "record_id", "target_uri", "record")
    if problem:
        return [dict.fromkeys(names) | {"refers_to": source.get("warc-record-id"), "problem": problem}]
    block = block[: int(length)]
    http_head, payload = split_block(block)
    status, http_fields = parse_headers(http_head)
    body, unknown = undo_codings(payload, http_fields.get("transfer-encoding", ""))
    content, unknown = (body, unknown) if unknown else undo_codings(body, http_fields.get("content-encoding", ""))
    page = "" if unknown else decode_payload(content, http_fields.get("content-type", ""))
    title = _TITLE.search(page)
    digest = source.get("warc-payload-digest")
    metadata = {
        "source": source,
        "block_digest_holds": digest_holds(source.get("warc-block-digest"), block),
        "payload_digest_holds": digest_holds(digest, payload) or digest_holds(digest, body),
        "status": status,
        "http": http_fields,
        "title": html.unescape(title[1]).strip() if title else None,
        "links": page_links(page),
    }
    described = _record("metadata", source, "application/json", json.dumps(metadata, ensure_ascii=False))
    if unknown:
        return [described, dict.fromkeys(names) | {"refers_to": source["warc-record-id"], "problem": f"unknown coding {unknown}"}]
    return [described, _record("conversion", source, "text/plain; charset=utf-8", page_text(page))]


def derived_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records of every response record (binary column).

    Columns: the type, id, source id (``refers_to``) and address of the new
    record, the ``record`` itself without its closing line ends, and a
    ``problem`` instead where the source is null, is not a response, is cut
    short or has a page in an unknown coding.  Other columns of ``responses`` come first, unless a name clashes.
    Record ids follow from the source's id, so a second run gives the same.
    """

    @arrow_udf(f"array<struct<{RECORD_FIELDS.replace(' string', ': string')}>>")
    def of_records(records: pa.Array) -> pa.Array:
        names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
        kind = pa.list_(pa.struct([(n, pa.string()) for n in names]))
        return pa.array([derive(records[k].as_py()) for k in range(len(records))], kind)

    made = {f.split()[0] for f in RECORD_FIELDS.split(", ")}
    kept = [c for c in responses.columns if c.lower() not in made and c != record_col]
    rows = responses.select(F.struct(F.lit(0), *map(column, kept)).alias("row"), F.explode(of_records(column(record_col))).alias("made"))
    return rows.select(*[F.col("row")[c].alias(c) for c in kept], "made.*")


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as gzip-compressed WARC files, one for each partition."""
    records.where("record is not null").select("record").write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip"
    ).text(path)
