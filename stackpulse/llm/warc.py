"""Web-archive (WARC 1.1) derivatives: metadata and plain text linked to their responses.

A derivative builder reads ``response`` records and writes, for each, a ``metadata`` record
(title, links and the server's headers) and a ``conversion`` record (the page as plain
text). Both name the response they come from and keep its address, date and payload
digest (in ``WARC-Refers-To-Payload-Digest``), so every derived text can be traced to and checked against the page as fetched.

A record is a row ``type, headers, block``: headers in order as an array of ``name, value``,
and the content as bytes.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RECORD = "type string, headers array<struct<name:string,value:string>>, block binary"
_HEADERS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
#: Bytes of records that one file takes before the next begins.
FILE_BYTES = 64_000_000

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: A tag: its slash, name and attributes, and whether it is closed. Quotes count after an
#: equals sign only. Nothing is read twice, so broken pages take no longer than others.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>?)|<[!?/][^>]*+(>?)""")
_HREF = re.compile(r"""(?<![^\s"'/])href\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that start and end a line of text.
_BLOCKS = frozenset(
    "p div br li ul ol h1 h2 h3 h4 h5 h6 tr table nav article section header footer title head body blockquote pre".split()
)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
#: The line that gives a chunk's size.
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(data: bytes) -> str:
    """SHA-1 as archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, headers: list[tuple[str, str | None]], block: bytes) -> tuple:
    """A record with its id, which follows from its content, block digest and length."""
    known = [(n, v) for n, v in headers if v]
    own = uuid.uuid5(uuid.NAMESPACE_URL, "\n".join([kind, *(f"{n}: {v}" for n, v in known), digest(block)]))
    ends = [("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    return kind, [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{own}>"), *known, *ends], block


def response(url: str | None, page: str | None, date: str) -> tuple:
    """A fetched page as a ``response`` record. Nulls read as an empty page and no address."""
    body = (page or "").encode("utf-8", "surrogatepass")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    headers = [("WARC-Target-URI", url), ("WARC-Date", date), ("WARC-Payload-Digest", digest(body)), ("Content-Type", "application/http; msgtype=response")]
    return _record("response", headers, head.encode() + body)


@dataclass
class Page:
    """What a reader sees of an HTML page: its title (None without one), the targets of its
    links, and its text with one line per block element."""

    title: str | None
    links: list[str]
    text: str


def read_page(page: str) -> Page:
    """Read a page in one pass over its tags. A tag that never closes counts as text."""
    shown = _HIDDEN.sub(" ", page)
    parts, links, title, titled, at = [], [], None, None, 0
    for tag in _TAG.finditer(shown):
        slash, name, attributes, closed, closed_other = tag.groups()
        if not (closed or closed_other):
            continue
        parts.append(shown[at : tag.start()].replace("\n", " "))
        at = tag.end()
        name = name.lower() if name else ""
        if name in _BLOCKS:
            parts.append("\n")
            if name == "title" and title is None:
                if not slash:
                    titled = at if titled is None else titled
                elif titled is not None:
                    title = " ".join(html.unescape(shown[titled : tag.start()]).split())
        elif name == "a" and not slash and (link := _HREF.search(attributes)):
            links.append(html.unescape(link[1] or link[2] or link[3] or "").strip())
    parts.append(shown[at:].replace("\n", " "))
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return Page(title, links, "\n".join(line for line in lines if line))


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, as one. What follows a broken chunk is left out; a body that
    doesn't start with a chunk was joined before it was stored."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        start, n = size.end(), int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[start : start + n])
        at = start + n + 2
    return b"".join(parts) if parts else body


def _inflated(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, as far as it is whole. A body that isn't packed was
    unpacked before it was stored."""
    parts, rest = [], body
    while rest:
        unpack = zlib.decompressobj(47)  # a gzip or zlib header
        try:
            # In steps, so that what comes before a fault is kept.
            for at in range(0, len(rest), 1 << 16):
                parts.append(unpack.decompress(rest[at : at + (1 << 16)]))
                if unpack.eof:
                    break
        except zlib.error:
            break
        rest = unpack.unused_data + rest[at + (1 << 16) :] if unpack.eof else b""
    if parts or body[:2] == b"\x1f\x8b":
        return b"".join(parts)
    try:
        unpack = zlib.decompressobj(-15)  # no header: only a whole body is told from a page
        page = unpack.decompress(body)
        return page if unpack.eof else body
    except zlib.error:
        return body


def payload(served: dict[str, str], body: bytes) -> bytes:
    """The page in a response's body, by its headers (names in lower case). Empty if it is
    packed in a way other than gzip and deflate."""
    if "chunked" in served.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for coding in reversed(served.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
        elif coding.strip() not in ("", "identity"):
            return b""
    return body


def derive(headers: list[tuple[str, str]], block: bytes) -> list[tuple]:
    """The ``metadata`` and the ``conversion`` record of one ``response`` record."""
    source = dict(headers)
    head, _, body = block.partition(b"\r\n\r\n")
    fields = [line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:]]
    served = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    by_name = {name.lower(): value for name, value in served}
    charset = _CHARSET.search(by_name.get("content-type", ""))
    data = payload(by_name, body)
    try:
        page = data.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset nobody knows
        page = data.decode("utf-8", "replace")
    url, source_digest = source.get("WARC-Target-URI"), source.get("WARC-Payload-Digest") or digest(body)
    linked = [
        ("WARC-Target-URI", url),
        ("WARC-Date", source.get("WARC-Date")),
        ("WARC-Refers-To", source.get("WARC-Record-ID")),
        ("WARC-Refers-To-Target-URI", url),
        ("WARC-Refers-To-Date", source.get("WARC-Date")),
        ("WARC-Refers-To-Payload-Digest", source_digest),
    ]
    seen = read_page(page)
    known = [("title", seen.title)] if seen.title is not None else []
    known += [("source-digest", source_digest)]
    known += [(f"source-header-{name}", value) for name, value in served]
    known += [("outlink", _joined(url, link)) for link in seen.links]
    fields = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in known)
    text = seen.text.encode("utf-8", "surrogatepass")
    return [
        _record("metadata", [*linked, ("Content-Type", "application/warc-fields")], fields.encode("utf-8", "surrogatepass")),
        _record("conversion", [*linked, ("WARC-Payload-Digest", digest(text)), ("Content-Type", "text/plain; charset=utf-8")], text),
    ]


def _joined(url: str | None, link: str) -> str:
    try:
        return urljoin(url or "", link)
    except ValueError:  # not an address
        return link


def _batches(rows: Iterator[tuple], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Records as Arrow batches of about ``size`` bytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[2])
        if total >= size:
            yield _batch(held)
            held, total = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds, headers, blocks = zip(*rows)
    headers = [[{"name": n, "value": v} for n, v in pairs] for pairs in headers]
    columns = [pa.array(kinds), pa.array(headers, _HEADERS), pa.array(blocks, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["type", "headers", "block"])


def responses(pages: DataFrame, date: str) -> DataFrame:
    """``response`` records of fetched pages (``url, html``), all fetched at ``date``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(response(u.as_py(), p.as_py(), date) for b in batches for u, p in zip(*b.columns))

    return pages.select(pages["url"], pages["html"]).mapInArrow(run, RECORD)


def derivatives(records: DataFrame) -> DataFrame:
    """``metadata`` and ``conversion`` records of all ``response`` records among ``records``.

    Other records are passed over. A response without HTTP headers or a body gives empty
    text; repeated responses give repeated records with equal ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((h.as_py(), c.as_py()) for b in batches for h, c in zip(*b.columns))
        yield from _batches(made for h, c in rows for made in derive([(x["name"], x["value"]) for x in h or []], c or b""))

    found = records.where(records["type"] == "response")
    return found.select("headers", "block").mapInArrow(run, RECORD)


def to_warc(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as it stands in a file."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return b"".join([b"WARC/1.1\r\n", head.encode("utf-8", "surrogatepass"), b"\r\n", block, b"\r\n\r\n"])


def from_warc(data: bytes) -> Iterator[tuple]:
    """All records of a file's content."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:]
        named = (line.partition(":") for line in lines)
        headers = [(name, value.removeprefix(" ")) for name, colon, value in named if colon]
        size = int(dict(headers)["Content-Length"])
        yield dict(headers)["WARC-Type"], headers, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC files to the new folder ``path``.

    Spark's file writer puts a line feed after each file's content; it is the last byte of
    the last record, so the files are plain WARC.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], ["file"])

        for batch in batches:
            for headers, block in zip(*batch.columns):
                held.append(to_warc([(h["name"], h["value"]) for h in headers.as_py()], block.as_py()))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield file()
                    held, size = [], 0
        if held:
            yield file()

    files = records.select("headers", "block").mapInArrow(run, "file binary")
    files.selectExpr("cast(file as string)").write.option("maxRecordsPerFile", 1).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files under ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(record for b in batches for data in b.column(0) for record in from_warc(data.as_py()))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)
