"""Metadata and plain-text records derived from WARC responses.

Each response yields two records that refer to it by its record id: a metadata
record with its HTTP headers, digests, title and links, and a conversion
record with the page as plain text.  Both keep the source's address and date.
Record ids are derived from the source's id, so a task that runs again writes
the same records.

A record that is null, is no response, cannot be parsed or has a body in an
unsupported encoding gives one row with the reason in ``problem`` and no record.  An empty page gives an empty text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame

from glyphgram.llm.storage import map_batches

VERSION = "WARC/1.1"
#: Elements that hold no text, with the tag that ends them, and tags that end a line.
HIDDEN = {
    name: re.compile(rf"</{name}\s*>", re.I)
    for name in ("head", "script", "style", "noscript", "template", "svg")
}
LINE_TAGS = frozenset(
    "p div br hr li ul ol tr table h1 h2 h3 h4 h5 h6 article section nav header footer blockquote pre".split()
)
TAG_NAME = re.compile(r"[a-zA-Z][a-zA-Z0-9]*")
TITLE_START = re.compile(r"<title\b", re.I)
TITLE_END = re.compile(r"</title", re.I)
HREF = re.compile(r"\shref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
SPACES = re.compile(r"[^\S\n]+")
BLANK_LINES = re.compile(r" ?\n[\s]*")

Fields = list[tuple[str, str]]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(fields: Fields, block: bytes) -> bytes:
    """A WARC record with the block's digest and length added to its fields."""
    fields = [*fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    # A line break inside a value would start a new field.
    lines = [f"{name}: {' '.join(value.split())}" for name, value in fields]
    return "\r\n".join([VERSION, *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> Fields:
    lines = head.decode("utf-8", "replace").replace("\r\n ", " ").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return [(name.strip(), value.strip()) for name, _, value in pairs]


def parse_record(record: bytes) -> tuple[Fields, bytes]:
    """Header fields and block of one record."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise ValueError("no WARC header")
    fields = _fields(head)
    length = next((value for name, value in fields if name.lower() == "content-length"), "")
    if not length.isdigit() or int(length) > len(rest):
        raise ValueError("wrong content length")
    return fields, rest[: int(length)]


def _members(body: bytes) -> bytes:
    """All members of a gzip body, or a single zlib stream."""
    parts = []
    while not parts or body.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(zlib.MAX_WBITS | 32)
        parts.append(member.decompress(body))
        body = member.unused_data.lstrip(b"\0")  # zeros may pad a member
    return b"".join(parts)


def _unpacked(body: bytes, codings: str) -> bytes:
    """The body without the content codings of a header, the last of which was applied last."""
    for coding in reversed([c.strip().lower() for c in codings.split(",")]):
        if coding in ("", "identity", "chunked"):
            continue
        if coding not in ("gzip", "x-gzip", "deflate"):
            raise ValueError(f"unsupported encoding {coding}")
        try:
            body = _members(body)
        except zlib.error:
            if coding != "deflate":
                raise
            # Some servers leave out the zlib header.
            body = zlib.decompressobj(-zlib.MAX_WBITS).decompress(body)
    return body


def _payload(headers: dict[str, str], body: bytes) -> bytes:
    """The body without its transfer and content encodings."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        chunks, at = [], 0
        while True:
            line = body.find(b"\r\n", at)
            size = int(body[at:line].split(b";")[0], 16) if line > at else 0
            if not size:
                break
            chunks.append(body[line + 2 : line + 2 + size])
            at = line + 4 + size
        body = b"".join(chunks)
    return _unpacked(_unpacked(body, headers.get("transfer-encoding", "")), headers.get("content-encoding", ""))


def _title(page: str) -> str:
    start = TITLE_START.search(page)
    after = page.find(">", start.end()) + 1 if start else 0
    end = TITLE_END.search(page, after) if after else None
    return html.unescape(page[after : end.start()]) if end else ""


def read_page(page: str) -> tuple[str, list[str]]:
    """Visible text of an HTML page, one line per block, and the addresses it links to.

    Tags are walked through once, and an end that is missing is looked for once,
    so the time grows with the page however broken it is.
    """
    parts, links, missing = [], {}, set()
    at, closing = 0, -1
    while (start := page.find("<", at)) >= 0:
        if not (page[start + 1 : start + 2].isalpha() or page[start + 1 : start + 2] in ("/", "!", "?")):
            parts.append(page[at : start + 1])
            at = start + 1
            continue
        if closing < start:
            closing = page.find(">", start)
            if closing < 0:
                break
        parts.append(page[at:start])
        at = closing + 1
        if page.startswith("<!--", start):
            end = -1 if "--" in missing else page.find("-->", start + 4)
            if end < 0:
                missing.add("--")
            else:
                parts.append(" ")
                at = end + 3
            continue
        opens = page[start + 1] != "/"
        found = TAG_NAME.match(page, start + (1 if opens else 2))
        name = found[0].lower() if found else ""
        if opens and name in HIDDEN and name not in missing:
            if end := HIDDEN[name].search(page, at):
                parts.append(" ")
                at = end.end()
                continue
            missing.add(name)
        if opens and name == "a" and (link := HREF.search(page, start, closing + 1)):
            links[html.unescape(link[1])] = None
        if name in LINE_TAGS:
            parts.append("\n")
    parts.append(page[at:])
    text = html.unescape("".join(parts))
    return BLANK_LINES.sub("\n", SPACES.sub(" ", text)).strip(), list(links)


def _derived_id(source: str, kind: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{kind}').urn}>"


def derive(record: bytes | None) -> list[dict]:
    """The rows that one response record gives."""
    try:
        if record is None:
            raise ValueError("no record")
        fields, block = parse_record(record)
        source = {name.lower(): value for name, value in fields}
        if source.get("warc-type") != "response" or not source.get("warc-record-id"):
            raise ValueError("not a response with an id")
        head, found, body = block.partition(b"\r\n\r\n")
        if not found:
            raise ValueError("no HTTP header")
        http = _fields(head)
        headers = {name.lower(): value for name, value in http}
        payload = _payload(headers, body)
        charset = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(
            payload[:1024].decode("latin-1")
        )
        try:
            page = payload.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = payload.decode("utf-8", "replace")
    except (ValueError, zlib.error) as error:
        return [{"problem": str(error)}]
    source_id = source["warc-record-id"]
    kept = [(n, v) for n, v in fields if n.lower() in ("warc-target-uri", "warc-date", "warc-ip-address")]
    ids = {kind: _derived_id(source_id, kind) for kind in ("metadata", "conversion")}
    text, links = read_page(page)
    described = [
        ("http-status", head.split(b"\r\n")[0].decode("latin-1")),
        *((f"http-header-{name.lower()}", value) for name, value in http),
        ("source-block-digest", source.get("warc-block-digest") or digest(block)),
        ("source-payload-digest", source.get("warc-payload-digest") or digest(body)),
        ("title", _title(page)),
        *(("outlink", link) for link in links),
    ]
    blocks = {
        "metadata": "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in described).encode(),
        "conversion": text.encode("utf-8", "replace"),
    }
    types = {"metadata": "application/warc-fields", "conversion": "text/plain; charset=utf-8"}
    other = {"metadata": "conversion", "conversion": "metadata"}
    return [
        {
            "warc_type": kind,
            "record_id": ids[kind],
            "refers_to": source_id,
            "target_uri": source.get("warc-target-uri"),
            "source_digest": source.get("warc-payload-digest") or digest(body),
            "record": build_record(
                [
                    ("WARC-Type", kind),
                    ("WARC-Record-ID", ids[kind]),
                    ("WARC-Refers-To", source_id),
                    ("WARC-Concurrent-To", ids[other[kind]]),
                    *kept,
                    ("Content-Type", types[kind]),
                ],
                block,
            ),
        }
        for kind, block in blocks.items()
    ]


COLUMNS = {
    "warc_type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(),
    "target_uri": pa.string(), "source_digest": pa.string(), "record": pa.binary(), "problem": pa.string(),
}


def derive_records(responses: DataFrame, record: str = "response") -> DataFrame:
    """Metadata and conversion records of every WARC response in column ``record``.

    Other columns are kept, except those named like an added one.
    """
    kept = [name for name in responses.columns if name not in COLUMNS and name != record]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        derived = [derive(value) for value in batch.column("_source").to_pylist()]
        taken = pa.array([row for row, found in enumerate(derived) for _ in found], pa.int64())
        found = [row for rows in derived for row in rows]
        return pa.RecordBatch.from_arrays(
            [
                *(batch.column(name).take(taken) for name in kept),
                *(pa.array([row.get(name) for row in found], kind) for name, kind in COLUMNS.items()),
            ],
            names=[*kept, *COLUMNS],
        )

    selected = responses.select(*(f"`{name}`" for name in kept), responses[record].alias("_source"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in selected.schema if f.name != "_source"]
    added = [f"{name} {'binary' if name == 'record' else 'string'}" for name in COLUMNS]
    return map_batches(selected, run, ", ".join([*fields, *added]))
