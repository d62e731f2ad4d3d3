import gzip
import time
import zlib

import pytest
from pyspark.sql import functions as F

from glyphgram.llm import warc_derivatives as warc

#: A made-up page.
PAGE = (
    '<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- x --><script>var a="</p>";</script>'
    '<p>First  <b>bold</b>&eacute;</p><a href="/next?a=1&amp;b=2">go</a><br>1 < 2</body></html>'
)


def response(body, headers="Content-Type: text/html; charset=utf-8", kind="response"):
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Date", "2026-01-01T00:00:00Z"),
        ("WARC-Target-URI", "http://example.com/"), ("WARC-Payload-Digest", warc.digest(body)),
    ]
    return warc.build_record(fields, f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body)


def test_records_refer_to_their_source():
    metadata, conversion = warc.derive(response(PAGE.encode()))
    for row in (metadata, conversion):
        fields, block = warc.parse_record(row["record"])
        fields = dict(fields)
        assert fields["WARC-Refers-To"] == row["refers_to"] == "<urn:uuid:1>"
        assert fields["WARC-Target-URI"] == "http://example.com/"
        assert fields["WARC-Date"] == "2026-01-01T00:00:00Z"
        assert fields["WARC-Block-Digest"] == warc.digest(block)
        assert row["source_digest"] == warc.digest(PAGE.encode())
    assert warc.parse_record(conversion["record"])[1].decode() == "First boldé\ngo\n1 < 2"
    described = warc.parse_record(metadata["record"])[1].decode()
    assert "title: A & B\r\n" in described and "outlink: /next?a=1&b=2\r\n" in described
    assert "http-header-content-type: text/html; charset=utf-8\r\n" in described
    assert warc.derive(response(PAGE.encode())) == [metadata, conversion]


def test_encodings_are_undone():
    packed = gzip.compress("<p>grün</p>".encode("latin-1"))
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    headers = "Content-Type: text/html; charset=iso-8859-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    _, conversion = warc.derive(response(chunked, headers))
    assert warc.parse_record(conversion["record"])[1].decode() == "grün"


def test_all_members_of_a_gzip_body_are_read():
    body = gzip.compress(b"<p>one</p>") + gzip.compress(b"<p>two</p>") + b"\0\0" + gzip.compress(b"<p>three</p>")
    _, conversion = warc.derive(response(body, "Content-Type: text/html\r\nContent-Encoding: gzip"))
    assert warc.parse_record(conversion["record"])[1] == b"one\ntwo\nthree"


def test_several_and_headerless_encodings():
    plain = b"<p>text</p>"
    raw = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    bodies = [
        ("gzip, gzip", gzip.compress(gzip.compress(plain))), ("deflate", zlib.compress(plain)),
        ("deflate", raw.compress(plain) + raw.flush()), ("deflate, gzip", gzip.compress(zlib.compress(plain))),
    ]
    for coding, body in bodies:
        _, conversion = warc.derive(response(body, f"Content-Encoding: {coding}"))
        assert warc.parse_record(conversion["record"])[1] == b"text"
    for coding in ("br", "gzip, br", "zstd"):
        (row,) = warc.derive(response(b"unknown", f"Content-Encoding: {coding}"))
        assert "unsupported encoding" in row["problem"]


@pytest.mark.parametrize("part", ["<a ", "<title ", "<!-- >", "<head>", "<script>", "< ", "<p", "<a href", "</", "<a href=x>"])
def test_broken_pages_take_time_by_their_size(part):
    start = time.process_time()
    text, links = warc.read_page(part * (2_000_000 // len(part)))
    warc._title(part * (2_000_000 // len(part)))
    assert time.process_time() - start < 10
    assert links == (["x"] if part.endswith("=x>") else [])


def test_unclosed_parts_are_read_on():
    assert warc.read_page("a<script>b<p>c<!-- d> e < f <a\nHREF='u&amp;v' x>g</A>") == ("ab\nc e < f g", ["u&v"])


def test_odd_records_give_a_reason(spark):
    rows = [
        (1, None), (2, b""), (3, b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort"), (4, response(b"x", kind="request")),
        (5, response(b"\x00broken", "Content-Encoding: gzip")), (6, response(b"")), (7, response(b"a" * 300000)),
    ]
    df = spark.createDataFrame(rows, "page_id int, response binary").withColumn("record", F.lit("clash"))
    out = warc.derive_records(df).orderBy("page_id").collect()
    assert [(r["page_id"], r["warc_type"], r["problem"] is None) for r in out] == [
        *((k, None, False) for k in range(1, 6)),
        *((k, kind, True) for k in (6, 7) for kind in ("metadata", "conversion")),
    ]
    assert warc.derive_records(df.limit(0)).count() == 0
