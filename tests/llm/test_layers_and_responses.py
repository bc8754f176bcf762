"""Nothing is lost: secrets behind every compressed layer, and a record for every response."""

import base64
import gzip
import zlib

import pytest

from respira.llm import secrets
from respira.llm.warc import derive_records

SECRET = b"password=hunter22x"  # made up for the test, like all credentials here


def wrapped(data):
    return base64.b64encode(data).decode().rstrip("=")


def test_secrets_in_later_members_of_compressed_data():
    text = wrapped(gzip.compress(b"nothing here") + gzip.compress(SECRET))
    assert secrets.find(text) == [("assign", 0, len(text), 1)]


@pytest.mark.parametrize("before", [0, 100, secrets.PIECE - 15_000, secrets.PIECE - 10])
def test_nested_layers_across_the_edge_of_a_piece(before):
    inner = wrapped(b"- " * 9000 + SECRET + b" -" * 2000).encode()
    text = wrapped(gzip.compress(b"." * before + b" " + inner + b" end"))
    assert [x[:3] for x in secrets.find(text)] == [("assign", 0, len(text))]


def test_secret_table(spark):
    docs = spark.createDataFrame(
        [(1, SECRET.decode(), "clash"), (1, SECRET.decode(), "clash"), (2, None, "x"), (None, "", "x"), (3, "a " * 300_000, "x")],
        "doc_id long, text string, found string")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.found]) for r in secrets.find_secrets(docs).collect()))
    assert got == [(0, []), (1, [("assign", 0, 18, 0)]), (1, [("assign", 0, 18, 0)]), (2, []), (3, [])]
    assert secrets.find_secrets(docs.limit(0)).isEmpty()


def response(headers, body):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n\r\n" + body
    return (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: %d\r\n\r\n" % len(block)) + block


def test_every_response_has_its_metadata(spark):
    page = b"<p>Hello</p>"
    packed = zlib.compress(page)
    cases = {
        "plain": (response(b"X: y", page), True),
        "not gzip after all": (response(b"Content-Encoding: gzip", page), True),
        "not chunked after all": (response(b"Transfer-Encoding: chunked", page), True),
        "chunked": (response(b"Transfer-Encoding: chunked", b"5\r\n<p>He\r\n7;x=y\r\nllo</p>\r\n0\r\n\r\n"), True),
        "zlib": (response(b"Content-Encoding: deflate", packed), True),
        "raw deflate": (response(b"Content-Encoding: deflate", packed[2:-4]), True),
        "broken gzip": (response(b"Content-Encoding: gzip", b"\x1f\x8b\x08broken"), False),
        "unknown coding": (response(b"Content-Encoding: br", b"\x0b\x05\x80Hello\x03"), False),
    }
    for name, (record, readable) in cases.items():
        rows = {r.record_type: r for r in derive_records(spark.createDataFrame([(record,)], "record binary")).collect()}
        assert set(rows) == ({"metadata", "conversion"} if readable else {"metadata"}), name
        assert (rows["metadata"].error is None) == readable
        for row in rows.values():
            assert f"WARC-Refers-To-Payload-Digest: {row.payload_digest}".encode() in gzip.decompress(row.record)
        if readable:
            assert gzip.decompress(rows["conversion"].record).endswith(b"\r\n\r\nHello\r\n\r\n"), name
    empty = derive_records(spark.createDataFrame([], "record binary"))
    assert empty.isEmpty()
