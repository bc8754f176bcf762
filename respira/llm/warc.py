"""WARC derivatives: from each archived response a metadata record and a plain-text conversion.

Both name the response in WARC-Refers-To and keep its target, date and payload digest (in the header
WARC-Refers-To-Payload-Digest); the metadata record also lists the HTTP status and headers. Record ids follow from the response's id, so a rerun
writes the same records. Each record is a gzip member of its own: joined, they are a .warc.gz file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = ("source_id string, record_type string, record_id string, target_uri string, payload_digest string, "
           "digest_matches boolean, n_chars long, error string, record binary")

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript|head)\b.*?</\1\s*>", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|nav|header|footer|main|aside|"
                    r"blockquote|pre|hr|form|figure|figcaption)\b[^>]*>", re.I)
_CELL = re.compile(r"</t[dh]\s*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_CHARSET = re.compile(r"""charset=["']?([\w-]+)""", re.I)


def fields(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line of a header block and its fields; folded lines are joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs]


def field(pairs: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in pairs if key.lower() == name.lower()), None)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def unchunk(payload: bytes) -> bytes:
    """The payload without its transfer chunks; as it stands if it has none, whatever its header says."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n").match(payload, at):
        parts.append(payload[size.end():size.end() + int(size[1], 16)])
        at = size.end() + int(size[1], 16) + 2
        if not parts[-1]:
            break
    return b"".join(parts) if parts else payload


def entity(http: list[tuple[str, str]], payload: bytes) -> str:
    """The document in an HTTP payload, with transfer and content codings undone. Bodies that were stored
    without the coding in their header are taken as they are; others that can't be decoded are an error."""
    if "chunked" in (field(http, "Transfer-Encoding") or "").lower():
        payload = unchunk(payload)
    coding = (field(http, "Content-Encoding") or "identity").lower()
    if coding in ("gzip", "x-gzip", "deflate"):
        if payload[:2] == b"\x1f\x8b" or payload[:1] == b"\x78":
            payload = zlib.decompressobj(47).decompress(payload)
        elif coding == "deflate" and b"<" not in payload[:64]:
            payload = zlib.decompressobj(-15).decompress(payload)
    elif coding != "identity" and not payload.lstrip().startswith(b"<"):
        raise ValueError(f"body in the unsupported coding {coding}")
    charset = _CHARSET.search(field(http, "Content-Type") or "") or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    page = _TAG.sub("", _CELL.sub(" ", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def write_record(kind: str, source: list[tuple[str, str]], payload_digest: str, content_type: str,
                 block: bytes) -> tuple[str, bytes]:
    """The id and the bytes of a record derived from the response with the header ``source``."""
    parent = field(source, "WARC-Record-ID") or ""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{parent} {kind}')}>"
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", parent),
            ("WARC-Refers-To-Payload-Digest", payload_digest),
            *((k, v) for k in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if (v := field(source, k))),
            ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return record_id, gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def derive(record: bytes) -> Iterator[dict]:
    """The rows for one response record, plain or as a gzip member."""
    if record[:2] == b"\x1f\x8b":
        record = zlib.decompressobj(31).decompress(record)
    head, found, block = record.partition(b"\r\n\r\n")
    version, source = fields(head) if head.strip() else ("", [])
    if not found or not version.startswith("WARC/") or field(source, "WARC-Type") != "response":
        raise ValueError("not a WARC response record")
    http_head, _, payload = block[:int(field(source, "Content-Length") or len(block))].partition(b"\r\n\r\n")
    status, http = fields(http_head) if http_head.strip() else ("", [])
    stated = field(source, "WARC-Payload-Digest")
    common = {"source_id": field(source, "WARC-Record-ID"), "target_uri": field(source, "WARC-Target-URI"),
              "payload_digest": stated or digest(payload), "digest_matches": stated == digest(payload) if stated else None}
    is_page = "html" in (field(http, "Content-Type") or "html").lower()
    page, error = "", None
    try:
        page = entity(http, payload) if is_page else ""
    except (ValueError, zlib.error) as problem:
        error = f"no text: {problem}"
    title = _TITLE.search(page)
    listed = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in http),
              ("source-payload-digest", common["payload_digest"]),
              *([("title", " ".join(html.unescape(title[1]).split()))] if title else [])]
    derived = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in listed))]
    if is_page and not error:
        derived.append(("conversion", "text/plain; charset=utf-8", plain_text(page)))
    for kind, content_type, text in derived:
        record_id, data = write_record(kind, source, common["payload_digest"], content_type,
                                       text.encode("utf-8", "replace"))
        yield common | {"record_type": kind, "record_id": record_id, "n_chars": len(text), "error": error, "record": data}


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of the response records in the binary column ``record``.

    Every response gives a metadata record and, if it is a page, a conversion record, which is empty for
    an empty page. If the page can't be decoded, ``error`` in the metadata row says so instead. Null, empty and broken records and those of other types give one row with ``error``
    alone. Repeated responses give repeated records. Other columns are not read.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"digest_matches": pa.bool_(), "n_chars": pa.int64(), "record": pa.binary()}
        names = [x.split()[0] for x in RECORDS.split(", ")]
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])
        for batch in batches:
            for at in range(0, len(batch), 200):
                found = []
                for record in batch.column("record")[at:at + 200]:
                    try:
                        found += derive(record.as_py() or b"")
                    except (ValueError, zlib.error) as error:
                        found.append({"error": str(error)})
                yield pa.RecordBatch.from_pylist(found, schema)

    return responses.select(F.col("record").cast("binary")).mapInArrow(rows, RECORDS)
