"""Secret scans: credentials in whole texts, also where they are wrapped in encodings.

A worklist holds the layers of a text still to be read. Each layer is scanned, then unwrapped: URL and
Unicode escapes give the whole layer anew, base64 runs (also wrapped into lines) and the compressed data in them give layers of
their own. A layer seen before is dropped, so the list runs empty at a fixpoint, and cycles end. Every
character of a layer knows the span of the text it came from.
"""

from __future__ import annotations

import base64
import binascii
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.sources.tables import table_path

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\(?:u\{([0-9A-Fa-f]+)\}|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|x([0-9A-Fa-f]{2}))")
# A base64 run with the lines that continue it. Of a continuing line, at most padding and a closing mark follow.
_BASE64 = re.compile(r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+
                         (?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++
                            (?=={0,2}(?:["'`<)\]},;]|[\x20\t]*+(?:[\r\n]|\Z))))*+""", re.VERBOSE)
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
LEAST_RUN = 16
# Compressed data is unpacked in pieces that overlap, so a small text can't fill the memory. A base64 run that
# a piece breaks off goes on in the next one, up to CARRIED bytes of it.
PIECE, OVERLAP, CARRIED = 4 << 20, 4 << 10, 64 << 20
_RUN_BYTES = (string.ascii_letters + string.digits + "+/_-=\r\n").encode()

FOUND = "array<struct<kind:string,start:long,end:long,depth:int>>"


class Layer(NamedTuple):
    """A text; where each of its characters begins and ends in the document (None: as it stands)."""

    text: str
    begins: np.ndarray | None = None
    ends: np.ndarray | None = None
    depth: int = 0

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.begins is None:
            return start, end
        return int(self.begins[start]), int(self.ends[end - 1])


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets of one layer: kind, start and end, leftmost and non-overlapping per kind."""
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= 6:
                yield "assign", *match.span()
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            yield "access", *match.span()
    for match in _HEX.finditer(text):
        yield "hex", *match.span()


def _url_characters(match: re.Match) -> tuple[str, list[int]]:
    """What a run of escapes stands for, and the escape characters that each character took."""
    data = bytes.fromhex(match[0].replace("%", ""))
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1"), [3] * len(data)
    return text, [3 * len(x.encode()) for x in text]


def _unicode_character(match: re.Match) -> tuple[str, list[int]]:
    code = int(match[match.lastindex], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "\ufffd", [len(match[0])]


def _unescape(layer: Layer, pattern: re.Pattern, characters) -> Layer | None:
    """The layer with every escape replaced."""
    begins = np.arange(len(layer.text)) if layer.begins is None else layer.begins
    ends = np.arange(1, len(layer.text) + 1) if layer.ends is None else layer.ends
    text, starts, stops, at = [], [], [], 0
    for match in pattern.finditer(layer.text):
        new, widths = characters(match)
        cuts = match.start() + np.concatenate([[0], np.cumsum(widths)])
        text += [layer.text[at:match.start()], new]
        starts += [begins[at:match.start()], begins[cuts[:-1]]]
        stops += [ends[at:match.start()], ends[cuts[1:] - 1]]
        at = match.end()
    if not text:
        return None
    return Layer("".join([*text, layer.text[at:]]), np.concatenate([*starts, begins[at:]]),
                 np.concatenate([*stops, ends[at:]]), layer.depth + 1)


def _inflate(data: bytes) -> Iterator[str]:
    """The text of gzip or zlib data, all its members, in overlapping pieces; of broken data, what can be read."""
    tail = b""
    while data:
        reader = zlib.decompressobj(47)
        while not reader.eof:
            try:
                piece = reader.decompress(data, PIECE)
            except zlib.error:
                return
            if not piece and not reader.eof:
                return
            text = tail + piece
            yield text.decode("utf-8", "replace")
            run = len(text) - len(text.rstrip(_RUN_BYTES))
            tail, data = text[-min(max(run, OVERLAP), CARRIED):], reader.unconsumed_tail
        data = reader.unused_data.lstrip(b"\0")


def _runs(lines: list[re.Match]) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of the runs that neighbouring lines can form.

    A block has equally long lines and a shorter last one; its lines can also be runs of their own, one
    below the other. Wrapped data can also have a shorter first line, after a name: then all are one run.
    """
    start = 0
    for i in range(1, len(lines) + 1):
        if i == len(lines) or len(lines[i][0]) > len(lines[i - 1][0]) or len(lines[i - 1][0]) < len(lines[start][0]):
            block = [x[0] for x in lines[start:i]]
            for run in ("".join(block), *block[1:]):
                yield lines[start].start(), lines[i - 1].end(), run
            start = i
    if len(lines[0][0]) < max(len(x[0]) for x in lines):
        yield lines[0].start(), lines[-1].end(), "".join(x[0] for x in lines)


def _decoded(run: str) -> Iterator[str]:
    """The texts that a base64 run stands for."""
    run = run.replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(run[:len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3), validate=True)
    except binascii.Error:
        return
    yield data.decode("utf-8", "replace")
    # Plain text can begin like compressed data, so it is read both ways.
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] * 256 + data[1]) % 31 == 0:
        yield from _inflate(data)


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(layer.text):
        for first, last, run in _runs(list(_LINE.finditer(layer.text, *match.span()))):
            if len(run) >= LEAST_RUN:
                start, end = layer.span(first, last)
                for text in _decoded(run):
                    yield Layer(text, np.full(len(text), start), np.full(len(text), end), layer.depth + 1)


def _unwrap(layer: Layer) -> Iterator[Layer]:
    if "%" in layer.text and (new := _unescape(layer, _URL, _url_characters)):
        yield new
    if "\\" in layer.text and (new := _unescape(layer, _UNICODE, _unicode_character)):
        yield new
    yield from _base64_layers(layer)


def find(text: str) -> list[tuple[str, int, int, int]]:
    """All secrets of a text: kind, start, end and the depth of the first layer that shows them."""
    found: dict[tuple[int, int, str, int], int] = {}
    seen: set[int] = set()
    worklist: list[Iterator[Layer]] = [iter([Layer(text)])]
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
        elif (key := hash((layer.text, None if layer.begins is None else layer.span(0, 1)))) not in seen:
            seen.add(key)
            for kind, *place in scan(layer.text):
                start, end = layer.span(*place)
                at = (start, KINDS.index(kind), kind, end)
                found[at] = min(layer.depth, found.get(at, layer.depth))
            worklist.append(_unwrap(layer))
    return [(kind, start, end, found[start, order, kind, end]) for start, order, kind, end in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: the spans of all secrets, in code points, end exclusive.

    ``depth`` is 0 for secrets of the text itself. Every input row gives one row, repeated rows too. A
    null or empty text has none; a null ``doc_id`` stays null; other columns are not read.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("depth", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "depth"), x, strict=True)) for x in find(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, found {FOUND}")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the plain ones, and the spans of all."""
    found = find_secrets(spark.read.parquet(table_path(folder, "documents")))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("found", lambda x: x.depth == 0)
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
