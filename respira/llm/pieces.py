"""SentencePiece encoding and decoding of whole texts, for models trained by merging pairs.

Such a model starts from single characters and keeps joining the neighbours whose union scores best. The
same pieces are found from left to right: take the longest piece that fits the text, and check that it may
follow the one before, which is so when merging the two alone leaves them as they are. If no piece fits,
step back and try a shorter one; positions from which no way leads on are remembered as failed. Texts are
cut where no piece can reach across, and every distinct part is encoded once per task.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from respira.llm.words import ranges
from respira.sources.tables import table_path

SPACE = "▁"
# Characters of distinct parts that a task remembers before it starts afresh.
REMEMBERED = 16_000_000
# Bytes of text, or tokens, taken at once.
SLICE = 1 << 20
# What the parts of a probe text must give; checked against the library when a model is loaded.
PROBES = ("Two  words,\n\tthree   lines \n", "ﬁ １ é 数字 😀 <s> ▁x", " ")


def model_bytes(path: str) -> bytes:
    """A model file, read once by the driver and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts as the model's library does, without begin, end or sampled ids."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        names = [library.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][3:5], 16): i for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        if len(self.bytes) < 256 or any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError("only models with byte pieces and spaces at the start of pieces are supported")
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: library.get_score(i) for i in plain}
        self.fits = lru_cache(1 << 18)(lambda left, right: self.merge(left + right) == [left, right])
        # Pieces that merging never leaves whole can't occur.
        self.pieces = [x for x in self.ids if len(x) > 1 and self.merge(x) == [x]]
        self.longest = ahocorasick.Automaton()
        for piece in self.pieces:
            self.longest.add_word(piece, (len(piece) - 1, piece))
        self.longest.make_automaton()
        known = set(self.pieces)
        self.shorter = {x: next((x[:n] for n in range(len(x) - 1, 1, -1) if x[:n] in known), x[0]) for x in self.pieces}
        # Characters in longer pieces may join their neighbours; any other stands alone.
        joining = re.escape("".join(sorted(set("".join(self.pieces)) - {SPACE})))
        self.parts = re.compile(f"{SPACE}*[{joining}]+|{SPACE}+|[^{SPACE}]") if joining else re.compile(f"{SPACE}+|.", re.S)
        self.cuts = re.compile(f"(?<!{SPACE}){SPACE}")
        self._forget()
        for probe in PROBES:
            if self.encode([probe])[0].tolist() != library.encode(probe):
                raise ValueError("this model changes texts in ways that are not supported")

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by joining the best neighbours until none are left to join."""
        parts = list(text)
        while True:
            best = max(((self.scores[x], -i) for i in range(len(parts) - 1)
                        if (x := parts[i] + parts[i + 1]) in self.scores), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def split(self, text: str) -> list[str]:
        """The pieces of a text, found by backtracking."""
        longest = list(text)
        for end, (back, piece) in self.longest.iter(text):
            # Ends come in rising order, so the longest piece from each start is set last.
            longest[end - back] = piece
        failed = bytearray(len(text) + 1)
        found: list[str] = []
        at, piece, fits = 0, longest[0], self.fits
        while True:
            while piece and (failed[at + len(piece)] or (found and not fits(found[-1], piece))):
                piece = self.shorter.get(piece)
            if piece:
                found.append(piece)
                at += len(piece)
                if at == len(text):
                    return found
                piece = longest[at]
            else:
                failed[at] = 1
                at -= len(found[-1])
                piece = self.shorter.get(found.pop())

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.found, self.ends, self.held = array("i"), array("q", [0]), 0

    def _learn(self, parts: list[str]) -> None:
        for part in parts:
            pieces = self.split(part)
            try:
                self.found.extend([self.ids[x] for x in pieces])
            except KeyError:
                for x in pieces:
                    self.found.extend([self.ids[x]] if x in self.ids else [self.bytes[y] for y in x.encode()])
            self.ends.append(len(self.found))
            self.place[part] = len(self.place)
            self.held += len(part)

    def _parts(self, text: str) -> Iterator[list[str]]:
        """Runs of parts; a long text is cut before a space that follows another character."""
        at = 0
        while at < len(text):
            cut = self.cuts.search(text, at + SLICE)
            to = cut.start() if cut else len(text)
            yield self.parts.findall(text, at, to)
            at = to

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each text."""
        ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            for some in self._parts(SPACE + text.replace(" ", SPACE) if text else ""):
                if self.held > REMEMBERED:
                    self._forget()
                self._learn([x for x in dict.fromkeys(some) if x not in self.place])
                places = np.fromiter(map(self.place.__getitem__, some), np.int64, len(some))
                ends = np.frombuffer(self.ends, np.int64)
                starts = ends[places]
                ids.append(np.frombuffer(self.found, np.int32)[ranges(starts, ends[places + 1] - starts)])
                sizes[row] += len(ids[-1])
                del ends
        return np.concatenate(ids), sizes


class PieceDecoder:
    """Turns ids back into text."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        texts = [bytes([int(name[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i)
                 else " ⁇ ".encode() if library.is_unknown(i) else name.replace(SPACE, " ").encode()
                 for i, name in enumerate(names)]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array([len(x) for x in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Encoding puts a space before each text; it is not part of it.
        self.spaced = np.array([x.startswith(SPACE) for x in names])

    def decode(self, ids: np.ndarray) -> str:
        silent = np.flatnonzero(self.lengths[ids] == 0)
        # Bytes on both sides of an id that stands for nothing don't form one character.
        text = "".join(self._text(part).decode("utf-8", "each-byte") for part in np.split(ids, silent))
        spoken = np.delete(ids, silent)[:1] if len(silent) else ids[:1]
        return text[1:] if self.spaced[spoken].any() else text

    def _text(self, ids: np.ndarray) -> bytes:
        return b"".join(self.data[ranges(self.starts[x], self.lengths[x])].tobytes()
                        for x in (ids[at:at + SLICE] for at in range(0, len(ids), SLICE)))


codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


@cache
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, kept for its later tasks."""
    return PieceEncoder(model)


@cache
def decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def encode_texts(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text; with ``decoded`` also the ``text`` that the ids stand for.

    Every input row gives one row, repeated rows too. A null or empty text has no ids; a null ``doc_id``
    stays null; other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(model)
        for batch in batches:
            for part in _slices(batch, pc.binary_length(batch.column("text"))):
                ids, sizes = to_ids.encode([x or "" for x in part.column("text").to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids))], ["doc_id", "ids"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if decoded:
        # In the same worker, so that the ids are handed over only once.
        return docs.mapInArrow(lambda batches: _decode(encode(batches), model), DECODED)
    return docs.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for; null ids stand for an empty text. Bytes that
    are no valid UTF-8 become replacement characters."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decode(batches, model), DECODED)


DECODED = "doc_id long, ids array<int>, text string"


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    to_text = decoder(model)
    for batch in batches:
        for part in _slices(batch, pc.list_value_length(batch.column("ids"))):
            texts = [to_text.decode(np.asarray(x.values if x.is_valid else [], np.int64)) for x in part.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def _slices(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows of about equal size."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        yield batch.slice(at, to - at)
        at = to


def piece_digests_job(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of the ids and the text."""
    model = model_bytes(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(table_path(folder, "documents"))
    return encode_texts(docs, model, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
