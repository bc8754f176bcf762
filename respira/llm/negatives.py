"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Every vector is rotated and stored as a few one-bit codes, each describing what the codes before it left over,
with how far it goes along each code and the length of the rest. Counting bits gives an estimate of its inner
product with an anchor, and the rest can move that by no more than its length times the anchor's. Rows whose
interval can't reach the wanted ranks are passed over; all others are scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.session import new_output_dir

CODES = 6
# Anchors are cut into whole steps of 2^-7 of their range, so that their products are counted bits.
ANCHOR_BITS = 7
# Anchors compared with all rows in one pass. Their vectors and results are held by the driver and each task.
PASS_ANCHORS = 50_000
BLOCK_ANCHORS, BLOCK_ROWS = 64, 1024
MISSING = np.iinfo(np.int64).min
INDEX = "vec_id long, label long, code binary"


def layout(width: int) -> np.dtype:
    """A stored vector: its whole entries, codes, the lengths along them, and the length of the rest."""
    return np.dtype([("whole", "<i4", (width,)), ("codes", "<u8", (CODES, -(-width // 64))),
                     ("along", "<f8", (CODES,)), ("rest", "<f8")])


@cache
def rotations(width: int) -> np.ndarray:
    """A rotation for each code. What one code leaves over looks random again after the next rotation."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(CODES, width, width)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """The last axis of ``bits`` as 64-bit words."""
    spare = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)])
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def encode(whole: np.ndarray) -> np.ndarray:
    """Codes of whole-number vectors, one per row."""
    out = np.zeros(len(whole), layout(whole.shape[1]))
    out["whole"] = whole
    rest = whole.astype(float)
    for i, turn in enumerate(rotations(whole.shape[1])):
        turned = rest @ turn
        up = turned > 0
        out["codes"][:, i] = _words(up)
        along = np.abs(turned).mean(1)
        out["along"][:, i] = along
        rest = (turned - np.where(up, along[:, None], -along[:, None])) @ turn.T
    out["rest"] = np.linalg.norm(rest, axis=1)
    return out


class Anchors:
    """Anchors as counted bits."""

    def __init__(self, rows: np.ndarray):
        self.whole = rows["whole"].astype(np.int64)
        turned = self.whole @ rotations(self.whole.shape[1])
        self.low = turned.min(2)
        self.step = np.maximum(np.ptp(turned, axis=2) / (2**ANCHOR_BITS - 1), 1e-9)
        steps = np.rint((turned - self.low[:, :, None]) / self.step[:, :, None]).astype(np.int64)
        self.planes = np.stack([_words(steps >> i & 1 == 1) for i in range(ANCHOR_BITS)], axis=1)
        self.total = steps.sum(2)
        self.length = np.linalg.norm(self.whole, axis=1)
        self.lost = np.abs(turned - self.low[:, :, None] - steps * self.step[:, :, None]).sum(2)

    def bounds(self, at: slice, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each anchor in ``at`` with each row."""
        width = self.whole.shape[1]
        size = len(self.length[at]), len(rows)
        middle, reach = np.zeros(size), self.length[at, None] * rows["rest"] + 1e-6
        shared, part = np.empty(size, np.uint64), np.empty(size, np.uint32)
        for i in range(CODES):
            code, along = np.ascontiguousarray(rows["codes"][:, i].T), rows["along"][:, i]
            both = np.zeros(size, np.uint32)
            for j in range(ANCHOR_BITS):
                for word, plane in zip(code, self.planes[i, j, at].T, strict=True):
                    np.bitwise_and(plane[:, None], word, out=shared)
                    both += np.multiply(np.bitwise_count(shared), 1 << j, out=part, dtype=np.uint32)
            ones = np.bitwise_count(code).sum(0, dtype=np.int64)
            step, low, total, lost = (x[i, at, None] for x in (self.step, self.low, self.total, self.lost))
            middle += along * (step * (2.0 * both - total) + low * (2 * ones - width))
            # Rounding of the anchor and of the arithmetic.
            reach += along * (lost + 1e-9 * self.length[at, None])
        return middle - reach, middle + reach


def reachable(low: np.ndarray, high: np.ndarray, allowed: np.ndarray, keep: int, floor=-np.inf,
              ceiling=np.inf) -> np.ndarray:
    """Which allowed rows may be among the ``keep`` best scores from ``floor`` to ``ceiling``, per anchor."""
    sure = allowed & (low >= floor) & (high <= ceiling)
    least = np.full((len(low), 1), -np.inf)
    if low.shape[1] >= keep:
        least = np.partition(np.where(sure, low, -np.inf), -keep, axis=1)[:, -keep, None]
    return allowed & (high >= np.maximum(least, floor)) & (low <= ceiling)


def _rows(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for at in range(0, batch.num_rows, BLOCK_ROWS):
        part = batch.slice(at, BLOCK_ROWS)
        yield (part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
               np.frombuffer(b"".join(part.column("code").to_pylist()), layout(width)))


def _scores(anchors: Anchors, i: np.ndarray, rows: np.ndarray, j: np.ndarray) -> np.ndarray:
    out = np.empty(len(i), np.int64)
    for at in range(0, len(i), 1 << 16):
        cut = slice(at, at + (1 << 16))
        out[cut] = np.einsum("ij,ij->i", anchors.whole[i[cut]], rows["whole"][j[cut]].astype(np.int64))
    return out


class Best:
    """The best rows of each question so far: highest score first, then the smallest id."""

    def __init__(self, keep: int):
        self.keep, self.found, self.size = keep, [np.zeros((3, 0), np.int64)], 0

    def add(self, question: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        self.found.append(np.stack([question, score, row]))
        self.size += len(row)
        if self.size > 1 << 20:
            self.settle()

    def settle(self) -> np.ndarray:
        found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        self.found, self.size = [found[:, np.arange(found.shape[1]) - first < self.keep]], 0
        return self.found[0]


def _search(index: DataFrame, width: int, keep: int, look: Callable) -> DataFrame:
    """The ``keep`` best rows of each question over all tasks. ``look(ids, labels, rows)`` gives the questions,
    scores and rows found in a block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(keep)
        for batch in batches:
            for ids, labels, rows in _rows(batch, width):
                for question, score, row in look(ids, labels, rows):
                    best.add(question, score, row)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.settle()], ["question", "score", "vec_id"])

    order = Window.partitionBy("question").orderBy(F.col("score").desc(), "vec_id")
    return (index.mapInArrow(search, "question long, score long, vec_id long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep))


def build_index(rows: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Every usable row with its codes, written once, and the length of the vectors."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    usable = (rows.filter("vec_id is not null and label is not null and embedding is not null")
              .filter((F.size("embedding") > 0) & finite)
              .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
              .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
              .select("vec_id", "row.label", "row.embedding"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            if len(sizes := set(pc.list_value_length(vectors).to_pylist())) > 1:
                raise ValueError(f"vectors of different lengths: {sorted(sizes)}")
            whole = np.floor(scale * vectors.flatten().to_numpy().astype(float)).reshape(batch.num_rows, -1)
            codes = [x.tobytes() for x in encode(whole)] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.binary())],
                                             ["vec_id", "label", "code"])

    target = new_output_dir(rows.sparkSession, "codes")
    usable.mapInArrow(convert, INDEX).write.parquet(target)
    index = rows.sparkSession.read.parquet(target)
    first = index.select(F.length("code").alias("size")).first()
    width = next((n for n in range(1, first["size"]) if layout(n).itemsize == first["size"]), 0) if first else 0
    return index, width


def mine_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor (rows that meet the condition ``anchors``) and each of its positives, the closest rows of
    the same label: the first rows of other labels that score from ``least`` to ``most`` percent of the positive.

    Scores are inner products of the entries times ``scale``, rounded down; ties go to the smaller ``vec_id``.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Rows with a null
    ``vec_id``, label or vector, or with null or non-finite entries, take no part. Of rows that share a
    ``vec_id``, the least one counts. Anchors without positives or negatives give no rows. Vectors of different
    lengths are an error; other columns are not read.

    Anchors are compared with all rows in passes of about ``PASS_ANCHORS``.
    """
    spark = rows.sparkSession
    index, width = build_index(rows, scale)
    asked = index.filter(anchors)
    passes = -(-asked.count() // PASS_ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    target = new_output_dir(spark, "negatives")
    for number in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).orderBy("label", "vec_id").toArrow()
        _one_pass(index, width, part, positives, negatives, least, most).write.parquet(f"{target}/pass={number}")
    if not passes:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{target}/pass={number}" for number in range(passes)])


def _one_pass(index: DataFrame, width: int, asked: pa.Table, positives: int, negatives: int, least: int,
              most: int) -> DataFrame:
    ids, labels = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy()
    codes = b"".join(asked.column("code").to_pylist())

    def blocks() -> Iterator[tuple[Anchors, slice]]:
        anchors = Anchors(np.frombuffer(codes, layout(width)))
        for at in range(0, len(ids), BLOCK_ANCHORS):
            yield anchors, slice(at, min(at + BLOCK_ANCHORS, len(ids)))

    def near(row_ids, row_labels, rows):
        for anchors, at in blocks():
            # Anchors come in order of their labels, so a block needs the rows of few labels.
            some = np.flatnonzero(np.isin(row_labels, labels[at]))
            low, high = anchors.bounds(at, rows[some])
            same = (labels[at, None] == row_labels[some]) & (ids[at, None] != row_ids[some])
            i, j = np.nonzero(reachable(low, high, same, positives))
            yield at.start + i, _scores(anchors, at.start + i, rows, some[j]), row_ids[some[j]]

    found = _search(index, width, positives, near).orderBy("question", "rank").toArrow()
    anchor, positive, score = (found.column(c).to_numpy() for c in ("question", "vec_id", "score"))
    first = np.searchsorted(anchor, np.arange(len(ids) + 1))

    def below(row_ids, row_labels, rows):
        for anchors, at in blocks():
            low, high = anchors.bounds(at, rows)
            other = labels[at, None] != row_labels
            known = np.full(low.shape, MISSING)
            for turn in range(positives):
                question = first[at] + turn
                asks = question < first[at.start + 1:at.stop + 1]
                goal = np.where(asks, score[np.minimum(question, len(score) - 1)], 0)[:, None] if len(score) else 0
                i, j = np.nonzero(reachable(low, high, other & asks[:, None], negatives, least * goal / 100 - 1e-6,
                                            most * goal / 100 + 1e-6))
                new = known[i, j] == MISSING
                known[i[new], j[new]] = _scores(anchors, at.start + i[new], rows, j[new])
                scores, goals = known[i, j], score[question[i]]
                fits = (least * goals <= 100 * scores) & (100 * scores <= most * goals)
                yield question[i][fits], scores[fits], row_ids[j][fits]

    pairs = index.sparkSession.createDataFrame(pa.table({
        "question": pa.array(np.arange(len(anchor))), "anchor_id": pa.array(ids[anchor]),
        "positive_id": pa.array(positive), "positive_score": pa.array(score)}))
    return (_search(index, width, negatives, below).join(pairs, "question")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
