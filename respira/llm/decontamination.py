"""Benchmark decontamination: passages of test items in training documents, some words changed or not.

A window of 13 words is hashed under six fixed masks, each of which leaves out two of four interleaved
sets of positions. Any two changed words lie in the positions that some mask leaves out, so a window
with at most two changes always shares a hash with its item. Each shared hash is verified by comparing
the words of both windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.llm.words import Texts, buffers, ranges, sequences, slices, within
from respira.sources.tables import table_path

WINDOW = 13
CHANGES = 2
# Shorter items are common phrases: they can't be told from chance.
LEAST_WORDS = 8
# Bytes of items searched for at once; larger benchmarks take further passes over the documents.
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22


def masks(window: int) -> list[list[int]]:
    """Positions that each mask keeps."""
    return [[i for i in range(window) if i % 4 in kept] for kept in combinations(range(4), 2)]


class Seeds:
    """The hashed windows of some items. An item shorter than the window is one window of its length."""

    def __init__(self, ids: np.ndarray, texts: Texts):
        self.ids = ids
        self.words = texts.fingerprints(lower=True)
        counts, rows = texts.counts, texts.rows
        self.tables = []
        for width in sorted({min(WINDOW, n) for n in counts.tolist() if n >= LEAST_WORDS}):
            fits = within(texts.first, width)
            starts = np.flatnonzero(fits & (np.minimum(counts, WINDOW)[rows[:len(fits)]] == width))
            for seed, mask in enumerate(masks(width)):
                keys = sequences(self._padded(width), mask, seed)[starts]
                order = np.argsort(keys, kind="stable")
                present = np.zeros(1 << _FILTER_BITS, bool)
                present[keys >> np.uint64(64 - _FILTER_BITS)] = True
                self.tables.append((width, seed, mask, keys[order], starts[order], rows[starts[order]], present))

    def _padded(self, width: int) -> np.ndarray:
        return np.concatenate([self.words, np.zeros(width, np.uint64)])

    def hits(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Verified windows: row of the document, row of the item, first word, width and changes."""
        words, rows, found = texts.fingerprints(lower=True), texts.rows, []
        for width, seed, mask, keys, places, items, present in self.tables:
            hashes = sequences(words, mask, seed)
            at = np.flatnonzero(present[hashes >> np.uint64(64 - _FILTER_BITS)])
            at = at[at + width <= texts.first[1:][rows[at]]]
            low, high = (np.searchsorted(keys, hashes[at], side) for side in ("left", "right"))
            at, match = np.repeat(at, high - low), ranges(low, high - low)
            changes = np.zeros(len(at), np.int64)
            for i in range(width):
                changes += words[at + i] != self.words[places[match] + i]
            good = changes <= CHANGES
            found.append((rows[at[good]], items[match[good]], at[good] - texts.first[rows[at[good]]],
                          np.full(good.sum(), width), changes[good]))
        if not found:
            return tuple(np.zeros(0, np.int64) for _ in range(5))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of benchmark items.

    Words are compared with A-Z as a-z. A document and an item are listed if 13 consecutive words of
    one are those of the other in order, up to two changed; for items of 8 to 12 words, all of them.
    Returns one row for each pair of different ``doc_id`` and ``item_id``: ``first_word`` and
    ``end_word`` bound the windows found, ``changes`` is the smallest number of changed words in one.
    Null texts hold nothing and a null ``doc_id`` or ``item_id`` is kept as a key of its own.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    pairs = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        seeds = Seeds(np.arange(len(part)), Texts(*buffers(part["text"])))
        hits = docs.mapInArrow(_searcher(seeds, part["item_id"].combine_chunks()),
                               "doc_id long, item_id long, first_word long, end_word long, changes long")
        pairs = hits if pairs is None else pairs.unionByName(hits)
    return pairs.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.min("changes").alias("changes"))


def _searcher(seeds: Seeds, items: pa.Array):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, texts in slices(batch):
                row, item, first, width, changes = seeds.hits(texts)
                # One row for each pair and slice, however often the item is repeated there.
                pair = row * max(1, len(items)) + item
                order = np.argsort(pair, kind="stable")
                heads = np.flatnonzero(np.diff(pair[order], prepend=-1))
                if len(heads):
                    row, item, first, changes, end = (
                        x[order] for x in (row, item, first, changes, first + width))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row[heads] + at)), items.take(pa.array(item[heads])),
                         pa.array(np.minimum.reduceat(first, heads)), pa.array(np.maximum.reduceat(end, heads)),
                         pa.array(np.minimum.reduceat(changes, heads))],
                        ["doc_id", "item_id", "first_word", "end_word", "changes"])
    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of the benchmark, all columns kept."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs.doc_id.eqNullSafe(leaked["_leaked"]), "left_anti")


def leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and the benchmark items of which they hold a passage."""
    return find_leaks(spark.read.parquet(table_path(folder, "documents")),
                      spark.read.parquet(table_path(folder, "benchmark")))
