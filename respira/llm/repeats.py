"""Repeated passages: words of documents that an earlier document already has in the same order.

The suffixes of the corpus (a document from some word to its end) are split by variable-length
prefixes: a first word with too many suffixes is extended by the next word, and so on, until every
group fits into memory. Within a group, suffixes are sorted into a tree by their first 13 words; an
inner node of that depth is a passage that occurs more than once, and runs of such passages are the
maximal repeats. Word sequences are compared by 56-bit fingerprints within a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.llm.exchange import PARCEL, Exchange, frequent, lists
from respira.llm.words import Texts, mix, ranges, sequences, slices, within
from respira.sources.tables import table_path

WINDOW = 13
# Suffixes that a task sorts at once; about 60 bytes each.
GROUP_SUFFIXES = 2_000_000
PREFIX_BITS = 16


def _prefix(words: np.ndarray, length: int, count: int) -> np.ndarray:
    """Fingerprints of the first words of the first ``count`` suffixes."""
    return sequences(words[:count + length - 1], list(range(length)), 100 + length)[:count]


def _buckets(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)


def split_prefixes(docs: DataFrame, window: int, limit: int) -> tuple[list[np.ndarray], int]:
    """For each prefix length, the prefixes that must be extended; and the number of suffixes."""
    cuts: list[np.ndarray] = []

    def keys(texts: Texts) -> np.ndarray:
        words = texts.fingerprints()
        at = np.flatnonzero(within(texts.first, window))
        for length, cut in enumerate(cuts, 1):
            at = at[np.isin(_buckets(_prefix(words, length, len(words) - window + 1)[at]), cut)]
        return _prefix(words, len(cuts) + 1, len(words) - window + 1)[at] if len(at) else np.zeros(0, np.uint64)

    total = 0
    while len(cuts) < window:
        cut, n = frequent(docs, keys, PREFIX_BITS, limit)
        total = total or n
        if not len(cut):
            break
        cuts.append(cut)
    return cuts, total


def find_repeats(docs: DataFrame, window: int = WINDOW, group: int = GROUP_SUFFIXES) -> DataFrame:
    """``doc_id`` and ``starts``: words at which a passage begins that a smaller ``doc_id`` also has.

    One row for each document that has some. Documents without ``doc_id`` are not compared.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    cuts, total = split_prefixes(docs, window, group // 2)
    bins = max(1, -(-2 * total // group))
    suffixes = Exchange(bins, [np.uint64, np.uint32], [np.int64])
    again = Exchange(bins, [np.int64, np.uint32])

    def by_document(owner: np.ndarray) -> np.ndarray:
        return (mix(owner.view(np.uint64)) % np.uint64(bins)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch):
                words = texts.fingerprints()
                at = np.flatnonzero(within(texts.first, window))
                if not len(at):
                    continue
                ids = batch.column("doc_id").slice(low, high - low).to_numpy()
                names = sequences(words, list(range(window)))[at] >> np.uint64(8)
                # A suffix with the same passage in a smaller document of this slice is settled here, so
                # each slice sends a common passage for one document only.
                order = np.argsort(names, kind="stable")
                heads = np.flatnonzero(np.append(True, np.diff(names[order]) != 0))
                owner = ids[texts.rows[at]]
                least = np.empty_like(owner)
                least[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.append(heads, len(at))))
                settled = owner > least
                names[settled] = 0
                prefix = np.zeros(len(at), np.int64)
                open_ = np.arange(len(at))
                for length in range(1, len(cuts) + 2):
                    if length > window or not len(open_):
                        break
                    bucket = _buckets(_prefix(words, length, len(words) - window + 1)[at[open_]])
                    prefix[open_] = bucket + (length << PREFIX_BITS)
                    open_ = open_[np.isin(bucket, cuts[length - 1])] if length <= len(cuts) else open_[:0]
                group_of = (mix(prefix.view(np.uint64)) % np.uint64(bins)).astype(np.int64)
                # Settled ones need no group of their passage, which would grow with every copy of it.
                group_of[settled] = by_document(owner[settled])
                rows = texts.rows[at]
                yield suffixes.pack(group_of, [names, (at - texts.first[rows]).astype(np.uint32)], rows, [ids])

    def tree(table: pa.Table) -> pa.Table:
        names, start, owner = suffixes.read(table)
        order = np.argsort(names, kind="stable")
        names, owner, start = names[order], owner[order], start[order]
        heads = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(names))))
        repeated = (owner > least) | (names == 0)
        owner, start = owner[repeated], start[repeated]
        order = np.argsort(owner, kind="stable")
        return pa.Table.from_batches([again.pack(by_document(owner[order]), [owner[order], start[order]])])

    def gather(table: pa.Table) -> pa.Table:
        owner, start = again.read(table)
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        return pa.table({"doc_id": pa.array(owner[heads]), "starts": lists(start.astype(np.int32), heads, pa.int32())})

    found = suffixes.deal_on(docs.mapInArrow(deal, PARCEL)).groupBy("bin").applyInArrow(tree, PARCEL)
    return again.deal_on(found).groupBy("bin").applyInArrow(gather, "doc_id long, starts array<int>")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of passages that a smaller ``doc_id`` has.

    A passage is ``window`` consecutive words. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the words left, joined by one space. Every input row gives one row; rows that repeat a ``doc_id`` must
    be copies. A null text has no words; rows without ``doc_id`` lose nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch):
                part = batch.slice(low, high - low)
                listed = part.column("starts").fill_null([])
                owners = np.repeat(np.arange(len(texts)), listed.value_lengths().to_numpy())
                begins = texts.first[owners] + listed.flatten().to_numpy()
                n = len(texts.starts) + window + 1
                open_ = np.cumsum(np.bincount(begins, minlength=n) - np.bincount(begins + window, minlength=n))
                kept = np.flatnonzero(open_[:len(texts.starts)] == 0)
                rows = texts.rows[kept]
                inner = np.append(rows[1:] == rows[:-1], False)[:len(kept)]
                sizes = texts.ends[kept] - texts.starts[kept] + inner
                ends = np.cumsum(sizes)
                data = texts.data[ranges(texts.starts[kept], sizes)]
                data[ends[inner] - 1] = 32
                counts = np.bincount(rows, minlength=len(texts))
                offsets = np.append(0, ends)[np.append(0, np.cumsum(counts))].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(texts.counts.astype(np.int64)),
                    pa.array((texts.counts - counts).astype(np.int64)),
                    pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)),
                ], ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(find_repeats(docs, window), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed as repeats, and a digest of those left."""
    cleaned = remove_repeats(spark.read.parquet(table_path(folder, "documents")))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
