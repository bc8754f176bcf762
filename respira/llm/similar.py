"""Near duplicates: groups of documents whose word n-grams overlap, found without comparing all pairs.

The n-grams (shingles) of a document are ordered from rare to common. Two sets that are similar enough
share a shingle among the first few of each; if all they share is common, they share several of the
first few and one more. So a set is indexed by its first rare shingles one by one, and by pairs of its
first common ones. Sets that meet under some key are verified by counting what they share. Within a
group of candidates each set looks only for partners not reached yet, so large groups of near copies
need few comparisons and no pair is written that adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.llm.components import components
from respira.llm.exchange import PARCEL, Exchange, frequent
from respira.llm.words import Texts, mix, ranges, sequences, slices, within
from respira.session import new_output_dir
from respira.sources.tables import table_path

# Shingles that a task handles at once; about 60 bytes each.
GROUP_SHINGLES = 2_000_000
# Shingles in buckets with more occurrences than this are common.
COMMON = 100_000
BUCKET_BITS = 18
# Sets with more shingles index common ones singly: pairs would be too many.
PAIRED_SIZE = 400


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their rows. A text with fewer words than ``width`` is one shingle."""
    words, rows, found = texts.fingerprints(lower=True), texts.rows, []
    for size in range(1, width + 1):
        at = within(texts.first, size)
        if size < width:
            at &= texts.counts[rows[:len(at)]] == size
        at = np.flatnonzero(at)
        found.append((sequences(words, list(range(size)), size)[at] if len(at) else np.zeros(0, np.uint64), rows[at]))
    values, owners = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1]))[:len(values)]
    return values[new], owners[new]


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shared_shingles(docs: DataFrame, width: int, percent: int, common: int, group: int) -> DataFrame:
    """Documents that can have a partner, with the shingles that other documents have too.

    Returns ``doc_id``, ``size`` (all its shingles), ``tokens`` (shared ones, rare first), ``same`` (equal
    for equal sets) and ``keys`` (what to index it by). A shingle found once in the corpus can't be in
    an overlap, and a set with too many of them has no partner.
    """
    cut, total = frequent(docs, lambda texts: shingles(texts, width)[0], BUCKET_BITS, common)
    bins = max(1, -(-2 * total // group))
    found = Exchange(bins, [np.uint64], [np.int64, np.uint32])
    shared = Exchange(bins, [np.uint64, np.int64, np.uint32, np.uint32])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch):
                values, rows = shingles(texts, width)
                if len(values):
                    ids = batch.column("doc_id").slice(low, high - low).to_numpy()
                    # Common shingles need no count: they go anywhere, spread by document.
                    spread = np.where(np.isin(_bucket(values), cut), mix(ids.view(np.uint64))[rows], mix(values))
                    yield found.pack((spread % np.uint64(bins)).astype(np.int64), [values], rows,
                                     [ids, np.bincount(rows, minlength=len(texts)).astype(np.uint32)])

    def count(table: pa.Table) -> pa.Table:
        values, ids, sizes = found.read(table)
        _, back, seen = np.unique(values, return_inverse=True, return_counts=True)
        often = np.minimum(seen[back], 1 << 30)
        often[np.isin(_bucket(values), cut)] = 1 << 31
        kept = np.flatnonzero(often > 1)
        kept = kept[np.argsort(ids[kept], kind="stable")]
        batch = shared.pack((mix(ids[kept].view(np.uint64)) % np.uint64(bins)).astype(np.int64),
                            [values[kept], ids[kept], sizes[kept], often[kept].astype(np.uint32)])
        return pa.Table.from_batches([batch])

    def collect(table: pa.Table) -> pa.Table:
        values, ids, sizes, often = shared.read(table)
        order = np.lexsort((values, often, ids))
        values, ids = values[order], ids[order]
        # Rows that repeat a document bring its shingles again.
        new = np.append(True, (values[1:] != values[:-1]) | (ids[1:] != ids[:-1]))[:len(ids)]
        values, ids, sizes, often = values[new], ids[new], sizes[order][new].astype(np.int64), often[order][new]
        heads = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
        rows = []
        for start, end in zip(heads.tolist(), np.append(heads[1:], len(ids)).tolist()):
            size, own = int(sizes[start]), values[start:end]
            least = -(-percent * size // 100)
            if len(own) >= least:
                rows.append({
                    "doc_id": int(ids[start]), "size": size, "tokens": own.tobytes(),
                    "same": int(mix(own).sum().view(np.int64)) if len(own) == size else None,
                    "keys": index_keys(own, often[start:end] == 1 << 31, size, least, percent)})
        return pa.Table.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), ("size", pa.int64()), ("tokens", pa.binary()), ("same", pa.int64()),
            ("keys", pa.list_(pa.int64()))]))

    counted = found.deal_on(docs.mapInArrow(deal, PARCEL)).groupBy("bin").applyInArrow(count, PARCEL)
    return (shared.deal_on(counted).groupBy("bin").applyInArrow(
                collect, "doc_id long, size long, tokens binary, same long, keys array<long>"))


def index_keys(tokens: np.ndarray, is_common: np.ndarray, size: int, least: int, percent: int) -> list[int]:
    """Keys of a set, of which any two sets with an overlap of ``least`` tokens or more share one.

    ``tokens`` are the set's shared ones in the common order; the others come before them. Of an overlap
    of ``least``, the first token is among the first ``size - least + 1``, the second one place further.
    If the first is common, all are, so only sets with so many common tokens need pairs. Partners are
    alike in size: near the size limit of pairs a set is indexed both ways.
    """
    first = len(tokens) - least + 1
    rare = int((~is_common).sum())
    keys = tokens[:min(first, rare)]
    if len(tokens) - rare >= least:
        if size <= PAIRED_SIZE and least > 1:
            low, high = np.array(list(combinations(range(rare, first + 1), 2)), np.int64).reshape(-1, 2).T
            keys = np.append(keys, mix(tokens[low]) + tokens[high])
        if size * 100 > PAIRED_SIZE * percent or least == 1:
            keys = np.append(keys, tokens[rare:first])
    return keys.view(np.int64).tolist()


def verified_links(sizes: np.ndarray, tokens: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Similar pairs of sets that connect all sets which any similar pairs connect."""
    n = len(sizes)
    lengths = np.array([len(x) for x in tokens])
    _, flat = np.unique(np.concatenate(tokens), return_inverse=True)
    ends = np.cumsum(lengths)
    reached, links = np.zeros(n, bool), []
    owners, left, indexed = np.repeat(np.arange(n), lengths), n, 2 * n + 1

    for root in range(n):
        if reached[root]:
            continue
        reached[root], left, queue = True, left - 1, [root]
        while queue and left:
            if 2 * left < indexed:  # the lists of who has a token, without the sets already reached
                open_ = np.flatnonzero(~reached[owners])
                order = open_[np.argsort(flat[open_], kind="stable")]
                holders, counts = owners[order], np.bincount(flat[open_], minlength=int(flat.max()) + 1)
                starts, indexed = np.cumsum(counts) - counts, left
            one = queue.pop()
            own = flat[ends[one] - lengths[one]:ends[one]]
            others, shared = np.unique(holders[ranges(starts[own], counts[own])], return_counts=True)
            alike = 100 * shared >= percent * (sizes[one] + sizes[others] - shared)
            for other in others[alike & ~reached[others]].tolist():
                reached[other], left = True, left - 1
                links.append((one, other))
                queue.append(other)
    return links


def find_groups(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80,
                common: int = COMMON, group: int = GROUP_SHINGLES) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest ``doc_id`` of its group, for all others of the group.

    Documents are linked if their sets of ``width``-word shingles, A-Z taken as a-z, have a Jaccard
    similarity of ``percent`` or more; groups are what links connect. A text with fewer words is one
    shingle. Texts without words and rows without ``doc_id`` have no links. Rows that repeat a ``doc_id`` must be copies.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    folder = new_output_dir(spark, "shingles")
    shared_shingles(docs, width, percent, common, group).write.parquet(folder)
    sets = spark.read.parquet(folder)

    # Equal sets are one: the smallest doc_id stands for all.
    equal = sets.where("same is not null").groupBy("same", "size").agg(F.min("doc_id").alias("first"))
    copies = sets.join(equal, ["same", "size"]).where("doc_id > first").select("doc_id", "first")
    single = sets.join(copies, "doc_id", "left_anti")

    # Sets that share a key, directly or through others, are compared with each other only.
    keys = single.select("doc_id", F.explode("keys").alias("key"))
    least = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    near = components(spark, keys.join(least, "key").select(F.col("doc_id").alias("a"), "b"))
    families = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    members = single.join(families, single.doc_id == families.node).select(
        "doc_id", "size", "tokens", "component", (F.octet_length("tokens") / 8).alias("n"))

    # A family too large for a task is cut into blocks, and every two blocks meet in one task.
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") * 2 / group).alias("blocks"))
    all_bins = F.ceil(F.sum("blocks").over(Window.partitionBy()) / 50).alias("bins")
    blocks = blocks.select("component", "blocks", all_bins)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    cells = (members.join(blocks, "component")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("doc_id", "size", "tokens",
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.col("bins")))
                     .otherwise(F.col("component")).alias("family"),
                     F.when(F.col("blocks") == 1, -1).otherwise(F.least(own, "other")).alias("low"),
                     F.greatest(own, "other").alias("high")))

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, sizes = table["doc_id"].to_numpy(), table["size"].to_numpy()
        tokens = [np.frombuffer(x.as_py(), np.uint64) for x in table["tokens"]]
        found = np.array(verified_links(sizes, tokens, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    links = cells.groupBy("family", "low", "high").applyInArrow(verify, "a long, b long")
    return components(spark, links.unionByName(copies.toDF("a", "b"))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def shingle_counts(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``n_shingles``, the size of its set, for every input row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch):
                counts = np.bincount(shingles(texts, width)[1], minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(counts)], ["doc_id", "n_shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_shingles long")


def keep_one(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays; rows without ``doc_id`` all stay.
    """
    more = find_groups(spark, docs).select(F.col("doc_id").alias("_more"))
    repeated = (docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_more")).agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select("_more"))
    # Only texts of repeated rows are grouped; the others are not moved for it.
    single = docs.join(more.unionByName(repeated), docs.doc_id == F.col("_more"), "left_anti")
    first = docs.join(repeated.join(more, "_more", "left_anti"), docs.doc_id == F.col("_more"), "left_semi")
    return single.unionByName(first.dropDuplicates(["doc_id"]))


def similar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's set size and its group of documents that share nine tenths of their 3-word shingles."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    groups = find_groups(spark, docs, width=3, percent=90)
    return shingle_counts(docs, 3).join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
