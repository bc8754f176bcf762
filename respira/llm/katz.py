"""Scores of a word-pair language model with Katz backoff, learned from the corpus itself.

A token after a known history gets its count there, discounted by Good-Turing; any other token gets
its share by how often it occurs at all, times the history's backoff weight. The weight spreads
exactly what the discounts left over the tokens that never followed the history.

Counts lie in tables partitioned by token. There every document's tokens meet their counts; only tokens
that need a backoff weight go on to the tables partitioned by history. Sums for each document come back.
The end of a text is a token, and also the history of the first word, so the histories of a text are
its tokens in another order, and the sum over their counts needs no lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.llm.exchange import PARCEL, PARCEL_NAMES, PARCEL_SCHEMA, Exchange, frequent
from respira.llm.words import Texts, mix, slices
from respira.session import new_output_dir
from respira.sources.tables import table_path

# Tokens that a task counts at once; about 80 bytes each.
GROUP_TOKENS = 2_000_000
BUCKET_BITS = 18
# Good-Turing discounts apply to counts up to this one.
DISCOUNTED = 5
_END = np.uint64(0x5EED)
_KEYLESS = np.iinfo(np.int64).min
_SUMS = ["n_tokens", "n_known", "n_unseen", *(f"seen_{r}" for r in range(1, DISCOUNTED + 1))]
# Sums of logarithms travel as multiples of this: fewer bytes than a double, and the same total in any order.
_STEP = 2.0**-36
_SUM_KINDS = [np.int64, *[np.uint32] * len(_SUMS), np.int64, np.int64]
_TOTALS = Exchange(1, [np.int64])


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token as 56 bits, the one before it as 48 bits, and its row."""
    words = np.full(len(texts.starts) + len(texts), _END)
    words[np.arange(len(texts.starts)) + texts.rows] = texts.fingerprints(lower=True) >> np.uint64(8)
    return words, np.roll(words, 1) >> np.uint64(8), np.repeat(np.arange(len(texts)), texts.counts + 1)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing discounts for the counts 1 to 5; ``seen[r - 1]`` pairs occur r times, up to r = 6.

    Where the numbers of pairs do not fall as the formula needs, a count r keeps r / (r + 1).
    """
    r = np.arange(1, DISCOUNTED + 1)
    plain = r / (r + 1)
    if not seen[:-1].all():
        return plain
    rest = (DISCOUNTED + 1) * seen[-1] / seen[0]
    found = ((r + 1) * seen[1:] / (r * seen[:-1]) - rest) / (1 - rest) if rest < 1 else plain
    return np.where((found > 0) & (found < 1), found, plain)


def common_tokens(docs: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Tokens that occur more than ``limit`` times in training, with their counts; and the number of all."""
    shift = np.uint64(56 - BUCKET_BITS)
    cut, total = frequent(docs, lambda texts: tokens(texts)[0] << np.uint64(8), BUCKET_BITS, limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch):
                words, _, rows = tokens(texts)
                train = ~batch.column("held_out").slice(low, high - low).to_numpy(zero_copy_only=False)
                words = words[train[rows] & np.isin((words >> shift).astype(np.int64), cut)]
                found, counts = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts)], ["word", "n"])

    if not len(cut):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), total
    found = (docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") > limit).orderBy("word").toPandas())
    return found["word"].to_numpy().astype(np.uint64), found["n"].to_numpy(np.int64), total


def score(spark: SparkSession, docs: DataFrame, held_out: str, group: int = GROUP_TOKENS) -> DataFrame:
    """Base-10 log probabilities of whole texts; the model learns from rows where ``held_out`` is false.

    Words are compared with A-Z as a-z and an end follows the last one. Returns one row for each
    ``doc_id``: ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (single tokens, one added to each count) and ``score``. A null or empty text is one end. Rows with the
    same ``doc_id``, also null, count each on their own and are scored together.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_KEYLESS)).alias("doc_id"), "text",
                       F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    common, common_counts, total = common_tokens(docs, group // 2)
    bins = max(1, -(-2 * total // group))
    corpus = Exchange(bins, [np.uint64, np.uint64], [np.int64, np.uint8])
    documents = Exchange(bins, _SUM_KINDS)
    histories = Exchange(bins, [np.uint64, np.int64, *[np.uint32] * DISCOUNTED])
    backoffs = Exchange(bins, [np.uint64, np.int64])

    def spread(keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) % np.uint64(bins)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch):
                words, before, rows = tokens(texts)
                # Common tokens are dealt by their histories too. Sorted, equal neighbours compress well.
                bin_of = spread(np.where(np.isin(words, common), mix(words) + before, words))
                order = np.lexsort((before, words))
                ids, held = (batch.column(x).slice(low, high - low).to_numpy(zero_copy_only=False)
                             for x in ("doc_id", "held_out"))
                yield corpus.pack(bin_of[order], [words[order], before[order]], rows[order],
                                  [ids, held.astype(np.uint8)])

    def count(table: pa.Table) -> pa.Table:
        words, before, ids, held = corpus.read(table)
        train = held == 0
        word, at, word_of = np.unique(words, return_index=True, return_inverse=True)
        single = np.bincount(word_of[train], minlength=len(word))
        is_common = np.isin(word, common)
        single[is_common] = common_counts[np.searchsorted(common, word[is_common])]
        _, at, pair_of = np.unique(mix(words) + before, return_index=True, return_inverse=True)
        pair = np.bincount(pair_of[train], minlength=len(at))

        often, times = single[word_of], pair[pair_of]
        unseen = times == 0
        one_more = np.log10(often + 1.0)
        own = np.where(unseen, one_more, np.log10(np.maximum(times, 1)) * (times > DISCOUNTED))
        doc, doc_of = np.unique(ids, return_inverse=True)
        sums = [np.bincount(doc_of[x], minlength=len(doc)).astype(np.uint32) for x in (
            slice(None), often > 0, unseen, *(times == r for r in range(1, DISCOUNTED + 1)))]
        logs = [np.rint(np.bincount(doc_of, x, len(doc)) / _STEP).astype(np.int64) for x in (one_more, own)]

        # What a history leaves to backoff: its pairs by count, and the share of the tokens after it.
        types = pair > 0
        history, history_of = np.unique(before[at[types]], return_inverse=True)
        after = np.bincount(history_of, single[word_of[at[types]]] + 1.0, len(history)).astype(np.int64)
        small = [np.bincount(history_of[pair[types] == r], minlength=len(history)).astype(np.uint32)
                 for r in range(1, DISCOUNTED + 1)]
        totals = np.array([train.sum(), (~is_common & (single > 0)).sum(),
                           *(np.sum(pair == r) for r in range(1, DISCOUNTED + 2))], np.int64)
        need = np.flatnonzero(unseen)
        need = need[np.argsort(ids[need], kind="stable")]
        tables = [("documents", documents.pack(spread(doc), [doc, *sums, *logs])),
                  ("histories", histories.pack(spread(history), [history, after, *small])),
                  ("backoffs", backoffs.pack(spread(before[need]), [before[need], ids[need]])),
                  ("totals", _TOTALS.pack(np.zeros(len(totals), np.int64), [totals]))]
        return pa.concat_tables(pa.Table.from_batches([x]).append_column(
            "part", pa.array([name] * len(x), pa.string())) for name, x in tables)

    folder = new_output_dir(spark, "language-model")
    (corpus.deal_on(docs.mapInArrow(deal, PARCEL)).groupBy("bin").applyInArrow(count, f"{PARCEL}, part string")
         .write.partitionBy("part").parquet(folder))
    model = spark.read.schema(f"{PARCEL}, part string").parquet(folder)

    def part(name: str) -> DataFrame:
        return model.where(F.col("part") == name).select(*PARCEL_NAMES)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _TOTALS.read(batch)[0].reshape(-1, DISCOUNTED + 3).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "n"])

    stats = (part("totals").mapInArrow(add, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros(DISCOUNTED + 3, np.int64)
    for row in stats:
        totals[row.place] = row.n
    train_tokens, kinds = int(totals[0]), int(totals[1]) + len(common)
    everything, kept = train_tokens + kinds + 1, discounts(totals[2:])

    def back_off(table: pa.Table) -> pa.Table:
        is_history = np.array([x == "histories" for x in table["part"].to_pylist()], bool)
        names, after, *small = histories.read(table.filter(pa.array(is_history)))
        before, ids = backoffs.read(table.filter(pa.array(~is_history)))
        if not len(before):
            return PARCEL_SCHEMA.empty_table()
        left, share = np.ones(len(before)), np.zeros(len(before))
        if len(names):
            name, name_of = np.unique(names, return_inverse=True)
            freed = sum(x * (r * (1 - kept[r - 1])) for r, x in enumerate(small, 1))
            place = np.minimum(np.searchsorted(name, before), len(name) - 1)
            found = name[place] == before
            left += np.where(found, np.bincount(name_of, freed)[place], 0)
            share += np.where(found, np.bincount(name_of, after)[place], 0)
        doc, doc_of = np.unique(ids, return_inverse=True)
        weights = np.bincount(doc_of, np.log10(left / (1 - share / everything)), len(doc))
        weights, none = np.rint(weights / _STEP).astype(np.int64), np.zeros(len(doc), np.uint32)
        return pa.Table.from_batches([documents.pack(
            spread(doc), [doc, *[none] * len(_SUMS), np.zeros(len(doc), np.int64), weights])])

    def finish(table: pa.Table) -> pa.Table:
        ids, *columns = documents.read(table)
        doc, doc_of = np.unique(ids, return_inverse=True)
        n, known, unseen, *seen, one_more, own = (np.bincount(doc_of, x, len(doc)) for x in columns)
        one_more, own = one_more * _STEP, own * _STEP
        value = own - one_more - unseen * np.log10(everything)
        for r, x in enumerate(seen, 1):
            value += x * np.log10(r * kept[r - 1])
        return pa.table({"doc_id": pa.array(doc, mask=doc == _KEYLESS), "n_tokens": n.astype(np.int64),
                         "n_known": known.astype(np.int64), "base_score": one_more - n * np.log10(everything),
                         "score": value})

    # Few bins need no further dealing; then one scan reads both parts.
    both = model.where("part in ('histories', 'backoffs')") if len(backoffs.widths()) == 1 else (
        histories.deal_on(part("histories")).withColumn("part", F.lit("histories"))
        .unionByName(backoffs.deal_on(part("backoffs")).withColumn("part", F.lit("backoffs"))))
    weights = both.groupBy("bin").applyInArrow(back_off, PARCEL)
    return documents.deal_on(part("documents").unionByName(weights)).groupBy("bin").applyInArrow(
        finish, "doc_id long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(train_tokens).cast("long"))


HELD_OUT = "crc32(cast(doc_id as string)) % 7 = 2"


def scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model that never saw one document in seven."""
    scored = score(spark, spark.read.parquet(table_path(folder, "documents")), HELD_OUT)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
