"""Token-id files: the corpus as one sequence of ids, stored in compressed byte planes.

A data set is a folder of Parquet files, one row for each chunk of whole documents:

* ``shard``, ``chunk``: its place; the ids of all shards in order are the corpus;
* ``start``, ``n_ids``: where the chunk begins in its shard, and its ids;
* ``doc_ids``, ``lengths``: its documents and their ids, end marks included;
* ``planes``: four zstandard frames for each block of 65,536 ids, lowest byte first.

Parquet's column layout makes all but ``planes`` the index: it is read without touching the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.llm import planes
from respira.llm.encoding import tokenizer_file, word_encoder
from respira.llm.words import ranges, slices
from respira.session import new_output_dir
from respira.sources.tables import table_path

END_ID = 1
CHUNKS = ("shard int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "planes array<binary>")


def write_token_ids(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> None:
    """Write all texts' ids, each document closed by ``end_id``, in ascending ``doc_id`` order.

    Every input row is written. A null or empty text gives the end mark alone, a null ``doc_id`` comes
    first, rows with equal ``doc_id`` follow each other by text, and an empty table gives no chunks.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, chunk, start = word_encoder(definition), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for at, to, texts in slices(batch):
                words, counts = encoder.encode(texts)
                lengths = counts + 1
                ends = np.cumsum(lengths)
                ids = np.full(ends[-1], end_id, np.uint32)
                ids[ranges(ends - lengths, counts)] = words
                stored = [x for i in range(0, len(ids), planes.BLOCK)
                          for x in planes.split(ids[i:i + planes.BLOCK])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()), pa.array([start]),
                    pa.array([len(ids)]),
                    pa.array([batch.column("doc_id").slice(at, to - at).to_pylist()], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int64())), pa.array([stored], pa.list_(pa.binary())),
                ], ["shard", "chunk", "start", "n_ids", "doc_ids", "lengths", "planes"])
                chunk, start = chunk + 1, start + len(ids)

    (docs.select(F.col("doc_id").cast("long"), "text")
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(chunks, CHUNKS)
         .write.option("compression", "uncompressed").parquet(folder))


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` in the whole corpus, ``n_tokens`` and ``ids``."""
    return _read(spark, folder, "ids array<long>", lambda ids: ids.astype(np.int64))


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_token_ids``, with the CRC-32 of the ids as little-endian 32-bit integers instead."""
    return _read(spark, folder, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(spark: SparkSession, folder: str, column: str, value) -> DataFrame:
    stored = spark.read.schema(CHUNKS).parquet(folder)
    # One row for each shard, that is for each task that wrote.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    name, kind = column.split(" ")
    kind = pa.int64() if kind == "long" else pa.list_(pa.int64())

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {k: batch.column(k)[i] for k in batch.schema.names}
                n, frames = row["n_ids"].as_py(), row["planes"].as_py()
                ids = np.concatenate([
                    planes.join(frames[4 * k:4 * k + 4], min(planes.BLOCK, n - k * planes.BLOCK))
                    for k in range(len(frames) // 4)])
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values,
                    pa.array(ends - lengths + row["start"].as_py() + row["shard_start"].as_py()),
                    pa.array(lengths),
                    pa.array([value(ids[e - k:e]) for e, k in zip(ends, lengths, strict=True)], kind),
                ], ["doc_id", "start", "n_tokens", name])

    return stored.join(F.broadcast(shards), "shard").mapInArrow(
        documents, f"doc_id long, start long, n_tokens long, {column}")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids to the shared folder and read every document back."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return store_and_check(spark, docs)


def store_and_check(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new data set and return its documents with places and checksums."""
    target = new_output_dir(spark, "token-ids")
    write_token_ids(docs, tokenizer_file("word_bpe_49k.json"), target)
    return read_checksums(spark, target)
