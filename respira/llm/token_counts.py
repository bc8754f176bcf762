"""Token counts: how many tokens each document has, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.llm.encoding import tokenizer_file, word_encoder
from respira.llm.words import slices
from respira.sources.tables import table_path

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, UTF-8 bytes and tokens of each whole text.

    Tasks encode slices of about equal bytes and return lengths only; long texts are cut at white
    space. Every input row gives one row, repeated rows too. A null or empty text has 0 bytes and 0
    tokens; a null ``doc_id`` stays null; other columns are not read.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            for at, to, texts in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, to - at), pa.array(np.diff(texts.offsets)),
                     pa.array(encoder.lengths(texts).astype(np.int64))],
                    ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lengths, "doc_id long, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the model's context."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
