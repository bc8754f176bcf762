"""From raw documents to token files: filter, remove near duplicates and test items, mix, encode.

Every stage takes the documents that its predecessor kept and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from respira.llm import decontamination, mixing, quality, similar, token_files
from respira.session import new_output_dir
from respira.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.keep_good(spark, docs, spark.read.parquet(table_path(folder, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return similar.keep_one(spark, docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark go."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each source gives its share of words; documents are left out or repeated for that."""
    return mixing.take_copies(docs, mixing.mix_sources(spark, docs))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus is written as token files; returns where each document lies in it."""
    return token_files.store_and_check(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_test_items),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        target = new_output_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
