"""Folders that files keep landing in, read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landed_files(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The rows of the Parquet files landing in ``folder``. A batch takes every file that landed since the one
    before, as each batch has a fixed cost whatever its size; ``files_per_batch`` sets a limit."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
