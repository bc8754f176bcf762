"""Read the lake's input tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The inputs of the hospital-admission lake: listing of landed archives, records decoded from
# them, the upload log, two lookups, the patient of each authorisation, and archives as bytes.
TABLES = ("archive_files", "admissions_raw", "other_records", "publish_log",
          "municipalities", "population", "aih_patients", "dbc_archives")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table. Parquet keeps column pruning and filter pushdown down to the scan."""
    return spark.read.parquet(table_path(folder, name))
