"""Materializing Gold tables: full rebuilds, incremental application of changed archives, and
reading the records as they stood after a given landing run.

Plain Parquet has no MERGE or time travel, so both are expressed as queries: an incremental load
is an anti-join on the archives being replaced plus a union with the new batch, written to a new
location (never the one being read); a snapshot picks, per path, the latest version landed up
to the requested run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.operators.gold import FACT_COLUMNS, FACT_SILVER_COLUMNS, fato_internacao_hospitalar
from respira.operators.silver import (DEFAULT_LANDING_ROOT, RECORD_KEY, current_admissions,
                                      raw_inputs, silver_admissions)
from respira.session import new_output_dir
from respira.sources import listing as L
from respira.sources.tables import read_table

DEFAULT_SPLIT_LOAD = 60


class InvalidBatchError(ValueError):
    """A batch with a null or repeated key; the target is left unchanged."""


def materialize_table(df: DataFrame, target: str) -> DataFrame:
    """Replace everything ``target`` held with ``df`` and return the stored rows."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def validate_batch(batch: DataFrame, key=RECORD_KEY) -> None:
    """Reject a batch holding a null key or a key twice. One grouped pass; only the first few
    offending keys reach the driver."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    bad = (batch.groupBy(*key).agg(F.count("*").alias("n"))
           .filter((F.col("n") > 1) | null_key).limit(5).collect())
    if bad:
        raise InvalidBatchError(f"batch has null or repeated keys, e.g. {bad}")


def apply_incremental(spark: SparkSession, target: str, batch: DataFrame, replaced_ids: DataFrame,
                      out: str) -> DataFrame:
    """Write to ``out`` the rows of ``target`` not from the archives in ``replaced_ids`` (every
    version of each path in the batch) together with the batch. Replaying the same batch gives
    the same rows. ``out`` must differ from ``target``."""
    if out.rstrip("/") == target.rstrip("/"):
        raise ValueError("an incremental load must write to a new location")
    validate_batch(batch)
    kept = spark.read.parquet(target).join(replaced_ids.select("file_id").distinct(), "file_id", "left_anti")
    kept.unionByName(batch.select(*kept.columns)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fact_for_listing(archive_files: DataFrame, admissions_raw: DataFrame,
                     municipalities: DataFrame, root: str) -> DataFrame:
    listed = L.listed_archives(archive_files, root)
    current = current_admissions(admissions_raw, listed, raw_inputs(FACT_SILVER_COLUMNS))
    silver = silver_admissions(current, FACT_SILVER_COLUMNS)
    return fato_internacao_hospitalar(silver, municipalities).select(*FACT_COLUMNS)


def changed_since(archive_files: DataFrame, load_id: int, root: str) -> tuple[DataFrame, DataFrame]:
    """(current versions landed after ``load_id``, every version of those paths)."""
    listed = L.listed_archives(archive_files, root)
    newer = listed.filter(F.col("load_id") > load_id).select("file_id", "path")
    all_versions = archive_files.join(newer.select("path"), "path", "left_semi").select("file_id")
    return newer.select("file_id"), all_versions


def incremental_batch(archive_files: DataFrame, admissions_raw: DataFrame,
                      municipalities: DataFrame, load_id: int,
                      root: str) -> tuple[DataFrame, DataFrame]:
    """(fact rows of the archives landed after ``load_id``, every version of their paths)."""
    newer, replaced = changed_since(archive_files, load_id, root)
    # The records are restricted to the batch's archives before the fact is built: a fact row
    # depends only on its own archive's records, and the optimizer does not push a semi-join on
    # file_id below the de-duplicating aggregation, so filtering afterwards would de-duplicate
    # every record of the table for each batch.
    records = admissions_raw.join(newer, "file_id", "left_semi")
    return fact_for_listing(archive_files, records, municipalities, root), replaced


def landed_batch(spark: SparkSession, folder: str, load_id: int,
                 root: str = DEFAULT_LANDING_ROOT) -> tuple[DataFrame, DataFrame]:
    """``incremental_batch`` of the tables in ``folder``, built once and stored."""
    batch, replaced = incremental_batch(*_inputs(spark, folder), load_id, root)
    return materialize_table(batch, new_output_dir(spark, "fact-batch")), replaced


def snapshot_as_of(archive_files: DataFrame, admissions_raw: DataFrame, load_id: int) -> DataFrame:
    """Records of each path's latest version landed up to run ``load_id``, each record once."""
    versions = L.listing_as_of(archive_files, load_id).select("file_id", "path", "load_id")
    # Rows sharing (file_id, SEQUENCIA) are copies, so distinct() over the projection removes
    # exactly the repeats, as a hash aggregate over the six columns shown.
    return (admissions_raw.select("file_id", "SEQUENCIA", "N_AIH", "VAL_TOT")
            .join(versions, "file_id")
            .select("path", "load_id", "file_id", "SEQUENCIA", "N_AIH", "VAL_TOT").distinct())


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables in a folder.

def _inputs(spark, folder):
    return (read_table(spark, folder, "archive_files"), read_table(spark, folder, "admissions_raw"),
            read_table(spark, folder, "municipalities"))


def materialize_table_job(spark: SparkSession, folder: str, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Rebuild the fact in full over a target that holds an older state of it."""
    files, raw, muni = _inputs(spark, folder)
    target = new_output_dir(spark, "fact-table")
    older = L.listing_as_of(files, DEFAULT_SPLIT_LOAD)
    older_files = files.join(older.select("file_id"), "file_id", "left_semi")
    materialize_table(fact_for_listing(older_files, raw, muni, root), target)
    return materialize_table(fact_for_listing(files, raw, muni, root), target)


def materialize_incremental_job(spark: SparkSession, folder: str, load_id: int = DEFAULT_SPLIT_LOAD,
                                root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """The fact as of run ``load_id``, then the archives landed later applied twice."""
    files, raw, muni = _inputs(spark, folder)
    base = new_output_dir(spark, "fact-base")
    upto = files.filter(F.col("load_id") <= load_id)
    materialize_table(fact_for_listing(upto, raw, muni, root), base)
    batch, replaced = landed_batch(spark, folder, load_id, root)
    once = new_output_dir(spark, "fact-applied")
    apply_incremental(spark, base, batch, replaced, once)
    twice = new_output_dir(spark, "fact-replayed")
    return apply_incremental(spark, once, batch, replaced, twice)


def snapshot_as_of_job(spark: SparkSession, folder: str, load_id: int) -> DataFrame:
    return snapshot_as_of(read_table(spark, folder, "archive_files"),
                          read_table(spark, folder, "admissions_raw"), load_id)


SNAPSHOT_AS_OF_SQL = """
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY load_id DESC, file_id DESC) AS rn
    FROM archive_files WHERE load_id <= 66) WHERE rn = 1
),
r AS (
  SELECT v.path, v.load_id, a.file_id, a.SEQUENCIA, a.N_AIH, a.VAL_TOT,
         row_number() OVER (PARTITION BY a.file_id, a.SEQUENCIA) AS rn
  FROM admissions_raw a JOIN v USING (file_id)
)
SELECT path, load_id, file_id, SEQUENCIA, N_AIH, VAL_TOT FROM r WHERE rn = 1"""
