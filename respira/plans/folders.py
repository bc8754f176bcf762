"""Ingesting a single folder of archives as one batch, whatever the folder's name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions import names
from respira.operators.audit import record_counts
from respira.operators.bronze import ADMISSION_COLUMNS, GENERIC_COLUMNS, standardize, write_partitioned
from respira.operators.silver import DEFAULT_LANDING_ROOT
from respira.plans.lake import Sources, lake_partitions
from respira.session import new_output_dir
from respira.sources import listing as L

SUMMARY = ("total_files", "processed", "uploaded", "errors", "records")


def folders_with_files(archive_files: DataFrame, root: str) -> DataFrame:
    """Every folder from ``root`` down that holds a current file, directly or further below."""
    root = root.rstrip("/")
    inside = L.current_listing(archive_files).filter(F.col("path").startswith(root + "/"))
    parts = F.split(F.substring("path", len(root) + 2, 1 << 30), "/")
    depth = F.explode(F.sequence(F.lit(0), F.size("parts") - 1))
    below = F.array_join(F.slice("parts", 1, F.col("depth")), "/")
    return (inside.select(parts.alias("parts")).select("parts", depth.alias("depth"))
            .select(F.when(F.col("depth") == 0, F.lit(root)).otherwise(F.concat(F.lit(root + "/"), below))
                    .alias("folder")).distinct())


def ingest_folders(spark: SparkSession, sources: Sources, folders: DataFrame, lake: str) -> DataFrame:
    """Take each folder of ``folders`` as one batch of the archives directly inside it, publish their
    records to ``lake`` by system, batch name and source file, and summarise each batch.

    Folders of the same name share a batch name, and so do archives of the same name in them; their
    records are published together. ``lake``/_errors has one row per archive that has no records."""
    listed = L.with_name_parts(L.current_listing(sources.archive_files))
    batch_files = (listed.filter(L.has_archive_extension(F.col("file_name")))
                   .join(folders.select(F.col("folder").alias("directory")), "directory", "left_semi")
                   .join(record_counts(sources.admissions_raw, sources.other_records), "file_id", "left")
                   .select("file_id", "path", "directory", "dir_year", "source_stem", "system",
                           F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
    target = f"{lake}/_batches"
    batch_files.write.mode("overwrite").parquet(target)
    batch_files = spark.read.parquet(target)

    converted = batch_files.filter("records > 0")
    keys = converted.select("file_id", "dir_year", "source_stem", "system")
    rows = (standardize(sources.admissions_raw.select("file_id", *ADMISSION_COLUMNS))
            .unionByName(standardize(sources.other_records.select("file_id", *GENERIC_COLUMNS)),
                         allowMissingColumns=True))
    write_partitioned(rows.join(keys, "file_id"), lake)
    (batch_files.filter("records = 0").select("file_id", "path", F.lit("no records decoded").alias("error"))
     .write.mode("overwrite").parquet(f"{lake}/_errors"))

    stored = lake_partitions(spark, lake).select(
        F.col("system").alias("lake_system"), "dir_year", "source_stem", F.lit(True).alias("stored"))
    published = (batch_files.withColumn("lake_system", F.coalesce("system", F.lit(names.UNKNOWN_SYSTEM)))
                 .join(stored, ["lake_system", "dir_year", "source_stem"], "left"))
    done = F.col("records") > 0
    per_folder = published.groupBy(F.col("directory").alias("folder")).agg(
        F.count("*").alias("total_files"), F.count_if(done).alias("processed"),
        F.count_if(done & F.col("stored")).alias("uploaded"), F.count_if(~done).alias("errors"),
        F.sum("records").alias("records"))
    return (folders.select("folder").join(per_folder, "folder", "left")
            .select("folder", names.base_name(F.col("folder")).alias("batch"),
                    *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in SUMMARY]))


def ingest_folders_job(spark: SparkSession, folder: str, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Ingest every folder of the landing area, each as a batch of its own."""
    sources = Sources.from_folder(spark, folder)
    return ingest_folders(spark, sources, folders_with_files(sources.archive_files, root),
                          new_output_dir(spark, "folders"))


# Reference SQL (DuckDB dialect).
INGEST_FOLDERS_SQL = """
WITH RECURSIVE listing AS (
  SELECT file_id, path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY load_id DESC, file_id DESC) AS rn
    FROM archive_files) WHERE rn = 1 AND starts_with(path, '/mnt/landing/dbc/')
),
folders AS (
  SELECT DISTINCT directory AS folder FROM listing
  UNION
  SELECT regexp_extract(folder, '^(.*)/[^/]*$', 1) FROM folders WHERE folder <> '/mnt/landing/dbc'
),
counts AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT file_id FROM admissions_raw UNION ALL SELECT file_id FROM other_records) GROUP BY 1
),
files AS (
  SELECT l.directory, c.n FROM listing l LEFT JOIN counts c USING (file_id)
  WHERE l.path LIKE '%.dbc' OR l.path LIKE '%.DBC'
)
SELECT folder, regexp_extract(folder, '[^/]*$') AS batch, count(f.directory) AS total_files,
       count(f.n) AS processed, count(f.n) AS uploaded, count(f.directory) - count(f.n) AS errors,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS records
FROM folders LEFT JOIN files f ON f.directory = folder GROUP BY 1"""
