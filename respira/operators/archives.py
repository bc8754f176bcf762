"""Reports over the archive listing: name parsing, manifests, year batches and gaps.

The listing is small next to the records (a few archives per million records), but it still
grows with the lake, so every report is a narrow projection plus one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions import names
from respira.operators.silver import DEFAULT_LANDING_ROOT
from respira.sources import listing as L
from respira.sources.tables import read_table

# Default raw-layer root of the download job and default lake base of converted files.
DEFAULT_RAW_ROOT = "src/dados_sih"
DEFAULT_LAKE_BASE = "raw"
# The 27 federative units (26 states and the Federal District), by their two-letter codes.
STATES = ("AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
          "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO")
STUDY_YEARS = (2015, 2024)


def _files(spark, folder):
    return read_table(spark, folder, "archive_files")


def _every_version(spark, folder):
    return L.with_name_parts(_files(spark, folder))


def file_name_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _every_version(spark, folder).select("file_id", "file_name", "upper_name", "source_stem")


def classify_system_job(spark: SparkSession, folder: str) -> DataFrame:
    return _every_version(spark, folder).select("file_id", "system", "type")


def file_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return _every_version(spark, folder).select("file_id", "state")


def file_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return _every_version(spark, folder).select("file_id", "year")


def file_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return _every_version(spark, folder).select("file_id", "month")


def landing_path_job(spark: SparkSession, folder: str, root: str = DEFAULT_RAW_ROOT) -> DataFrame:
    return _every_version(spark, folder).select(
        "file_id", names.landing_path(root, F.col("file_name")).alias("landing_path"))


def lake_key_job(spark: SparkSession, folder: str, base: str = DEFAULT_LAKE_BASE) -> DataFrame:
    return _every_version(spark, folder).select(
        "file_id", names.lake_key(base, F.col("system"), F.col("dir_year"),
                                  F.col("source_stem")).alias("lake_key"))


def file_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.file_manifest(_files(spark, folder))


def year_discovery_job(spark: SparkSession, folder: str,
                       root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    return L.year_discovery(_files(spark, folder), root)


def filter_extension_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.filter_extension(_files(spark, folder))


def select_files_job(spark: SparkSession, folder: str, file_type: str = "RD", state: str = "MA",
                     yy: str = "25") -> DataFrame:
    return L.select_files(_files(spark, folder), file_type, state, yy).select("file_id", "file_name")


def count_files(archive_files: DataFrame, root: str) -> DataFrame:
    """Listed archives per year folder; folders holding no listed archive count 0."""
    years = L.year_discovery(archive_files, root).select("dir_year")
    counts = (L.listed_archives(archive_files, root).groupBy("dir_year")
              .agg(F.count("*").alias("files")))
    return (years.join(counts, "dir_year", "left")
            .select("dir_year", F.coalesce("files", F.lit(0)).cast("bigint").alias("files")))


def count_files_job(spark: SparkSession, folder: str, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    return count_files(_files(spark, folder), root)


def files_by_system(archive_files: DataFrame) -> DataFrame:
    """Landed archives and bytes per (system, state, name year)."""
    listing = L.with_name_parts(L.current_listing(archive_files))
    return (listing.filter(L.any_case_archive(F.col("file_name")))
            .groupBy("system", "state", "year")
            .agg(F.count("*").alias("files"), F.sum("length").cast("bigint").alias("bytes")))


def files_by_system_job(spark: SparkSession, folder: str) -> DataFrame:
    return files_by_system(_files(spark, folder))


def expected_monthly_archives(spark: SparkSession, states=STATES, years=STUDY_YEARS,
                              file_type: str = "RD") -> DataFrame:
    """One row per (state, year, month) whose monthly archive should exist, with its name.
    The calendar is generated from the parameters by exploding sequences (states x years x 12
    rows), independent of the data volume."""
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(s) for s in states])).alias("uf"))
            .select("uf", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"))
            .select("uf", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    expected_name = F.concat(F.lit(file_type), F.col("uf"),
                             F.lpad((F.col("year") % 100).cast("string"), 2, "0"),
                             F.lpad(F.col("month").cast("string"), 2, "0"), F.lit(".DBC"))
    return grid.select("uf", F.col("year").cast("int").alias("year"),
                       F.col("month").cast("int").alias("month"), expected_name.alias("upper_name"))


def missing_monthly_files(spark: SparkSession, archive_files: DataFrame, states=STATES,
                          years=STUDY_YEARS) -> DataFrame:
    """Expected monthly admission archives that have not landed, or landed empty, anywhere."""
    present = (L.with_name_parts(L.current_listing(archive_files))
               .filter(F.col("length") > 0).select("upper_name"))
    return (expected_monthly_archives(spark, states, years)
            .join(present, "upper_name", "left_anti")
            .select("uf", "year", "month"))


def missing_monthly_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_monthly_files(spark, _files(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_NAMED_ALL = """
WITH named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name, upper(regexp_extract(path, '[^/]*$')) AS upper_name,
         regexp_replace(regexp_extract(path, '[^/]*$'), '\\.[^.]*$', '') AS source_stem,
         regexp_extract(regexp_extract(path, '^(.*)/[^/]*$', 1), '[^/]*$') AS dir_year
  FROM archive_files
),
parsed AS (
  SELECT *,
    CASE WHEN substr(upper_name, 1, 2) IN ('RD', 'ER', 'RJ', 'SP', 'CH') THEN 'SIH'
         WHEN substr(upper_name, 1, 2) = 'DO' THEN 'SIM' WHEN substr(upper_name, 1, 2) = 'DN' THEN 'SINASC'
         WHEN substr(upper_name, 1, 2) = 'PA' THEN 'SIA' END AS system,
    CASE WHEN substr(upper_name, 1, 2) IN ('RD', 'ER', 'RJ', 'SP', 'CH', 'DO', 'DN', 'PA')
         THEN substr(upper_name, 1, 2) END AS type,
    CASE WHEN length(upper_name) >= 8 THEN substr(upper_name, 3, 2) END AS state,
    CASE WHEN length(upper_name) >= 8 AND regexp_matches(substr(upper_name, 5, 2), '^[0-9]{2}$')
         THEN CAST(substr(upper_name, 5, 2) AS INTEGER)
              + CASE WHEN CAST(substr(upper_name, 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END END AS year,
    CASE WHEN length(upper_name) >= 8 AND regexp_matches(substr(upper_name, 7, 2), '^[0-9]{2}$')
         THEN CAST(substr(upper_name, 7, 2) AS INTEGER) END AS month
  FROM named
)"""

_CURRENT = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY load_id DESC, file_id DESC) AS rn
    FROM archive_files) WHERE rn = 1
),
named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name, upper(regexp_extract(path, '[^/]*$')) AS upper_name,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory
  FROM cur
)"""

FILE_NAME_PARTS_SQL = _NAMED_ALL + "\nSELECT file_id, file_name, upper_name, source_stem FROM parsed"
CLASSIFY_SYSTEM_SQL = _NAMED_ALL + "\nSELECT file_id, system, type FROM parsed"
FILE_STATE_SQL = _NAMED_ALL + "\nSELECT file_id, state FROM parsed"
FILE_YEAR_SQL = _NAMED_ALL + "\nSELECT file_id, CAST(year AS INTEGER) AS year FROM parsed"
FILE_MONTH_SQL = _NAMED_ALL + "\nSELECT file_id, CAST(month AS INTEGER) AS month FROM parsed"
LANDING_PATH_SQL = _NAMED_ALL + """
SELECT file_id, 'src/dados_sih/20' || substr(file_name, 5, 2) || '/' || file_name AS landing_path FROM parsed"""
LAKE_KEY_SQL = _NAMED_ALL + """
SELECT file_id, 'raw/' || lower(coalesce(system, 'unknown')) || '/' || dir_year || '/' || source_stem
       || '.parquet' AS lake_key FROM parsed"""

FILE_MANIFEST_SQL = _CURRENT + """
SELECT path, directory, file_name, length FROM named
WHERE file_name LIKE '%.dbc' OR file_name LIKE '%.DBC'"""

YEAR_DISCOVERY_SQL = _CURRENT + """
SELECT DISTINCT split_part(substr(path, length('/mnt/landing/dbc/') + 1), '/', 1) AS dir_year,
       '/mnt/landing/dbc/' || split_part(substr(path, length('/mnt/landing/dbc/') + 1), '/', 1) AS year_path
FROM named
WHERE starts_with(path, '/mnt/landing/dbc/')
  AND regexp_matches(substr(path, length('/mnt/landing/dbc/') + 1), '^[0-9]{4}/')"""

FILTER_EXTENSION_SQL = _CURRENT + """
SELECT file_id, file_name FROM named WHERE lower(file_name) LIKE '%.dbc'"""

SELECT_FILES_SQL = _CURRENT + """
SELECT file_id, file_name FROM named
WHERE lower(file_name) LIKE '%.dbc' AND starts_with(file_name, 'RD')
  AND upper(substr(file_name, 3, 2)) = 'MA' AND substr(file_name, 5, 2) = '25'"""

COUNT_FILES_SQL = _CURRENT + """,
years AS (
  SELECT DISTINCT split_part(substr(path, length('/mnt/landing/dbc/') + 1), '/', 1) AS dir_year
  FROM named WHERE starts_with(path, '/mnt/landing/dbc/')
    AND regexp_matches(substr(path, length('/mnt/landing/dbc/') + 1), '^[0-9]{4}/')
),
listed AS (
  SELECT regexp_extract(directory, '[^/]*$') AS dir_year FROM named
  WHERE regexp_matches(path, '^/mnt/landing/dbc/[0-9]{4}/[^/]*$')
    AND (file_name LIKE '%.dbc' OR file_name LIKE '%.DBC')
)
SELECT y.dir_year, CAST(count(l.dir_year) AS BIGINT) AS files
FROM years y LEFT JOIN listed l USING (dir_year) GROUP BY 1"""

FILES_BY_SYSTEM_SQL = _NAMED_ALL.replace(
    "FROM archive_files", """FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY load_id DESC, file_id DESC) AS rn
    FROM archive_files) WHERE rn = 1)""") + """
SELECT system, state, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(length) AS BIGINT) AS bytes
FROM parsed WHERE lower(file_name) LIKE '%.dbc' GROUP BY 1, 2, 3"""

MISSING_MONTHLY_FILES_SQL = _CURRENT + """,
states AS (SELECT unnest(['AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA',
                          'PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO']) AS uf),
grid AS (
  SELECT uf, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
  FROM states, range(2015, 2025) t(y), range(1, 13) u(m)
)
SELECT uf, year, month FROM grid
WHERE 'RD' || uf || lpad(CAST(year % 100 AS VARCHAR), 2, '0') || lpad(CAST(month AS VARCHAR), 2, '0') || '.DBC'
      NOT IN (SELECT upper_name FROM named WHERE length > 0)"""
