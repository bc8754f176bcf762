"""Deaths from the mortality system (SIM) archives that land beside the admission archives.

Death-certificate records use the seven-column layout: CODIGO holds the underlying cause as an
ICD-10 code, UF the state and ANO the year. Repeated deliveries of a record are removed on
(file_id, REGISTRO) with a hash aggregate over the narrow projection used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions import cleaning as c
from respira.operators.silver import DEFAULT_LANDING_ROOT
from respira.sources.listing import listed_archives
from respira.sources.tables import read_table


def death_year(ano) -> F.Column:
    """The record's year: four digits as written, two digits with the century pivot at 50."""
    t = F.trim(ano)
    yy = t.try_cast("int")
    return (F.when(t.rlike("^[0-9]{4}$"), t.cast("int"))
            .when(t.rlike("^[0-9]{2}$"), yy + F.when(yy < 50, F.lit(2000)).otherwise(F.lit(1900))))


def death_records(other_records: DataFrame, archive_files: DataFrame, root: str) -> DataFrame:
    """Records of listed SIM archives, each (file_id, REGISTRO) once, with state, year and the
    cause's ICD-10 category."""
    listed = listed_archives(archive_files, root).filter(F.col("system") == "SIM").select("file_id")
    rows = (other_records.select("file_id", "REGISTRO", "UF", "ANO", "CODIGO")
            .join(listed, "file_id", "left_semi").distinct())
    cause = c.icd_code(F.col("CODIGO"))
    return rows.select("file_id", "REGISTRO",
                       c.trimmed_or_null(F.upper("UF")).alias("uf"),
                       death_year(F.col("ANO")).alias("year"),
                       c.icd_category(cause).alias("cause_category"))


def respiratory_deaths_by_year(deaths: DataFrame) -> DataFrame:
    """Deaths and respiratory-cause deaths (ICD-10 chapter J) per state and year."""
    respiratory = F.coalesce(c.is_respiratory(F.col("cause_category")), F.lit(False))
    agg = deaths.groupBy("uf", "year").agg(F.count("*").alias("deaths"),
                                           F.count_if(respiratory).alias("respiratory_deaths"))
    return agg.withColumn("respiratory_share",
                          F.col("respiratory_deaths").cast("double") / F.col("deaths").cast("double"))


def respiratory_deaths_by_year_job(spark: SparkSession, folder: str,
                                   root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    deaths = death_records(read_table(spark, folder, "other_records"),
                           read_table(spark, folder, "archive_files"), root)
    return respiratory_deaths_by_year(deaths)


RESPIRATORY_DEATHS_BY_YEAR_SQL = """
WITH listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY load_id DESC, file_id DESC) AS rn
    FROM archive_files) WHERE rn = 1
),
listed AS (
  SELECT file_id FROM listing
  WHERE regexp_matches(path, '^/mnt/landing/dbc/[0-9]{4}/[^/]*$')
    AND (path LIKE '%.dbc' OR path LIKE '%.DBC')
    AND upper(substr(regexp_extract(path, '[^/]*$'), 1, 2)) = 'DO'
),
rows AS (
  SELECT DISTINCT file_id, REGISTRO, UF, ANO, CODIGO FROM other_records
  WHERE file_id IN (SELECT file_id FROM listed)
),
d AS (
  SELECT CASE WHEN trim(upper(UF)) <> '' THEN trim(upper(UF)) END AS uf,
         CASE WHEN regexp_matches(trim(ANO), '^[0-9]{4}$') THEN CAST(trim(ANO) AS INTEGER)
              WHEN regexp_matches(trim(ANO), '^[0-9]{2}$')
              THEN CAST(trim(ANO) AS INTEGER) + CASE WHEN CAST(trim(ANO) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
         END AS year,
         CASE WHEN regexp_matches(regexp_replace(upper(CODIGO), '[^A-Z0-9]', '', 'g'), '^[A-Z][0-9]{2,3}$')
              THEN substr(regexp_replace(upper(CODIGO), '[^A-Z0-9]', '', 'g'), 1, 3) END AS cause_category
  FROM rows
)
SELECT uf, year, CAST(count(*) AS BIGINT) AS deaths,
       CAST(count(*) FILTER (WHERE cause_category LIKE 'J%') AS BIGINT) AS respiratory_deaths,
       CAST(count(*) FILTER (WHERE cause_category LIKE 'J%') AS DOUBLE) / count(*) AS respiratory_share
FROM d GROUP BY 1, 2"""
