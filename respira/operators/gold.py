"""Gold layer: a star schema of one admission fact and five dimensions, each with an unknown
member, so every fact key finds exactly one dimension row.

Dimension keys are natural keys (yyyyMMdd dates, codes, 'band|sex'), stable across loads. The
fact keeps one row per Silver admission; its joins are to the bounded municipality lookup
(broadcast behind a row bound) and to nothing else, since the other keys are derived in place.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions.cleaning import AGE_BAND_LABELS, SEX_LABELS, UNKNOWN
from respira.operators.metrics import locality_lookup
from respira.operators.silver import SILVER_SQL, STUDY_END, STUDY_START, silver_from_tables
from respira.session import new_output_dir
from respira.sources.tables import read_table

UNKNOWN_DATE_KEY = -1
FACT_COLUMNS = ["file_id", "SEQUENCIA", "date_key", "municipality_code", "icd_code",
                "procedure_code", "age_sex_key", "cost", "stay_days", "death"]
# Each dimension with its key, and the fact column that refers to it.
DIMENSION_KEYS = {
    "dim_tempo": "date_key",
    "dim_localidade": "municipality_code",
    "dim_doenca": "icd_code",
    "dim_procedimento": "procedure_code",
    "dim_faixa_etaria_sexo": "age_sex_key",
}
FACT_TABLE = "fato_internacao_hospitalar"
# Silver columns the star schema is built from.
FACT_SILVER_COLUMNS = ("admit_date", "municipality_code", "icd_code", "procedure_code",
                       "faixa_etaria", "sexo", "cost", "stay_days", "death")


def date_key(date_col) -> F.Column:
    """yyyyMMdd integer of a date."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


def dim_tempo(spark: SparkSession, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """One row per day of [start, end] plus the unknown member -1."""
    days = (end - start).days + 1
    calendar = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    rows = calendar.select(
        date_key(F.col("date")).alias("date_key"), "date",
        F.year("date").cast("int").alias("year"), F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"), F.date_format("date", "yyyy-MM").alias("period"))
    unknown = spark.createDataFrame(
        [(UNKNOWN_DATE_KEY, None, None, None, None, UNKNOWN)],
        "date_key int, date date, year int, quarter int, month int, period string")
    return rows.unionByName(unknown)


def dim_localidade(municipalities: DataFrame) -> DataFrame:
    """One row per municipality code, whatever spellings the lookup repeats, plus 'unknown'."""
    spark = municipalities.sparkSession
    unknown = spark.createDataFrame([(UNKNOWN,) * 4], "municipality_code string, "
                                    "municipality_name string, uf string, region_name string")
    return locality_lookup(municipalities).unionByName(unknown)


def dim_doenca(silver: DataFrame) -> DataFrame:
    """One row per ICD-10 code seen in the admissions, plus 'unknown'."""
    spark = silver.sparkSession
    codes = (silver.filter(F.col("icd_code").isNotNull()).select("icd_code").distinct()
             .select("icd_code", F.substring("icd_code", 1, 3).alias("icd_category"))
             .withColumn("respiratory", F.col("icd_category").startswith("J")))
    unknown = spark.createDataFrame([(UNKNOWN, UNKNOWN, False)],
                                    "icd_code string, icd_category string, respiratory boolean")
    return codes.unionByName(unknown)


def dim_procedimento(silver: DataFrame) -> DataFrame:
    """One row per procedure code performed, plus 'unknown'."""
    spark = silver.sparkSession
    codes = silver.filter(F.col("procedure_code").isNotNull()).select("procedure_code").distinct()
    return codes.unionByName(spark.createDataFrame([(UNKNOWN,)], "procedure_code string"))


def dim_faixa_etaria_sexo(spark: SparkSession) -> DataFrame:
    """Every (age band, sex) pair; 'unknown|unknown' is the unknown member."""
    rows = [(f"{band}|{sex}", band, sex) for band in AGE_BAND_LABELS for sex in SEX_LABELS]
    return spark.createDataFrame(rows, "age_sex_key string, faixa_etaria string, sexo string")


def fato_internacao_hospitalar(silver: DataFrame, municipalities: DataFrame,
                               start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """The admission fact: one row per Silver row, keys resolved to their unknown member when
    the value is missing or unmatched."""
    known_codes = municipalities.select(F.col("municipality_code").alias("_known_code")).distinct()
    in_range = F.col("admit_date").between(F.lit(start), F.lit(end))
    return (silver.join(known_codes, F.col("municipality_code") == F.col("_known_code"), "left")
            .select(
                "file_id", "SEQUENCIA",
                F.when(in_range, date_key(F.col("admit_date")))
                 .otherwise(F.lit(UNKNOWN_DATE_KEY)).alias("date_key"),
                F.coalesce(F.col("_known_code"), F.lit(UNKNOWN)).alias("municipality_code"),
                F.coalesce(F.col("icd_code"), F.lit(UNKNOWN)).alias("icd_code"),
                F.coalesce(F.col("procedure_code"), F.lit(UNKNOWN)).alias("procedure_code"),
                F.concat_ws("|", "faixa_etaria", "sexo").alias("age_sex_key"),
                "cost", "stay_days", "death"))


def enrich_locality(silver: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Silver rows with municipality name, state and region of residence; unmatched rows stay."""
    return silver.join(locality_lookup(municipalities), "municipality_code", "left")


def enrich_time(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Silver rows with calendar attributes of the admission date; dates outside the calendar
    keep their key and get null attributes."""
    days = (calendar.filter(F.col("date_key") != UNKNOWN_DATE_KEY)
            .select("date_key", "year", "quarter", "month", "period"))
    return (silver.withColumn("date_key", date_key(F.col("admit_date")))
            .join(days, "date_key", "left"))


def star_schema(spark: SparkSession, silver: DataFrame, municipalities: DataFrame) -> dict:
    """The fact and its five dimensions, keyed by table name."""
    return {
        FACT_TABLE: fato_internacao_hospitalar(silver, municipalities),
        "dim_tempo": dim_tempo(spark),
        "dim_localidade": dim_localidade(municipalities),
        "dim_doenca": dim_doenca(silver),
        "dim_procedimento": dim_procedimento(silver),
        "dim_faixa_etaria_sexo": dim_faixa_etaria_sexo(spark),
    }


def write_star_schema(tables: dict, target: str) -> dict:
    """Write each table under ``target``/<name> (replacing it) and return paths by name."""
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{target}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def orphan_keys(fact: DataFrame, dimensions: dict) -> DataFrame:
    """Fact keys that match no dimension row, one row per (dimension, key value). All keys are taken
    from one scan of the fact."""
    used = (fact.select(*[F.col(key).cast("string").alias(name) for name, key in DIMENSION_KEYS.items()])
            .unpivot([], list(DIMENSION_KEYS), "dimension", "key").distinct())
    known = reduce(DataFrame.unionByName, [
        dimensions[name].select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key"))
        for name, key in DIMENSION_KEYS.items()])
    return used.join(known, ["dimension", "key"], "left_anti")


def gate_report(tables: dict) -> DataFrame:
    """Unique, not-null and accepted-values tests over a star schema: one row per test with its
    failure count (duplicated key values, null rows, rows outside the list)."""
    from respira.functions.cleaning import AGE_BAND_LABELS as BANDS

    parts = []
    for name, key in DIMENSION_KEYS.items():
        dups = (tables[name].filter(F.col(key).isNotNull()).groupBy(key).count()
                .filter(F.col("count") > 1))
        parts.append(dups.agg(F.count("*").alias("failures"))
                     .select(F.lit("unique").alias("test"), F.lit(name).alias("table_name"),
                             F.lit(key).alias("column_name"), "failures"))
    fact = tables[FACT_TABLE]
    nulls = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in DIMENSION_KEYS.values()])
    parts.append(nulls.unpivot([], list(DIMENSION_KEYS.values()), "column_name", "failures")
                 .select(F.lit("not_null").alias("test"), F.lit(FACT_TABLE).alias("table_name"),
                         "column_name", "failures"))
    pairs = tables["dim_faixa_etaria_sexo"]
    outside = pairs.agg(
        F.count_if(F.col("sexo").isNotNull() & ~F.col("sexo").isin(list(SEX_LABELS))).alias("sexo"),
        F.count_if(F.col("faixa_etaria").isNotNull()
                   & ~F.col("faixa_etaria").isin(list(BANDS))).alias("faixa_etaria"))
    parts.append(outside.unpivot([], ["sexo", "faixa_etaria"], "column_name", "failures")
                 .select(F.lit("accepted_values").alias("test"),
                         F.lit("dim_faixa_etaria_sexo").alias("table_name"), "column_name", "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("failures", F.col("failures").cast("bigint"))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables in a folder.

def _silver(spark, folder):
    return silver_from_tables(spark, folder, columns=FACT_SILVER_COLUMNS)


def _muni(spark, folder):
    return read_table(spark, folder, "municipalities")


def fato_internacao_hospitalar_job(spark: SparkSession, folder: str) -> DataFrame:
    return fato_internacao_hospitalar(_silver(spark, folder), _muni(spark, folder))


def dim_localidade_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_localidade(_muni(spark, folder))


def dim_doenca_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_doenca(_silver(spark, folder))


def dim_procedimento_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_procedimento(_silver(spark, folder))


def enrich_locality_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_locality(_silver(spark, folder), _muni(spark, folder)).select(
        "file_id", "SEQUENCIA", "municipality_code", "municipality_name", "uf", "region_name")


def enrich_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_time(_silver(spark, folder), dim_tempo(spark)).select(
        "file_id", "SEQUENCIA", "date_key", "year", "quarter", "month", "period")


def build_gold(spark: SparkSession, folder: str) -> tuple[dict, str]:
    """Build and write the star schema under a new folder; return tables read back and the folder.

    The fact and the disease and procedure dimensions all read Silver. Silver's columns for the
    star schema are written once to the run's folder and read back, so the raw admissions are
    scanned and de-duplicated once rather than once per table."""
    target = new_output_dir(spark, "gold")
    staged = f"{target}/_silver"
    _silver(spark, folder).write.mode("overwrite").parquet(staged)
    tables = star_schema(spark, spark.read.parquet(staged), _muni(spark, folder))
    paths = write_star_schema(tables, target)
    return {name: spark.read.parquet(p) for name, p in paths.items()}, target


def dim_tempo_job(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension as written by a Gold build over the tables in ``folder``."""
    tables, _ = build_gold(spark, folder)
    return tables["dim_tempo"]


def dim_faixa_etaria_sexo_job(spark: SparkSession, folder: str) -> DataFrame:
    """The age band and sex dimension as written by a Gold build over the tables in ``folder``."""
    tables, _ = build_gold(spark, folder)
    return tables["dim_faixa_etaria_sexo"]


def gold_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact and five dimensions, refuse a schema with orphan fact keys, and return the
    fact as stored."""
    tables, _ = build_gold(spark, folder)
    dims = {n: tables[n] for n in DIMENSION_KEYS}
    orphans = orphan_keys(tables[FACT_TABLE], dims).limit(5).collect()
    if orphans:
        raise ValueError(f"fact keys without a dimension row: {orphans}")
    return tables[FACT_TABLE]


def gold_quality_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gate over freshly written Gold tables; a failing test fails the load."""
    from respira.operators.quality import enforce

    tables, target = build_gold(spark, folder)
    # Stored once, so checking the report and returning it do not each recompute the tests.
    gate_report(tables).write.mode("overwrite").parquet(f"{target}/_gate")
    report = spark.read.parquet(f"{target}/_gate")
    enforce(report)
    return report


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_LOC = """
loc AS (
  SELECT municipality_code, min(municipality_name) AS municipality_name, min(uf) AS uf,
         min(region_name) AS region_name
  FROM municipalities GROUP BY municipality_code
)"""

_GOLD = "WITH " + SILVER_SQL + ",\n" + _LOC + """,
known AS (SELECT DISTINCT municipality_code FROM municipalities),
fact AS (
  SELECT s.file_id, s.SEQUENCIA,
         CASE WHEN s.admit_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
              THEN CAST(strftime(s.admit_date, '%Y%m%d') AS INTEGER) ELSE -1 END AS date_key,
         coalesce(k.municipality_code, 'unknown') AS municipality_code,
         coalesce(s.icd_code, 'unknown') AS icd_code,
         coalesce(s.procedure_code, 'unknown') AS procedure_code,
         s.faixa_etaria || '|' || s.sexo AS age_sex_key, s.cost, s.stay_days, s.death
  FROM silver s LEFT JOIN known k ON s.municipality_code = k.municipality_code
),
dim_tempo AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key FROM (
    SELECT CAST(generate_series AS DATE) AS d
    FROM generate_series(DATE '2015-01-01', DATE '2024-12-31', INTERVAL 1 DAY))
  UNION ALL SELECT -1
),
dim_localidade AS (
  SELECT municipality_code FROM loc UNION ALL SELECT 'unknown'
),
dim_doenca AS (
  SELECT DISTINCT icd_code FROM silver WHERE icd_code IS NOT NULL UNION ALL SELECT 'unknown'
),
dim_procedimento AS (
  SELECT DISTINCT procedure_code FROM silver WHERE procedure_code IS NOT NULL UNION ALL SELECT 'unknown'
),
bands AS (SELECT unnest(['0-4', '5-14', '15-19', '20-39', '40-59', '60-79', '80+', 'unknown']) AS faixa_etaria),
sexes AS (SELECT unnest(['M', 'F', 'unknown']) AS sexo),
dim_faixa_etaria_sexo AS (
  SELECT faixa_etaria || '|' || sexo AS age_sex_key, faixa_etaria, sexo FROM bands, sexes
)"""

FATO_INTERNACAO_HOSPITALAR_SQL = _GOLD + """
SELECT file_id, SEQUENCIA, date_key, municipality_code, icd_code, procedure_code, age_sex_key,
       cost, stay_days, death
FROM fact"""

GOLD_STAR_SCHEMA_SQL = FATO_INTERNACAO_HOSPITALAR_SQL

DIM_LOCALIDADE_SQL = "WITH " + _LOC + """
SELECT municipality_code, municipality_name, uf, region_name FROM loc
UNION ALL SELECT 'unknown', 'unknown', 'unknown', 'unknown'"""

DIM_DOENCA_SQL = "WITH " + SILVER_SQL + """
SELECT DISTINCT icd_code, substr(icd_code, 1, 3) AS icd_category, substr(icd_code, 1, 1) = 'J' AS respiratory
FROM silver WHERE icd_code IS NOT NULL
UNION ALL SELECT 'unknown', 'unknown', false"""

DIM_PROCEDIMENTO_SQL = "WITH " + SILVER_SQL + """
SELECT DISTINCT procedure_code FROM silver WHERE procedure_code IS NOT NULL
UNION ALL SELECT 'unknown'"""

ENRICH_LOCALITY_SQL = "WITH " + SILVER_SQL + ",\n" + _LOC + """
SELECT s.file_id, s.SEQUENCIA, s.municipality_code, l.municipality_name, l.uf, l.region_name
FROM silver s LEFT JOIN loc l USING (municipality_code)"""

ENRICH_TIME_SQL = "WITH " + SILVER_SQL + """
SELECT file_id, SEQUENCIA, CAST(strftime(admit_date, '%Y%m%d') AS INTEGER) AS date_key,
       CASE WHEN r THEN CAST(year(admit_date) AS INTEGER) END AS year,
       CASE WHEN r THEN CAST(quarter(admit_date) AS INTEGER) END AS quarter,
       CASE WHEN r THEN CAST(month(admit_date) AS INTEGER) END AS month,
       CASE WHEN r THEN strftime(admit_date, '%Y-%m') END AS period
FROM (SELECT *, admit_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31' AS r FROM silver)"""

GOLD_QUALITY_GATE_SQL = _GOLD + """
SELECT 'unique' AS test, 'dim_tempo' AS table_name, 'date_key' AS column_name,
       CAST((SELECT count(*) FROM (SELECT date_key FROM dim_tempo GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'unique', 'dim_localidade', 'municipality_code',
       (SELECT count(*) FROM (SELECT municipality_code FROM dim_localidade GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'unique', 'dim_doenca', 'icd_code',
       (SELECT count(*) FROM (SELECT icd_code FROM dim_doenca GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'unique', 'dim_procedimento', 'procedure_code',
       (SELECT count(*) FROM (SELECT procedure_code FROM dim_procedimento GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'unique', 'dim_faixa_etaria_sexo', 'age_sex_key',
       (SELECT count(*) FROM (SELECT age_sex_key FROM dim_faixa_etaria_sexo GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'not_null', 'fato_internacao_hospitalar', 'date_key', (SELECT count(*) FROM fact WHERE date_key IS NULL)
UNION ALL SELECT 'not_null', 'fato_internacao_hospitalar', 'municipality_code',
       (SELECT count(*) FROM fact WHERE municipality_code IS NULL)
UNION ALL SELECT 'not_null', 'fato_internacao_hospitalar', 'icd_code', (SELECT count(*) FROM fact WHERE icd_code IS NULL)
UNION ALL SELECT 'not_null', 'fato_internacao_hospitalar', 'procedure_code',
       (SELECT count(*) FROM fact WHERE procedure_code IS NULL)
UNION ALL SELECT 'not_null', 'fato_internacao_hospitalar', 'age_sex_key',
       (SELECT count(*) FROM fact WHERE age_sex_key IS NULL)
UNION ALL SELECT 'accepted_values', 'dim_faixa_etaria_sexo', 'sexo',
       (SELECT count(*) FROM dim_faixa_etaria_sexo WHERE sexo NOT IN ('M', 'F', 'unknown'))
UNION ALL SELECT 'accepted_values', 'dim_faixa_etaria_sexo', 'faixa_etaria',
       (SELECT count(*) FROM dim_faixa_etaria_sexo
        WHERE faixa_etaria NOT IN ('0-4', '5-14', '15-19', '20-39', '40-59', '60-79', '80+', 'unknown'))"""

DIM_TEMPO_SQL = """
WITH days AS (
  SELECT CAST(generate_series AS DATE) AS d
  FROM generate_series(DATE '2015-01-01', DATE '2024-12-31', INTERVAL 1 DAY)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%Y-%m') AS period
FROM days
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, 'unknown'"""

DIM_FAIXA_ETARIA_SEXO_SQL = """
WITH bands AS (SELECT unnest(['0-4', '5-14', '15-19', '20-39', '40-59', '60-79', '80+', 'unknown']) AS faixa_etaria),
sexes AS (SELECT unnest(['M', 'F', 'unknown']) AS sexo)
SELECT faixa_etaria || '|' || sexo AS age_sex_key, faixa_etaria, sexo FROM bands, sexes"""
