"""Silver layer: current admissions, typed, cleaned and enriched with diagnosis, age band and sex.

Current admissions are the decoded records of listed archives, each (file_id, SEQUENCIA) once.
The listing side is tiny next to the records, so the semi-join is planned as a broadcast when
the listing's size allows and as a shuffle join otherwise; the de-duplication shuffles only the
columns a caller uses, since Catalyst prunes the rest before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions import cleaning as c
from respira.session import case_sensitive_session, new_output_dir
from respira.sources.listing import listed_archives
from respira.sources.tables import read_table

DEFAULT_LANDING_ROOT = "/mnt/landing/dbc"
STUDY_START = dt.date(2015, 1, 1)
STUDY_END = dt.date(2024, 12, 31)
RECORD_KEY = ["file_id", "SEQUENCIA"]

SILVER_COLUMNS = ["file_id", "SEQUENCIA", "ARQUIVO_ORIGEM", "admit_date", "discharge_date",
                  "stay_days", "cost", "death", "icd_code", "icd_category", "respiratory",
                  "faixa_etaria", "sexo", "municipality_code", "procedure_code"]


# Raw columns each Silver column is computed from.
SILVER_INPUTS = {
    "ARQUIVO_ORIGEM": ("ARQUIVO_ORIGEM",),
    "admit_date": ("DT_INTER",),
    "discharge_date": ("DT_SAIDA",),
    "stay_days": ("DIAS_PERM",),
    "cost": ("VAL_TOT",),
    "death": ("MORTE",),
    "icd_code": ("DIAG_PRINC",),
    "icd_category": ("DIAG_PRINC",),
    "respiratory": ("DIAG_PRINC",),
    "faixa_etaria": ("IDADE", "COD_IDADE"),
    "sexo": ("SEXO",),
    "municipality_code": ("MUNIC_RES",),
    "procedure_code": ("PROC_REA",),
    "hospital_municipality": ("MUNIC_MOV",),
    "N_AIH": ("N_AIH",),
    "ANO_CMPT": ("ANO_CMPT",),
    "MES_CMPT": ("MES_CMPT",),
    "stays_on": ("COBRANCA",),
}
FULL_SILVER = tuple(SILVER_INPUTS)


def raw_inputs(columns) -> list[str]:
    """Raw columns needed to compute the given Silver columns."""
    return sorted({raw for name in columns for raw in SILVER_INPUTS[name]})


def current_admissions(admissions_raw: DataFrame, listed: DataFrame, columns=None) -> DataFrame:
    """Records of listed archives, each (file_id, SEQUENCIA) once.

    With ``columns`` (raw column names), only those and the key are kept and the repeats are
    removed with ``distinct()``: rows sharing a key are exact copies, so this equals keying on
    (file_id, SEQUENCIA), while letting the de-duplication run as a hash aggregate that shuffles
    only the columns a report needs. Without it every column is kept (``dropDuplicates``).
    """
    records = admissions_raw.join(listed.select("file_id"), "file_id", "left_semi")
    if columns is None:
        return records.dropDuplicates(RECORD_KEY)
    return records.select(*RECORD_KEY, *columns).distinct()


def silver_types(records: DataFrame) -> DataFrame:
    """Typed fields: dates, whole stay days, cost in cents and the death flag, invalid as null."""
    return records.select(
        "file_id", "SEQUENCIA",
        c.yyyymmdd_date(F.col("NASC")).alias("birth_date"),
        c.yyyymmdd_date(F.col("DT_INTER")).alias("admit_date"),
        c.yyyymmdd_date(F.col("DT_SAIDA")).alias("discharge_date"),
        c.whole_number(F.col("DIAS_PERM")).alias("stay_days"),
        c.money(F.col("VAL_TOT")).alias("cost"),
        c.death_flag(F.col("MORTE")).alias("death"),
    )


def _silver_expressions() -> dict:
    code = c.icd_code(F.col("DIAG_PRINC"))
    category = c.icd_category(code)
    return {
        "ARQUIVO_ORIGEM": F.col("ARQUIVO_ORIGEM"),
        "admit_date": c.yyyymmdd_date(F.col("DT_INTER")),
        "discharge_date": c.yyyymmdd_date(F.col("DT_SAIDA")),
        "stay_days": c.whole_number(F.col("DIAS_PERM")),
        "cost": c.money(F.col("VAL_TOT")),
        "death": c.death_flag(F.col("MORTE")),
        "icd_code": code,
        "icd_category": category,
        "respiratory": F.coalesce(c.is_respiratory(category), F.lit(False)),
        "faixa_etaria": c.age_band(F.col("IDADE"), F.col("COD_IDADE")),
        "sexo": c.decode_sex(F.col("SEXO")),
        "municipality_code": c.trimmed_or_null(F.col("MUNIC_RES")),
        "procedure_code": c.trimmed_or_null(F.col("PROC_REA")),
        "hospital_municipality": c.trimmed_or_null(F.col("MUNIC_MOV")),
        "N_AIH": F.col("N_AIH"),
        "ANO_CMPT": F.col("ANO_CMPT"),
        "MES_CMPT": F.col("MES_CMPT"),
        # Billing reasons 20 to 29: the account is closed, but the patient stays in hospital.
        "stays_on": F.trim("COBRANCA").startswith("2"),
    }


def silver_admissions(current: DataFrame, columns=FULL_SILVER) -> DataFrame:
    """The Silver table (or the listed Silver columns of it). Rows with bad values are kept,
    with those values null. Besides the published columns it carries N_AIH and the billing
    month, which volume and lag reports need."""
    exprs = _silver_expressions()
    return current.select(*RECORD_KEY, *[exprs[name].alias(name) for name in columns])


def study_admissions(silver: DataFrame, start: dt.date = STUDY_START,
                     end: dt.date = STUDY_END) -> DataFrame:
    """Admissions of the study period by admission date; null dates fall out."""
    return silver.filter(F.col("admit_date").between(F.lit(start), F.lit(end)))


def filter_respiratory(silver: DataFrame) -> DataFrame:
    """Admissions with a principal diagnosis in ICD-10 chapter J."""
    return silver.filter(c.is_respiratory(F.col("icd_category")))


def silver_from_tables(spark: SparkSession, folder: str, root: str = DEFAULT_LANDING_ROOT,
                       columns=FULL_SILVER) -> DataFrame:
    """Silver admissions (the given columns and the key) built from the raw tables in ``folder``."""
    listed = listed_archives(read_table(spark, folder, "archive_files"), root)
    current = current_admissions(read_table(spark, folder, "admissions_raw"), listed,
                                 raw_inputs(columns))
    return silver_admissions(current, columns)


def study_from_tables(spark: SparkSession, folder: str, root: str = DEFAULT_LANDING_ROOT,
                      columns=FULL_SILVER) -> DataFrame:
    columns = tuple(columns) if "admit_date" in columns else ("admit_date",) + tuple(columns)
    return study_admissions(silver_from_tables(spark, folder, root, columns))


def write_silver(silver: DataFrame, target: str) -> None:
    """Write the Silver table partitioned by admission year (rows without a readable date go to
    the null partition), so reports over some years read only those partitions."""
    (silver.withColumn("admit_year", F.year("admit_date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("admit_year").parquet(target))


def read_silver(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("admit_year")


def silver_admissions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver admissions, write the table and return the published columns as stored."""
    target = new_output_dir(spark, "silver")
    write_silver(silver_from_tables(spark, folder).select(*SILVER_COLUMNS), target)
    return read_silver(spark, target).select(*SILVER_COLUMNS)


def silver_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every raw admission record, repeats kept."""
    return silver_types(read_table(spark, folder, "admissions_raw"))


def filter_respiratory_job(spark: SparkSession, folder: str) -> DataFrame:
    return (filter_respiratory(silver_from_tables(spark, folder, columns=("icd_code", "icd_category")))
            .select("file_id", "SEQUENCIA", "icd_code", "icd_category"))


def filter_study_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return study_from_tables(spark, folder, columns=("admit_date",)).select(
        "file_id", "SEQUENCIA", "admit_date")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating the same rows, used by the tests as an independent
# check. The fragments below are shared by the reference SQL of the downstream reports.

NUMBER_SQL = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def strip_sql(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def number_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {NUMBER_SQL}) THEN try_cast({strip_sql(x)} AS DOUBLE) END"


def date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{8}}$') "
            f"THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END")


def whole_sql(x: str) -> str:
    d = number_sql(x)
    return f"CASE WHEN ({d}) = floor({d}) THEN CAST({d} AS BIGINT) END"


def money_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {NUMBER_SQL}) THEN try_cast(try_cast("
            f"{strip_sql(x)} AS DECIMAL(38,2)) AS DECIMAL(14,2)) END")


def icd_sql(x: str) -> str:
    code = f"regexp_replace(upper({x}), '[^A-Z0-9]', '', 'g')"
    return f"CASE WHEN regexp_matches({code}, '^[A-Z][0-9]{{2,3}}$') THEN {code} END"


def age_band_sql(age: str, unit: str) -> str:
    value = f"CASE WHEN regexp_matches(trim({age}), '^[0-9]+$') THEN try_cast(trim({age}) AS BIGINT) END"
    years = (f"CASE WHEN ({value}) IS NULL THEN NULL WHEN trim({unit}) = '4' THEN ({value}) "
             f"WHEN trim({unit}) IN ('2', '3') THEN 0 WHEN trim({unit}) = '5' THEN ({value}) + 100 END")
    return (f"CASE WHEN ({years}) IS NULL THEN 'unknown' WHEN ({years}) < 5 THEN '0-4' "
            f"WHEN ({years}) < 15 THEN '5-14' WHEN ({years}) < 20 THEN '15-19' "
            f"WHEN ({years}) < 40 THEN '20-39' WHEN ({years}) < 60 THEN '40-59' "
            f"WHEN ({years}) < 80 THEN '60-79' ELSE '80+' END")


def sex_sql(x: str) -> str:
    return f"CASE trim({x}) WHEN '1' THEN 'M' WHEN '2' THEN 'F' WHEN '3' THEN 'F' ELSE 'unknown' END"


def trimmed_sql(x: str) -> str:
    return f"CASE WHEN trim({x}) <> '' THEN trim({x}) END"


LISTING_SQL = """
listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY load_id DESC, file_id DESC) AS rn
    FROM archive_files) WHERE rn = 1
),
named AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory,
         regexp_extract(path, '[^/]*$') AS file_name,
         upper(regexp_extract(path, '[^/]*$')) AS upper_name,
         regexp_replace(regexp_extract(path, '[^/]*$'), '\\.[^.]*$', '') AS source_stem,
         regexp_extract(regexp_extract(path, '^(.*)/[^/]*$', 1), '[^/]*$') AS dir_year
  FROM listing
),
listed AS (
  SELECT * FROM named
  WHERE regexp_matches(path, '^/mnt/landing/dbc/[0-9]{4}/[^/]*$')
    AND (file_name LIKE '%.dbc' OR file_name LIKE '%.DBC')
)"""

CURRENT_SQL = LISTING_SQL + """,
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.file_id, a.SEQUENCIA) AS rn
    FROM admissions_raw a WHERE a.file_id IN (SELECT file_id FROM listed)) WHERE rn = 1
)"""

SILVER_SQL = CURRENT_SQL + f""",
silver0 AS (
  SELECT file_id, SEQUENCIA, ARQUIVO_ORIGEM,
         {date_sql('DT_INTER')} AS admit_date,
         {date_sql('DT_SAIDA')} AS discharge_date,
         {whole_sql('DIAS_PERM')} AS stay_days,
         {money_sql('VAL_TOT')} AS cost,
         CASE MORTE WHEN '1' THEN true WHEN '0' THEN false END AS death,
         {icd_sql('DIAG_PRINC')} AS icd_code,
         {age_band_sql('IDADE', 'COD_IDADE')} AS faixa_etaria,
         {sex_sql('SEXO')} AS sexo,
         {trimmed_sql('MUNIC_RES')} AS municipality_code,
         {trimmed_sql('PROC_REA')} AS procedure_code,
         {trimmed_sql('MUNIC_MOV')} AS hospital_municipality,
         N_AIH, ANO_CMPT, MES_CMPT
  FROM cur
),
silver AS (
  SELECT *, substr(icd_code, 1, 3) AS icd_category,
         coalesce(substr(icd_code, 1, 1) = 'J', false) AS respiratory
  FROM silver0
),
study AS (
  SELECT * FROM silver WHERE admit_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
),
resp AS (
  SELECT * FROM study WHERE icd_category LIKE 'J%'
)"""

SILVER_ADMISSIONS_SQL = "WITH " + SILVER_SQL + """
SELECT file_id, SEQUENCIA, ARQUIVO_ORIGEM, admit_date, discharge_date, stay_days, cost, death,
       icd_code, icd_category, respiratory, faixa_etaria, sexo, municipality_code, procedure_code
FROM silver"""

SILVER_TYPES_SQL = f"""
SELECT file_id, SEQUENCIA, {date_sql('NASC')} AS birth_date, {date_sql('DT_INTER')} AS admit_date,
       {date_sql('DT_SAIDA')} AS discharge_date, {whole_sql('DIAS_PERM')} AS stay_days,
       {money_sql('VAL_TOT')} AS cost,
       CASE MORTE WHEN '1' THEN true WHEN '0' THEN false END AS death
FROM admissions_raw"""

FILTER_RESPIRATORY_SQL = "WITH " + SILVER_SQL + """
SELECT file_id, SEQUENCIA, icd_code, icd_category FROM silver WHERE icd_category LIKE 'J%'"""

FILTER_STUDY_WINDOW_SQL = "WITH " + SILVER_SQL + """
SELECT file_id, SEQUENCIA, admit_date FROM study"""


# ---------------------------------------------------------------------------------------------
# Code lookups: each distinct raw value with its cleaned form, for checking the cleaning rules
# against everything the archives contain.

def age_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (IDADE, COD_IDADE) pair with its age band."""
    return (read_table(spark, folder, "admissions_raw").select("IDADE", "COD_IDADE").distinct()
            .withColumn("faixa_etaria", c.age_band(F.col("IDADE"), F.col("COD_IDADE"))))


def decode_sex_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sex code with its label. The two column names differ only in case, so the result
    belongs to a session that can store them."""
    codes = read_table(case_sensitive_session(spark), folder, "admissions_raw").select("SEXO").distinct()
    return codes.select(F.col("SEXO"), c.decode_sex(F.col("SEXO")).alias("sexo"))


def normalize_icd_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null principal diagnosis with its canonical code and category."""
    raw = (read_table(spark, folder, "admissions_raw").select(F.col("DIAG_PRINC").alias("raw"))
           .filter(F.col("raw").isNotNull()).distinct())
    code = c.icd_code(F.col("raw"))
    return raw.select("raw", code.alias("icd_code"), c.icd_category(code).alias("icd_category"))


AGE_BAND_SQL = f"""
SELECT IDADE, COD_IDADE, {age_band_sql('IDADE', 'COD_IDADE')} AS faixa_etaria
FROM (SELECT DISTINCT IDADE, COD_IDADE FROM admissions_raw)"""

DECODE_SEX_SQL = f"""
SELECT SEXO, {sex_sql('SEXO')} AS sexo FROM (SELECT DISTINCT SEXO FROM admissions_raw)"""

NORMALIZE_ICD_SQL = f"""
SELECT raw, {icd_sql('raw')} AS icd_code, substr({icd_sql('raw')}, 1, 3) AS icd_category
FROM (SELECT DISTINCT DIAG_PRINC AS raw FROM admissions_raw WHERE DIAG_PRINC IS NOT NULL)"""
