"""Respiratory disease across all systems: hospital admissions, outpatient care and deaths, from archives alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions import cleaning as c
from respira.operators.metrics import locality_lookup
from respira.operators.silver import STUDY_END, STUDY_START
from respira.session import new_output_dir
from respira.sources.fields import ERROR, PATH, archive_columns
from respira.sources.tables import read_table

FIELDS = ["DT_INTER", "DIAG_PRINC", "MUNIC_RES", "MORTE", "PA_CMP", "PA_CIDPRI", "PA_UFMUN", "PA_QTDAPR", "DTOBITO",
          "CAUSABAS", "CODMUNRES"]


def respiratory_events(records: DataFrame) -> DataFrame:
    """Admissions (RD), outpatient procedures (PA) and deaths (DO) in one layout: kind, date, diagnosis
    category, municipality, quantity and whether the patient died in hospital. Other kinds are left out."""
    kind = F.upper(F.substring(PATH, 1, 2))

    def by_kind(admission, care, death):
        return F.when(kind == "RD", admission).when(kind == "PA", care).when(kind == "DO", death)

    died_on = F.regexp_replace("DTOBITO", "^([0-9]{2})([0-9]{2})([0-9]{4})$", "$3$2$1")
    day = by_kind(F.col("DT_INTER"), F.concat("PA_CMP", F.lit("01")), F.when(F.length("DTOBITO") == 8, died_on))
    code = by_kind(F.col("DIAG_PRINC"), F.col("PA_CIDPRI"), F.col("CAUSABAS"))
    place = by_kind(F.col("MUNIC_RES"), F.col("PA_UFMUN"), F.col("CODMUNRES"))
    return (records.filter(F.col(ERROR).isNull() & kind.isin("RD", "PA", "DO"))
            .select(kind.alias("kind"), c.yyyymmdd_date(day).alias("date"),
                    c.icd_category(c.icd_code(code)).alias("icd_category"),
                    c.trimmed_or_null(place).alias("municipality_code"),
                    F.coalesce(c.whole_number(F.col("PA_QTDAPR")), F.lit(0)).alias("quantity"),
                    F.coalesce(F.col("MORTE") == "1", F.lit(False)).alias("died"))
            .filter(c.is_respiratory(F.col("icd_category")) & F.col("date").between(F.lit(STUDY_START), F.lit(STUDY_END))))


def respiratory_burden(archives: DataFrame, municipalities: DataFrame, target: str) -> DataFrame:
    """Per state (null where the place is unknown) and year: respiratory admissions, deaths in hospital,
    outpatient procedures and registered deaths, from archives held as bytes (file_name, content).

    Only the fields needed are read from the archives. ``target``/outcomes has one row per archive: its
    records, or why it could not be decoded."""
    spark = archives.sparkSession
    archive_columns(archives, FIELDS).write.parquet(f"{target}/records")
    records = spark.read.parquet(f"{target}/records")
    found = records.groupBy(F.col(PATH).alias("file_name")).agg(
        F.count_if(F.col(ERROR).isNull()).alias("records"), F.max(ERROR).alias("error"))
    (archives.select("file_name").join(found, "file_name", "left")
     .withColumn("records", F.coalesce("records", F.lit(0))).write.parquet(f"{target}/outcomes"))

    def events(kind: str):
        return F.count_if(F.col("kind") == kind)

    states = locality_lookup(municipalities).select("municipality_code", "uf")
    return (respiratory_events(records).join(states, "municipality_code", "left")
            .groupBy("uf", F.year("date").alias("year"))
            .agg(events("RD").alias("admissions"),
                 F.count_if((F.col("kind") == "RD") & F.col("died")).alias("hospital_deaths"),
                 F.sum(F.when(F.col("kind") == "PA", F.col("quantity")).otherwise(0)).alias("outpatient_care"),
                 events("DO").alias("deaths")))


def respiratory_burden_job(spark: SparkSession, folder: str) -> DataFrame:
    return respiratory_burden(read_table(spark, folder, "dbc_archives"), read_table(spark, folder, "municipalities"),
                              new_output_dir(spark, "burden"))
