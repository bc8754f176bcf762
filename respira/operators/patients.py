"""Reports that follow patients: returns to hospital after discharge, and where people are treated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.operators.silver import (SILVER_SQL, STUDY_END, STUDY_START, filter_respiratory,
                                      silver_from_tables, study_from_tables)
from respira.sources.tables import read_table

RETURN_DAYS = 30


def hospital_stays(silver: DataFrame) -> DataFrame:
    """One row per authorisation number: continuation records and re-issues belong to one stay, from
    the earliest admission to the latest discharge. Stays without a known start or end are left out."""
    return (silver.groupBy("N_AIH")
            .agg(F.min("admit_date").alias("begin"), F.max("discharge_date").alias("end"))
            .filter(F.col("begin").isNotNull() & F.col("end").isNotNull()))


def readmissions(stays: DataFrame, patients: DataFrame, days: int = RETURN_DAYS,
                 start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Per year in which stays begin: stays, stays followed by another of the same patient that begins
    1 to ``days`` days after discharge, and their share.

    Begins and ends of a patient's stays are put on one time line, and a window counts the begins
    that follow each end, so a patient with many stays never meets them pair by pair."""
    known = stays.join(patients.select("N_AIH", "patient_id"), "N_AIH")
    begin, finish = F.unix_date("begin"), F.unix_date("end")
    event = F.explode(F.array(F.struct(begin.alias("day"), F.lit(1).alias("begins")),
                              F.struct(finish.alias("day"), F.lit(0).alias("begins"))))
    events = known.select("patient_id", "begin", "end", event.alias("event")).select(
        "patient_id", "begin", "end", "event.*")
    following = Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, days)
    # A stay whose recorded discharge precedes its admission must not count as its own return.
    itself = (begin - finish).between(1, days).cast("int")
    returns = F.coalesce(F.sum("begins").over(following), F.lit(0)) - itself
    judged = events.withColumn("returned", returns > 0).filter("begins = 0")
    return (judged.filter(F.col("begin").between(F.lit(start), F.lit(end)))
            .groupBy(F.year("begin").cast("int").alias("year"))
            .agg(F.count("*").alias("admissions"), F.count_if("returned").alias("readmitted"))
            .withColumn("share", F.col("readmitted") / F.col("admissions")))


def patient_flows(study: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per municipality of residence: respiratory admissions, those in another municipality's hospital
    with their share, and the other municipality that takes most of them (smallest code on a tie)."""
    rows = (filter_respiratory(study).filter(F.col("hospital_municipality").isNotNull())
            .join(municipalities.select("municipality_code"), "municipality_code", "left_semi"))
    pairs = rows.groupBy("municipality_code", "hospital_municipality").agg(F.count("*").alias("n"))
    away = F.col("hospital_municipality") != F.col("municipality_code")
    main = F.min(F.when(away, F.struct((-F.col("n")).alias("n"), "hospital_municipality")))
    zero = F.lit(0).cast("bigint")
    return (pairs.groupBy("municipality_code")
            .agg(F.sum("n").alias("admissions"), F.sum(F.when(away, F.col("n")).otherwise(zero)).alias("away"),
                 main.alias("main"))
            .select("municipality_code", "admissions", "away",
                    (F.col("away") / F.col("admissions")).alias("away_share"),
                    F.col("main.hospital_municipality").alias("main_destination"),
                    F.coalesce(-F.col("main.n"), zero).alias("destination_admissions")))


def readmissions_job(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_from_tables(spark, folder, columns=("N_AIH", "admit_date", "discharge_date"))
    return readmissions(hospital_stays(silver), read_table(spark, folder, "aih_patients"))


def patient_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    study = study_from_tables(spark, folder, columns=("icd_category", "municipality_code",
                                                      "hospital_municipality"))
    return patient_flows(study, read_table(spark, folder, "municipalities"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

READMISSIONS_SQL = "WITH " + SILVER_SQL + """,
stays AS (
  SELECT N_AIH, p.patient_id, min(admit_date) AS b, max(discharge_date) AS e
  FROM silver JOIN aih_patients p USING (N_AIH) GROUP BY 1, 2 HAVING b IS NOT NULL AND e IS NOT NULL
),
judged AS (
  SELECT s.b, EXISTS (SELECT 1 FROM stays o WHERE o.patient_id = s.patient_id AND o.N_AIH <> s.N_AIH
                      AND o.b - s.e BETWEEN 1 AND 30) AS returned
  FROM stays s
)
SELECT CAST(year(b) AS INTEGER) AS year, count(*) AS admissions,
       CAST(count(*) FILTER (returned) AS BIGINT) AS readmitted,
       count(*) FILTER (returned) / count(*) AS share
FROM judged WHERE year(b) BETWEEN 2015 AND 2024 GROUP BY 1"""

PATIENT_FLOWS_SQL = "WITH " + SILVER_SQL + """,
flows AS (
  SELECT municipality_code AS home, hospital_municipality AS hospital, count(*) AS n FROM resp
  WHERE hospital_municipality IS NOT NULL
    AND municipality_code IN (SELECT municipality_code FROM municipalities) GROUP BY 1, 2
),
main AS (
  SELECT home, hospital, n, row_number() OVER (PARTITION BY home ORDER BY n DESC, hospital) AS r
  FROM flows WHERE home <> hospital
)
SELECT f.home AS municipality_code, CAST(sum(f.n) AS BIGINT) AS admissions,
       CAST(coalesce(sum(f.n) FILTER (f.home <> f.hospital), 0) AS BIGINT) AS away,
       coalesce(sum(f.n) FILTER (f.home <> f.hospital), 0) / sum(f.n) AS away_share,
       any_value(m.hospital) AS main_destination, coalesce(any_value(m.n), 0) AS destination_admissions
FROM flows f LEFT JOIN main m ON m.home = f.home AND m.r = 1 GROUP BY 1"""
