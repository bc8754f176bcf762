"""Reports on where hospital patients are: how full hospitals get, and which area each hospital town serves."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.operators.silver import (SILVER_SQL, STUDY_END, STUDY_START, filter_respiratory, silver_from_tables,
                                      study_from_tables)
from respira.session import ensure_checkpoint_dir
from respira.sources.tables import read_table


def hospital_load_peaks(admissions: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Per hospital municipality and calendar year: patient days of respiratory patients, most patients on one
    day, and the first such day. Authorisations continued on other records count once a day.

    Stays are not spelt out day by day. Each adds one patient on its first day and takes one off after its
    last, and the running sum over a municipality's days of change gives the load between them."""
    begin = F.greatest("admit_date", F.lit(start))
    finish = F.least(F.greatest("discharge_date", F.date_add("admit_date", 1)), F.lit(end + dt.timedelta(days=1)))
    stays = (filter_respiratory(admissions)
             .filter("hospital_municipality is not null and discharge_date >= admit_date")
             .select("hospital_municipality", "N_AIH", begin.alias("begin"), finish.alias("finish"))
             .filter("begin < finish"))
    # Of records that overlap in one authorisation, each counts only from where the earlier ones end.
    earlier = (Window.partitionBy("hospital_municipality", "N_AIH").orderBy("begin", "finish")
               .rowsBetween(Window.unboundedPreceding, -1))
    stays = stays.withColumn("begin", F.greatest("begin", F.max("finish").over(earlier))).filter("begin < finish")
    change = F.explode(F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("by")),
                               F.struct(F.col("finish").alias("day"), F.lit(-1).alias("by"))))
    changes = (stays.select("hospital_municipality", change.alias("change"))
               .groupBy("hospital_municipality", "change.day").agg(F.sum("change.by").alias("by")))
    by_day = Window.partitionBy("hospital_municipality").orderBy("day")
    spans = (changes.select("hospital_municipality", "day", F.sum("by").over(by_day).alias("patients"),
                            F.lead("day").over(by_day).alias("until"))
             .filter("patients > 0")
             .withColumn("year", F.explode(F.sequence(F.year("day"), F.year(F.date_sub("until", 1)))))
             .withColumn("day", F.greatest("day", F.make_date("year", F.lit(1), F.lit(1))))
             .withColumn("until", F.least("until", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))))
    peak = F.min(F.struct((-F.col("patients")).alias("patients"), "day"))
    return (spans.groupBy(F.col("hospital_municipality").alias("municipality_code"), "year")
            .agg(F.sum(F.col("patients") * F.datediff("until", "day")).alias("patient_days"), peak.alias("peak"))
            .select("municipality_code", "year", "patient_days", (-F.col("peak.patients")).alias("peak_patients"),
                    F.col("peak.day").alias("peak_date")))


def catchment_areas(study: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Municipalities grouped by where their residents are mostly admitted for respiratory disease, with the
    admissions of each area's residents and those that stay inside it.

    Every residence leads to its main hospital town (smallest code on a tie), so following the leads ends in
    a loop, often a town that leads to itself. Each step doubles how far every municipality has followed; the
    smallest code of the loop then names all that reach it."""
    pairs = (filter_respiratory(study).filter(F.col("hospital_municipality").isNotNull())
             .join(municipalities.select("municipality_code"), "municipality_code", "left_semi")
             .groupBy("municipality_code", F.col("hospital_municipality").alias("hospital"))
             .agg(F.count("*").alias("n")))
    ensure_checkpoint_dir(study.sparkSession)
    pairs = pairs.checkpoint()
    main = F.min(F.struct((-F.col("n")).alias("n"), "hospital")).alias("main")
    leads = pairs.groupBy("municipality_code").agg(main).select("municipality_code", "main.hospital")
    ends = leads.select("hospital").distinct().join(
        leads.select(F.col("municipality_code").alias("hospital")), "hospital", "left_anti")
    # A hospital town without residents among the admissions leads to itself.
    step = (leads.select(F.col("municipality_code").alias("code"), F.col("hospital").alias("to"))
            .union(ends.select("hospital", "hospital")).withColumn("low", F.col("to"))).checkpoint()
    for _ in range(math.ceil(math.log2(max(step.count(), 2)))):
        ahead = step.select(F.col("code").alias("to"), F.col("to").alias("next"), F.col("low").alias("next_low"))
        step = step.join(ahead, "to").select("code", F.col("next").alias("to"),
                                             F.least("low", "next_low").alias("low")).checkpoint()
    # By now every municipality has reached its loop, and whoever is in a loop has seen all of it.
    loops = step.select(F.col("code").alias("to"), F.col("low").alias("loop"))
    members = step.join(loops, "to").select("code", "loop")
    areas = members.groupBy("loop").agg(F.min("code").alias("area"), F.count("*").alias("municipalities"))
    of = members.select(F.col("code").alias("municipality_code"), "loop")
    there = members.select(F.col("code").alias("hospital"), F.col("loop").alias("hospital_loop"))
    flows = (pairs.join(of, "municipality_code").join(there, "hospital", "left").groupBy("loop")
             .agg(F.sum("n").alias("admissions"),
                  F.sum(F.when(F.col("loop") == F.col("hospital_loop"), F.col("n")).otherwise(0)).alias("kept")))
    return (of.join(areas, "loop").join(flows, "loop")
            .select("municipality_code", "area", "municipalities", "admissions", "kept",
                    (F.col("kept") / F.col("admissions")).alias("kept_share")))


def hospital_load_peaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_load_peaks(silver_from_tables(spark, folder, columns=(
        "N_AIH", "icd_category", "admit_date", "discharge_date", "hospital_municipality")))


def catchment_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    study = study_from_tables(spark, folder, columns=("icd_category", "municipality_code", "hospital_municipality"))
    return catchment_areas(study, read_table(spark, folder, "municipalities"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

HOSPITAL_LOAD_PEAKS_SQL = "WITH " + SILVER_SQL + """,
load AS (
  SELECT hospital_municipality AS municipality_code, CAST(day AS DATE) AS day, count(DISTINCT N_AIH) AS patients
  FROM silver, unnest(generate_series(admit_date, greatest(discharge_date - 1, admit_date), INTERVAL 1 DAY)) AS d(day)
  WHERE icd_category LIKE 'J%' AND hospital_municipality IS NOT NULL AND discharge_date >= admit_date
    AND year(day) BETWEEN 2015 AND 2024 GROUP BY ALL
)
SELECT municipality_code, CAST(year(day) AS INTEGER) AS year, CAST(sum(patients) AS BIGINT) AS patient_days,
       max(patients) AS peak_patients, arg_min(day, (-patients, day)) AS peak_date
FROM load GROUP BY ALL"""

CATCHMENT_AREAS_SQL = "WITH RECURSIVE " + SILVER_SQL + """,
pairs AS (
  SELECT municipality_code AS home, hospital_municipality AS hospital, count(*) AS n FROM resp
  WHERE hospital_municipality IS NOT NULL
    AND municipality_code IN (SELECT municipality_code FROM municipalities) GROUP BY ALL
),
links AS (SELECT home, arg_min(hospital, (-n, hospital)) AS hospital FROM pairs GROUP BY 1),
edges AS (SELECT home AS a, hospital AS b FROM links UNION SELECT hospital, home FROM links
          UNION SELECT home, home FROM links UNION SELECT hospital, hospital FROM links),
reach AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a),
area AS (SELECT a AS code, min(b) AS area FROM reach GROUP BY 1),
flows AS (
  SELECT h.area, sum(n) AS admissions, coalesce(sum(n) FILTER (h.area = t.area), 0) AS kept
  FROM pairs JOIN area h ON h.code = home LEFT JOIN area t ON t.code = hospital GROUP BY 1
),
sizes AS (SELECT area, count(*) AS municipalities FROM area GROUP BY 1)
SELECT code AS municipality_code, area, municipalities, CAST(admissions AS BIGINT) AS admissions,
       CAST(kept AS BIGINT) AS kept, kept / admissions AS kept_share
FROM area JOIN sizes USING (area) JOIN flows USING (area)"""
