"""Numbers of different patients, answered from small summaries kept per archive.

Different patients can't be added up over archives, years or regions, but sketches of them can be merged.
Each archive's sketches lie in a folder of their own, so a re-issued archive replaces only those."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.operators.metrics import locality_lookup
from respira.operators.silver import (DEFAULT_LANDING_ROOT, current_admissions, raw_inputs, silver_admissions,
                                      study_admissions)
from respira.session import new_output_dir
from respira.sources.listing import listed_archives
from respira.sources.tables import read_table

# 2^14 cells: a standard error of about 0.8%, in at most 8 KB a sketch.
SKETCH_BITS = 14
SUMMARY = "file_id bigint, year int, region_name string, patients binary, path string"
INPUTS = ("admit_date", "municipality_code", "N_AIH")


def update_summaries(archive_files: DataFrame, admissions_raw: DataFrame, municipalities: DataFrame,
                     patients: DataFrame, target: str, root: str = DEFAULT_LANDING_ROOT) -> None:
    """Summarise the listed archives that ``target`` lacks: a sketch of their patients per admission year and
    region of residence. Only those archives' records are read; admissions without a known patient are left out."""
    listed = listed_archives(archive_files, root).select("file_id", "path")
    missing = listed.join(_stored(archive_files.sparkSession, target).select("file_id"), "file_id", "left_anti")
    records = admissions_raw.join(missing, "file_id", "left_semi")
    study = study_admissions(silver_admissions(current_admissions(records, missing, raw_inputs(INPUTS)), INPUTS))
    (study.join(patients.select("N_AIH", "patient_id"), "N_AIH")
     .join(locality_lookup(municipalities).select("municipality_code", "region_name"), "municipality_code", "left")
     .groupBy("file_id", F.year("admit_date").alias("year"), "region_name")
     .agg(F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"))
     .join(missing, "file_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("path").parquet(target))


def distinct_patients(archive_files: DataFrame, target: str, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Estimated different patients per year and region (level 0), per year (1) and overall (3), merged from the
    summaries of the archives listed now."""
    listed = listed_archives(archive_files, root).select("file_id")
    return (_stored(archive_files.sparkSession, target).join(listed, "file_id", "left_semi")
            .rollup("year", "region_name")
            .agg(F.grouping_id().cast("int").alias("level"), F.hll_union_agg("patients").alias("patients"))
            # Without any summary the rollup still gives its grand total.
            .filter("patients is not null")
            .select("year", "region_name", "level", F.hll_sketch_estimate("patients").cast("double").alias("patients")))


def _stored(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(SUMMARY).parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY)


def distinct_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    files, records, places, patients = (read_table(spark, folder, name) for name in (
        "archive_files", "admissions_raw", "municipalities", "aih_patients"))
    target = new_output_dir(spark, "patient-summaries")
    update_summaries(files, records, places, patients, target)
    return distinct_patients(files, target)
