"""Publishing to a store that may refuse uploads: up to three attempts a file, each one logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions import names
from respira.operators import audit
from respira.operators.archives import DEFAULT_LAKE_BASE
from respira.operators.silver import DEFAULT_LANDING_ROOT, LISTING_SQL
from respira.plans.lake import _SYSTEM, Sources, publish
from respira.session import new_output_dir
from respira.sources.tables import read_table

ATTEMPTS = 3
LOG_FOLDER = "_publish_log"


def publish_with_retries(sources: Sources, refusals: DataFrame, lake: str, root: str = DEFAULT_LANDING_ROOT,
                         attempts: int = ATTEMPTS, base: str = DEFAULT_LAKE_BASE) -> DataFrame:
    """Publish every converted archive to ``lake`` and return the log of attempts: file_id, attempt, lake_key,
    status, error and the records put into the lake.

    ``refusals`` (file_id, attempt, error) says which uploads the store turns down. A refused archive is tried
    again with the next attempt, together with all others that were refused; it holds up no other archive, and
    nothing of it is written until an attempt succeeds. Each attempt is logged once its output is in place, so a
    run that stops halfway has no success in its log that the lake lacks."""
    spark = refusals.sparkSession
    converted = (audit.file_outcomes(sources.archive_files, sources.admissions_raw, sources.other_records, root)
                 .filter("converted")
                 .select("file_id", names.lake_key(base, F.col("system"), F.col("dir_year"), F.col("source_stem"))
                         .alias("lake_key"), "records"))
    log = f"{lake}/{LOG_FOLDER}"
    schema = "file_id bigint, attempt int, lake_key string, status string, error string, records bigint"
    waiting = converted
    for attempt in range(1, attempts + 1):
        refused = (refusals.filter(F.col("attempt") == attempt).groupBy("file_id")
                   .agg(F.coalesce(F.min("error"), F.lit("refused")).alias("error")))
        tried = waiting.join(refused, "file_id", "left").select(
            "file_id", F.lit(attempt).alias("attempt"), "lake_key",
            F.when(F.col("error").isNull(), "success").otherwise("error").alias("status"), "error",
            F.when(F.col("error").isNull(), F.col("records")).otherwise(0).cast("bigint").alias("records"))
        plan = f"{lake}/_attempts/{attempt}"
        tried.write.mode("overwrite").parquet(plan)
        tried = spark.read.schema(schema).parquet(plan)
        publish(sources.restricted_to(tried.filter("status = 'success'").select("file_id")), lake, root)
        tried.write.mode("append").parquet(log)
        waiting = converted.join(tried.filter("status = 'error'").select("file_id"), "file_id", "left_semi")
        if attempt < attempts and waiting.isEmpty():
            break
    return spark.read.schema(schema).parquet(log)


def publish_with_retries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all archives to a new lake whose store refuses what it refused before, by the upload log."""
    refused = read_table(spark, folder, "publish_log").filter("status = 'error'").select("file_id", "attempt", "error")
    return publish_with_retries(Sources.from_folder(spark, folder), refused, new_output_dir(spark, "lake"))


# Reference SQL (DuckDB dialect).
PUBLISH_WITH_RETRIES_SQL = "WITH " + LISTING_SQL + f""",
counts AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT file_id FROM admissions_raw UNION ALL SELECT file_id FROM other_records) GROUP BY 1
),
refused AS (SELECT file_id, attempt, min(error) AS error FROM publish_log WHERE status = 'error' GROUP BY 1, 2)
SELECT l.file_id, CAST(a.attempt AS INTEGER) AS attempt,
       'raw/' || lower({_SYSTEM}) || '/' || dir_year || '/' || source_stem || '.parquet' AS lake_key,
       CASE WHEN r.file_id IS NULL THEN 'success' ELSE 'error' END AS status, r.error,
       CASE WHEN r.file_id IS NULL THEN n ELSE 0 END AS records
FROM listed l JOIN counts USING (file_id) CROSS JOIN range(1, 4) a(attempt)
LEFT JOIN refused r ON r.file_id = l.file_id AND r.attempt = a.attempt
WHERE (SELECT count(*) FROM refused e WHERE e.file_id = l.file_id AND e.attempt < a.attempt) = a.attempt - 1"""
