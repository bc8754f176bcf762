"""Ingestion audit: per-file outcomes, per-year summaries, run totals, upload outcomes and the
difference between versions of a re-issued archive.

A file is converted when the decoder produced records for it. Record counts come from one
grouped count per file_id with map-side combining, so an archive holding a third of all records
costs the same shuffle as any other; everything after that works on one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.functions import names
from respira.operators.bronze import ADMISSION_COLUMNS, GENERIC_COLUMNS
from respira.operators.silver import DEFAULT_LANDING_ROOT, LISTING_SQL
from respira.sources import listing as L
from respira.sources.tables import read_table

PREVIEW_SIZE = 3
EMPTY_ARCHIVE = "no records decoded: empty archive (0 bytes)"
UNDECODABLE_ARCHIVE = "no records decoded: archive is corrupt or truncated"


def record_counts(*record_tables: DataFrame) -> DataFrame:
    """Decoded records per file_id over the given tables, repeats included."""
    ids = None
    for t in record_tables:
        ids = t.select("file_id") if ids is None else ids.unionByName(t.select("file_id"))
    return ids.groupBy("file_id").agg(F.count("*").alias("records"))


def file_profile(admissions_raw: DataFrame, other_records: DataFrame) -> DataFrame:
    """One pass over the records giving, per file_id: ``records``; ``v_<column>``, the rows with
    a value (blank text counts); and ``s_<column>``, the rows with a non-blank value. Each file
    is combined inside every task before the shuffle, so a huge archive costs one row."""
    from respira.functions.cleaning import blank_to_null

    def profile(records: DataFrame, columns) -> DataFrame:
        types = dict(records.dtypes)
        aggs = [F.count("*").alias("records")]
        for c in columns:
            aggs.append(F.count(c).alias(f"v_{c}"))
            value = blank_to_null(F.col(c)) if types[c] == "string" else F.col(c)
            aggs.append(F.count(value).alias(f"s_{c}"))
        return records.groupBy("file_id").agg(*aggs)

    return (profile(admissions_raw, ADMISSION_COLUMNS).withColumn("layout", F.lit("admissions"))
            .unionByName(profile(other_records, GENERIC_COLUMNS).withColumn("layout", F.lit("generic")),
                         allowMissingColumns=True))


def batch_null_columns(profile: DataFrame, file_ids: DataFrame, layout: str = "admissions",
                       columns=ADMISSION_COLUMNS) -> list[str]:
    """Columns with no non-blank value in any record of the given files of one layout, from a
    file profile; none when those files hold no records. One small row reaches the driver."""
    rows = profile.filter(F.col("layout") == layout).join(file_ids.select("file_id"), "file_id", "left_semi")
    sums = rows.agg(F.sum("records").alias("records"),
                    *[F.sum(f"s_{c}").alias(c) for c in columns]).first()
    if not sums["records"]:
        return []
    return [c for c in columns if not sums[c]]


def present_columns(profile: DataFrame) -> DataFrame:
    """Per file_id, how many source columns hold a value in some row of the file."""
    names = [c[2:] for c in profile.columns if c.startswith("v_")]
    present = sum((F.coalesce(F.col(f"v_{c}"), F.lit(0)) > 0).cast("int") for c in names)
    return profile.select("file_id", present.alias("columns"))


def file_outcomes(archive_files: DataFrame, admissions_raw: DataFrame, other_records: DataFrame,
                  root: str, counts: DataFrame | None = None) -> DataFrame:
    """One row per listed archive with its year folder, records (0 when none) and whether it
    converted; a failure carries an error message. ``counts`` (file_id, records) may be passed
    when already computed, e.g. from ``file_profile``."""
    listed = L.listed_archives(archive_files, root)
    if counts is None:
        counts = record_counts(admissions_raw, other_records)
    counts = counts.select("file_id", "records")
    out = (listed.join(counts, "file_id", "left")
           .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
           .withColumn("converted", F.col("records") > 0))
    return out.withColumn(
        "error", F.when(~F.col("converted"), F.when(F.col("length") == 0, F.lit(EMPTY_ARCHIVE))
                        .otherwise(F.lit(UNDECODABLE_ARCHIVE))))


def split_failures(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successes, failures): only successes go on to publishing; failures keep their message."""
    return outcomes.filter(F.col("converted")), outcomes.filter(~F.col("converted"))


def uploaded_files(publish_log: DataFrame) -> DataFrame:
    """file_ids with at least one successful upload attempt."""
    return publish_log.filter(F.col("status") == "success").select("file_id").distinct()


def upload_outcomes(publish_log: DataFrame) -> DataFrame:
    """Per file: 'success' when an attempt succeeded (attempt = first success), else 'error'
    with the highest attempt and that failed attempt's message."""
    # Rows sharing an attempt_id are identical deliveries of one attempt.
    log = publish_log.distinct()
    ok = F.col("status") == "success"
    agg = log.groupBy("file_id").agg(
        F.min(F.when(ok, F.col("attempt"))).alias("_first_ok"),
        F.max("attempt").alias("_last"),
        F.max(F.when(F.col("status") == "error", F.struct("attempt", "error"))).alias("_last_error"))
    succeeded = F.col("_first_ok").isNotNull()
    return agg.select(
        "file_id",
        F.when(succeeded, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.coalesce("_first_ok", "_last").cast("int").alias("attempt"),
        F.when(~succeeded, F.col("_last_error.error")).alias("error"))


def year_summary(years: DataFrame, outcomes: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Per year folder: files found, converted, uploaded, the sorted paths of failed files and
    the converted files whose upload never succeeded. Years without files report zeros."""
    up = uploaded_files(publish_log).withColumn("_uploaded", F.lit(True))
    flagged = outcomes.join(up, "file_id", "left").withColumn(
        "_uploaded", F.col("converted") & F.coalesce("_uploaded", F.lit(False)))
    per_year = flagged.groupBy("dir_year").agg(
        F.count("*").alias("total_files"),
        F.count_if("converted").alias("processed"),
        F.count_if("_uploaded").alias("uploaded"),
        F.sort_array(F.collect_list(F.when(~F.col("converted"), F.col("path")))).alias("errors"),
        F.count_if(F.col("converted") & ~F.col("_uploaded")).alias("publish_errors"))
    zero = F.lit(0).cast("bigint")
    return (years.select("dir_year").join(per_year, "dir_year", "left")
            .select("dir_year",
                    *[F.coalesce(n, zero).alias(n) for n in ("total_files", "processed", "uploaded")],
                    F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
                    F.coalesce("publish_errors", zero).alias("publish_errors")))


def run_totals(summary: DataFrame) -> DataFrame:
    """Totals over all years of a run; zeros when there are no years."""
    zero = F.lit(0).cast("bigint")
    return summary.agg(
        F.coalesce(F.sum("total_files"), zero).alias("total_files"),
        F.coalesce(F.sum("processed"), zero).alias("processed"),
        F.coalesce(F.sum("uploaded"), zero).alias("uploaded"),
        F.coalesce(F.sum(F.size("errors")), zero).cast("bigint").alias("errors"),
        F.coalesce(F.sum("publish_errors"), zero).alias("publish_errors"))


def ordered_years(summary: DataFrame) -> DataFrame:
    """Year batches in ascending folder-name order with their position. One row per year
    folder, so the single ordered window is small."""
    position = F.row_number().over(Window.orderBy("dir_year"))
    return summary.select(position.cast("int").alias("position"), "dir_year", "total_files")


def published_preview(outcomes: DataFrame, publish_log: DataFrame, base: str = "raw",
                      size: int = PREVIEW_SIZE) -> DataFrame:
    """For each year with published files, the first ``size`` by lake key and how many more."""
    published = (outcomes.filter(F.col("converted"))
                 .join(uploaded_files(publish_log), "file_id", "left_semi")
                 .withColumn("lake_key", names.lake_key(base, F.col("system"), F.col("dir_year"),
                                                        F.col("source_stem"))))
    # The filter on row_number lets Spark keep only the first rows of each year inside every
    # task before the shuffle; the per-year count is a separate partial aggregation.
    first = F.row_number().over(Window.partitionBy("dir_year").orderBy("lake_key"))
    ranked = (published.select("dir_year", "lake_key", first.cast("int").alias("position"))
              .filter(F.col("position") <= size))
    counts = published.groupBy("dir_year").agg(F.count("*").alias("_uploaded"))
    return (ranked.join(counts, "dir_year")
            .select("dir_year", "position", "lake_key",
                    F.greatest(F.col("_uploaded") - size, F.lit(0)).cast("bigint").alias("remaining")))


def version_pairs(archive_files: DataFrame) -> DataFrame:
    """Consecutive versions (by load_id) of every path that landed more than once."""
    by_path = Window.partitionBy("path").orderBy("load_id", "file_id")
    return (archive_files.select("path", "load_id", "file_id",
                                 F.lead("file_id").over(by_path).alias("new_file_id"))
            .filter(F.col("new_file_id").isNotNull())
            .select("path", F.col("file_id").alias("old_file_id"), "new_file_id"))


def load_diff(archive_files: DataFrame, layouts) -> DataFrame:
    """Per pair of consecutive versions: record counts and the records removed and added,
    comparing record contents (all columns but the file and position) as multisets.

    Each record is tagged with the pair(s) it belongs to and grouped by pair and content once;
    no pair of records is ever formed, so a huge archive is compared in one aggregation.
    ``layouts`` is a list of (records, position column) pairs, one per record layout.
    """
    pairs = version_pairs(archive_files)
    roles = (pairs.select(F.col("old_file_id").alias("file_id"), "old_file_id", "new_file_id",
                          F.lit(True).alias("_old"))
             .unionByName(pairs.select(F.col("new_file_id").alias("file_id"), "old_file_id",
                                       "new_file_id", F.lit(False).alias("_old"))))
    per_pair = None
    for records, position in layouts:
        content = [n for n in records.columns if n not in ("file_id", position)]
        grouped = (records.join(roles, "file_id")
                   .groupBy("old_file_id", "new_file_id", *content)
                   .agg(F.count_if("_old").alias("o"), F.count_if(~F.col("_old")).alias("n")))
        sums = grouped.groupBy("old_file_id", "new_file_id").agg(
            F.sum("o").alias("old_records"), F.sum("n").alias("new_records"),
            F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))).alias("removed"),
            F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))).alias("added"))
        per_pair = sums if per_pair is None else per_pair.unionByName(sums)
    totals = per_pair.groupBy("old_file_id", "new_file_id").agg(
        *[F.sum(n).alias(n) for n in ("old_records", "new_records", "removed", "added")])
    zero = F.lit(0).cast("bigint")
    return (pairs.join(totals, ["old_file_id", "new_file_id"], "left")
            .select("path", "old_file_id", "new_file_id",
                    *[F.coalesce(F.col(n).cast("bigint"), zero).alias(n)
                      for n in ("old_records", "new_records", "removed", "added")]))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables in a folder.

def _outcomes(spark, folder, root=DEFAULT_LANDING_ROOT):
    return file_outcomes(read_table(spark, folder, "archive_files"),
                         read_table(spark, folder, "admissions_raw"),
                         read_table(spark, folder, "other_records"), root)


def _summary(spark, folder, root=DEFAULT_LANDING_ROOT):
    years = L.year_discovery(read_table(spark, folder, "archive_files"), root)
    return year_summary(years, _outcomes(spark, folder, root), read_table(spark, folder, "publish_log"))


def split_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    ok, failed = split_failures(_outcomes(spark, folder))
    cols = ["file_id", "path", F.col("converted").alias("ok"), "records"]
    return ok.select(*cols).unionByName(failed.select(*cols))


def year_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def run_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_totals(_summary(spark, folder))


def ordered_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return ordered_years(_summary(spark, folder))


def published_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return published_preview(_outcomes(spark, folder), read_table(spark, folder, "publish_log"))


def upload_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    return upload_outcomes(read_table(spark, folder, "publish_log"))


def load_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_diff(read_table(spark, folder, "archive_files"),
                     [(read_table(spark, folder, "admissions_raw"), "SEQUENCIA"),
                      (read_table(spark, folder, "other_records"), "REGISTRO")])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_OUTCOMES = "WITH " + LISTING_SQL + """,
counts AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT file_id FROM admissions_raw UNION ALL SELECT file_id FROM other_records) GROUP BY 1
),
outcomes AS (
  SELECT l.*, coalesce(c.n, 0) AS records, coalesce(c.n, 0) > 0 AS converted
  FROM listed l LEFT JOIN counts c USING (file_id)
),
years AS (
  SELECT DISTINCT split_part(substr(path, length('/mnt/landing/dbc/') + 1), '/', 1) AS dir_year
  FROM listing WHERE starts_with(path, '/mnt/landing/dbc/')
    AND regexp_matches(substr(path, length('/mnt/landing/dbc/') + 1), '^[0-9]{4}/')
),
up AS (SELECT DISTINCT file_id FROM publish_log WHERE status = 'success'),
flagged AS (
  SELECT o.*, o.converted AND u.file_id IS NOT NULL AS uploaded FROM outcomes o LEFT JOIN up u USING (file_id)
),
per_year AS (
  SELECT dir_year, count(*) AS total_files, count(*) FILTER (WHERE converted) AS processed,
         count(*) FILTER (WHERE uploaded) AS uploaded,
         list_sort(list(path) FILTER (WHERE NOT converted)) AS errors,
         count(*) FILTER (WHERE converted AND NOT uploaded) AS publish_errors
  FROM flagged GROUP BY 1
),
summary AS (
  SELECT y.dir_year, CAST(coalesce(p.total_files, 0) AS BIGINT) AS total_files,
         CAST(coalesce(p.processed, 0) AS BIGINT) AS processed,
         CAST(coalesce(p.uploaded, 0) AS BIGINT) AS uploaded,
         coalesce(p.errors, CAST([] AS VARCHAR[])) AS errors,
         CAST(coalesce(p.publish_errors, 0) AS BIGINT) AS publish_errors
  FROM years y LEFT JOIN per_year p USING (dir_year)
)"""

SPLIT_FAILURES_SQL = _OUTCOMES + """
SELECT file_id, path, converted AS ok, CAST(records AS BIGINT) AS records FROM outcomes"""

YEAR_SUMMARY_SQL = _OUTCOMES + """
SELECT dir_year, total_files, processed, uploaded, errors, publish_errors FROM summary"""

RUN_TOTALS_SQL = _OUTCOMES + """
SELECT CAST(coalesce(sum(total_files), 0) AS BIGINT) AS total_files,
       CAST(coalesce(sum(processed), 0) AS BIGINT) AS processed,
       CAST(coalesce(sum(uploaded), 0) AS BIGINT) AS uploaded,
       CAST(coalesce(sum(len(errors)), 0) AS BIGINT) AS errors,
       CAST(coalesce(sum(publish_errors), 0) AS BIGINT) AS publish_errors
FROM summary"""

ORDERED_YEARS_SQL = _OUTCOMES + """
SELECT CAST(row_number() OVER (ORDER BY dir_year) AS INTEGER) AS position, dir_year, total_files
FROM summary"""

PUBLISHED_PREVIEW_SQL = _OUTCOMES + """,
pub AS (
  SELECT dir_year,
         'raw/' || lower(coalesce(CASE WHEN upper(substr(file_name, 1, 2)) IN ('RD', 'ER', 'RJ', 'SP', 'CH') THEN 'SIH'
              WHEN upper(substr(file_name, 1, 2)) = 'DO' THEN 'SIM' WHEN upper(substr(file_name, 1, 2)) = 'DN' THEN 'SINASC'
              WHEN upper(substr(file_name, 1, 2)) = 'PA' THEN 'SIA' END, 'unknown'))
           || '/' || dir_year || '/' || source_stem || '.parquet' AS lake_key
  FROM flagged WHERE uploaded
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dir_year ORDER BY lake_key) AS position,
         count(*) OVER (PARTITION BY dir_year) AS n
  FROM pub
)
SELECT dir_year, CAST(position AS INTEGER) AS position, lake_key,
       CAST(greatest(n - 3, 0) AS BIGINT) AS remaining
FROM ranked WHERE position <= 3"""

UPLOAD_OUTCOMES_SQL = """
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY attempt_id) AS rn FROM publish_log) WHERE rn = 1
)
SELECT file_id,
       CASE WHEN bool_or(status = 'success') THEN 'success' ELSE 'error' END AS status,
       CAST(coalesce(min(attempt) FILTER (WHERE status = 'success'), max(attempt)) AS INTEGER) AS attempt,
       CASE WHEN bool_or(status = 'success') THEN NULL
            ELSE max({'attempt': attempt, 'error': error}) FILTER (WHERE status = 'error')['error'] END AS error
FROM log GROUP BY file_id"""


def _diff_sql(table: str, position: str, content) -> str:
    cols = ", ".join(content)
    return f"""
  SELECT p.old_file_id, p.new_file_id, sum(o) AS old_records, sum(n) AS new_records,
         sum(greatest(o - n, 0)) AS removed, sum(greatest(n - o, 0)) AS added
  FROM (
    SELECT r.old_file_id, r.new_file_id, {cols},
           count(*) FILTER (WHERE r.is_old) AS o, count(*) FILTER (WHERE NOT r.is_old) AS n
    FROM {table} t JOIN roles r USING (file_id)
    GROUP BY r.old_file_id, r.new_file_id, {cols}
  ) p GROUP BY 1, 2"""


LOAD_DIFF_SQL = f"""
WITH pairs AS (
  SELECT * FROM (
    SELECT path, file_id AS old_file_id,
           lead(file_id) OVER (PARTITION BY path ORDER BY load_id, file_id) AS new_file_id
    FROM archive_files) WHERE new_file_id IS NOT NULL
),
roles AS (
  SELECT old_file_id AS file_id, old_file_id, new_file_id, true AS is_old FROM pairs
  UNION ALL SELECT new_file_id AS file_id, old_file_id, new_file_id, false FROM pairs
),
diffs AS ({_diff_sql('admissions_raw', 'SEQUENCIA', [c for c in ADMISSION_COLUMNS if c != 'SEQUENCIA'])}
  UNION ALL {_diff_sql('other_records', 'REGISTRO', [c for c in GENERIC_COLUMNS if c != 'REGISTRO'])}
),
totals AS (
  SELECT old_file_id, new_file_id, sum(old_records) AS old_records, sum(new_records) AS new_records,
         sum(removed) AS removed, sum(added) AS added
  FROM diffs GROUP BY 1, 2
)
SELECT p.path, p.old_file_id, p.new_file_id,
       CAST(coalesce(t.old_records, 0) AS BIGINT) AS old_records,
       CAST(coalesce(t.new_records, 0) AS BIGINT) AS new_records,
       CAST(coalesce(t.removed, 0) AS BIGINT) AS removed,
       CAST(coalesce(t.added, 0) AS BIGINT) AS added
FROM pairs p LEFT JOIN totals t USING (old_file_id, new_file_id)"""
