"""Layers that follow the landing area: each refresh redoes only new and re-issued archives.

Every refresh writes the rows of its archives to new folders, ``<lake>/<table>/refresh=<name>``, and never
touches earlier ones. A small table of holdings says which archive version is held and which refresh wrote
its rows; readers keep only those. The refresh counts once its line is in the log, written last, so one that
fails halfway leaves every table as it was, and its leftovers are never read.

The disease and procedure dimensions hold the codes that some admission refers to. A count of the fact rows
behind each code is kept for that: an archive's rows are added when it comes in and taken off when it goes,
and a code leaves its dimension with its last row. The fact itself is not read again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from respira.functions.cleaning import UNKNOWN
from respira.operators import gold
from respira.operators.bronze import (ADMISSION_COLUMNS, AMOUNT_COLUMNS, COUNT_COLUMNS, PARTITION_COLUMNS,
                                      bronze_admissions, standardize, write_partitioned)
from respira.operators.quality import enforce
from respira.operators.silver import (DEFAULT_LANDING_ROOT, SILVER_COLUMNS, current_admissions, raw_inputs,
                                      silver_admissions, write_silver)
from respira.session import new_output_dir
from respira.sources.listing import listed_archives
from respira.sources.tables import read_table

LOG = "number bigint, refresh string"
HOLDINGS = "path string, file_id bigint, refresh string, rows bigint, columns array<string>"
BRONZE = ", ".join(
    ["file_id bigint", "record_no bigint"]
    + [f"{c} {'bigint' if c == 'SEQUENCIA' else 'double' if c in COUNT_COLUMNS + AMOUNT_COLUMNS else 'string'}"
       for c in ADMISSION_COLUMNS]
    + [f"{c} string" for c in PARTITION_COLUMNS])
SILVER = ("file_id bigint, SEQUENCIA bigint, ARQUIVO_ORIGEM string, admit_date date, discharge_date date, "
          "stay_days bigint, cost decimal(14,2), death boolean, icd_code string, icd_category string, "
          "respiratory boolean, faixa_etaria string, sexo string, municipality_code string, procedure_code string")
FACT = ("file_id bigint, SEQUENCIA bigint, date_key int, municipality_code string, icd_code string, "
        "procedure_code string, age_sex_key string, cost decimal(14,2), stay_days bigint, death boolean")
MEMBERS = "file_id bigint, column_name string, key string, rows bigint"
COUNTED_KEYS = ["icd_code", "procedure_code"]


def refresh(spark: SparkSession, archive_files: DataFrame, admissions_raw: DataFrame, municipalities: DataFrame,
            lake: str, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Bring Bronze, Silver and Gold under ``lake`` up to date with the listing; the first call builds them.

    Returns one row per path that holds an archive version before or after: ``action`` (added, removed,
    replaced, unchanged), both versions and the fact rows taken out and put in. A version without decoded
    records holds nothing. If municipalities enter or leave the lookup, the archives with admissions from them
    are redone too, since their fact keys change. One refresh may run at a time."""
    last = _log(spark, lake).agg(F.max(F.struct("number", "refresh")).alias("last")).first().last
    name = f"{last.number + 1 if last else 1}-{uuid.uuid4().hex[:8]}"
    work = new_output_dir(spark, "refresh")
    held = holdings(spark, lake)
    places = _stored(gold.dim_localidade(municipalities), f"{lake}/dimensions/{name}/dim_localidade")
    old_places = (spark.read.parquet(f"{lake}/dimensions/{last.refresh}/dim_localidade") if last
                  else places.limit(0))

    listed = listed_archives(archive_files, root).select("file_id", "path")
    kept = held.join(listed, ["file_id", "path"], "left_semi")
    moved = _symmetric_difference(places.select("municipality_code"), old_places.select("municipality_code"))
    if last and not moved.isEmpty():
        affected = read_layer(spark, lake, "silver", SILVER, kept).join(moved, "municipality_code", "left_semi")
        kept = kept.join(affected.select("file_id").distinct(), "file_id", "left_anti")
    candidates = listed.join(kept, "file_id", "left_anti")
    # Only the id column of the records is read to find which candidates hold any.
    filled = admissions_raw.select("file_id").join(candidates, "file_id", "left_semi").distinct()
    arrived = _stored(candidates.join(filled, "file_id", "left_semi"), f"{work}/arrived")
    gone = _stored(held.join(kept, "file_id", "left_anti"), f"{work}/gone")
    if last and arrived.isEmpty() and gone.isEmpty() and _symmetric_difference(places, old_places).isEmpty():
        return _changes(held, held)

    batch = _write_batch(spark, arrived, archive_files, admissions_raw, municipalities, lake, name, root)
    now = _stored(kept.unionByName(batch), f"{lake}/holdings/{name}")
    _write_dimensions(spark, lake, name, last.refresh if last else None, gone, places)

    fact = spark.read.schema(FACT).parquet(f"{lake}/{gold.FACT_TABLE}/refresh={name}")
    dimensions = _dimensions(spark, lake, name)
    enforce(gold.gate_report({gold.FACT_TABLE: fact, **dimensions}))
    orphans = gold.orphan_keys(fact, dimensions).limit(5).collect()
    if orphans:
        raise ValueError(f"fact keys without a dimension row: {orphans}")
    changes = _stored(_changes(held, now), f"{lake}/changes/{name}")
    (spark.createDataFrame([(last.number + 1 if last else 1, name)], LOG)
     .coalesce(1).write.mode("append").parquet(f"{lake}/refreshes"))
    return changes


def tables(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """Bronze, Silver, the fact and its dimensions as the last complete refresh left them."""
    last = _log(spark, lake).agg(F.max(F.struct("number", "refresh")).alias("last")).first().last
    if last is None:
        raise ValueError(f"{lake} has no complete refresh")
    held = holdings(spark, lake)
    # Bronze leaves out the columns that no held archive fills; at most one name per source column comes back.
    filled = {r.c for r in held.select(F.explode("columns").alias("c")).distinct().collect()}
    empty = [c for c in ADMISSION_COLUMNS if c not in filled]
    return {"bronze": read_layer(spark, lake, "bronze", BRONZE, held).drop(*empty),
            "silver": read_layer(spark, lake, "silver", SILVER, held),
            gold.FACT_TABLE: read_layer(spark, lake, gold.FACT_TABLE, FACT, held),
            **_dimensions(spark, lake, last.refresh)}


def holdings(spark: SparkSession, lake: str) -> DataFrame:
    """Per path: the archive version held, the refresh that wrote its rows, their number in the fact, and the
    source columns that it fills."""
    last = _log(spark, lake).agg(F.max(F.struct("number", "refresh")).alias("last")).first().last
    if last is None:
        return spark.createDataFrame([], HOLDINGS)
    return spark.read.schema(HOLDINGS).parquet(f"{lake}/holdings/{last.refresh}")


def read_layer(spark: SparkSession, lake: str, layer: str, schema: str, held: DataFrame) -> DataFrame:
    """The stored rows of the archive versions in ``held``, from the folders of the refreshes that wrote them."""
    written = [r.refresh for r in held.select("refresh").distinct().collect()]
    if not written:
        return spark.createDataFrame([], schema)
    rows = (spark.read.schema(f"{schema}, refresh string").option("basePath", f"{lake}/{layer}")
            .parquet(*[f"{lake}/{layer}/refresh={name}" for name in written]))
    # Folders below, such as Silver's years, would add their own columns.
    columns = StructType.fromDDL(schema).names
    return rows.join(held.select("file_id", "refresh"), ["file_id", "refresh"], "left_semi").select(*columns)


def member_counts(fact: DataFrame) -> DataFrame:
    """Per archive, how many fact rows refer to each disease and procedure code."""
    return (fact.unpivot("file_id", COUNTED_KEYS, "column_name", "key")
            .groupBy("file_id", "column_name", "key").agg(F.count("*").alias("rows")))


def _write_batch(spark, arrived, archive_files, admissions_raw, municipalities, lake, name, root) -> DataFrame:
    """Write the rows of the archives that came in to every layer; returns their holdings."""
    folder = {layer: f"{lake}/{layer}/refresh={name}" for layer in ("bronze", "silver", gold.FACT_TABLE, "members")}
    records = admissions_raw.join(arrived.select("file_id"), "file_id", "left_semi")
    write_partitioned(bronze_admissions(records, archive_files, root, null_columns=()), folder["bronze"])
    current = current_admissions(records, arrived, raw_inputs(SILVER_COLUMNS[2:]))
    write_silver(silver_admissions(current, SILVER_COLUMNS[2:]), folder["silver"])
    silver = spark.read.schema(SILVER).parquet(folder["silver"])
    fact = _stored(gold.fato_internacao_hospitalar(silver, municipalities), folder[gold.FACT_TABLE])
    members = _stored(member_counts(fact), folder["members"])
    filled = standardize(records).groupBy("file_id").agg(F.array_compact(F.array(
        *[F.when(F.count(c) > 0, F.lit(c)) for c in ADMISSION_COLUMNS])).alias("columns"))
    # Every fact row counts once under each key column, so the fact needn't be read again.
    rows = members.filter(F.col("column_name") == COUNTED_KEYS[0]).groupBy("file_id").agg(F.sum("rows").alias("rows"))
    return (arrived.join(rows, "file_id").join(filled, "file_id")
            .select("path", "file_id", F.lit(name).alias("refresh"), "rows", "columns"))


def _write_dimensions(spark, lake, name, previous, gone, places) -> None:
    """Member counts after this refresh, and the dimensions that follow from them."""
    rows = spark.read.schema(MEMBERS).parquet(f"{lake}/members/refresh={name}").drop("file_id")
    if previous:
        left = read_layer(spark, lake, "members", MEMBERS, gone)
        rows = (rows.unionByName(spark.read.parquet(f"{lake}/dimensions/{previous}/members"))
                .unionByName(left.select("column_name", "key", (-F.col("rows")).alias("rows"))))
    counts = rows.groupBy("column_name", "key").agg(F.sum("rows").alias("rows")).filter("rows > 0")
    counts = _stored(counts, f"{lake}/dimensions/{name}/members").filter(F.col("key") != UNKNOWN)

    def codes(column: str) -> DataFrame:
        return counts.filter(F.col("column_name") == column).select(F.col("key").alias(column))

    built = {"dim_tempo": gold.dim_tempo(spark), "dim_doenca": gold.dim_doenca(codes("icd_code")),
             "dim_procedimento": gold.dim_procedimento(codes("procedure_code")),
             "dim_faixa_etaria_sexo": gold.dim_faixa_etaria_sexo(spark)}
    gold.write_star_schema(built, f"{lake}/dimensions/{name}")


def _dimensions(spark, lake, name) -> dict[str, DataFrame]:
    return {table: spark.read.parquet(f"{lake}/dimensions/{name}/{table}") for table in gold.DIMENSION_KEYS}


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select("path", F.struct("file_id", "refresh", "rows").alias("old"))
    new = after.select("path", F.struct("file_id", "refresh", "rows").alias("new"))
    same = F.col("old.refresh") == F.col("new.refresh")
    action = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(same, "unchanged").otherwise("replaced"))
    moved = [F.when(F.coalesce(same, F.lit(False)), 0).otherwise(F.coalesce(f"{side}.rows", F.lit(0)))
             .cast("bigint").alias(column) for side, column in (("old", "rows_out"), ("new", "rows_in"))]
    return old.join(new, "path", "full").select(
        "path", action.alias("action"), F.col("old.file_id").alias("old_file_id"),
        F.col("new.file_id").alias("new_file_id"), *moved)


def _symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def _log(spark: SparkSession, lake: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(f"{lake}/refreshes")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def incremental_refresh_job(spark: SparkSession, folder: str, load_id: int) -> DataFrame:
    """Layers built from the archives landed up to run ``load_id``, then refreshed once with all later ones."""
    files, records, places = (read_table(spark, folder, n)
                              for n in ("archive_files", "admissions_raw", "municipalities"))
    lake = new_output_dir(spark, "layers")
    refresh(spark, files.filter(F.col("load_id") <= load_id), records, places, lake)
    return refresh(spark, files, records, places, lake)


def _held_sql(name: str, condition: str) -> str:
    return rf"""
{name} AS (
  SELECT path, file_id, n FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY load_id DESC, file_id DESC) AS rn
    FROM archive_files WHERE {condition}) JOIN counts USING (file_id)
  WHERE rn = 1 AND regexp_matches(path, '^/mnt/landing/dbc/[0-9]{{4}}/[^/]*\.(dbc|DBC)$')
)"""


# Versions held before and after, with landing run 66 as the last one before the refresh.
INCREMENTAL_REFRESH_SQL = f"""
WITH counts AS (SELECT file_id, count(DISTINCT SEQUENCIA) AS n FROM admissions_raw GROUP BY 1),
{_held_sql("old", "load_id <= 66")}, {_held_sql("new", "true")}
SELECT path,
       CASE WHEN o.file_id IS NULL THEN 'added' WHEN w.file_id IS NULL THEN 'removed'
            WHEN o.file_id = w.file_id THEN 'unchanged' ELSE 'replaced' END AS action,
       o.file_id AS old_file_id, w.file_id AS new_file_id,
       CASE WHEN o.file_id = w.file_id THEN 0 ELSE coalesce(o.n, 0) END AS rows_out,
       CASE WHEN o.file_id = w.file_id THEN 0 ELSE coalesce(w.n, 0) END AS rows_in
FROM old o FULL JOIN new w USING (path)"""
