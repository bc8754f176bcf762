"""Archives held as bytes: conversion of any system's archive to Parquet, and the study's report from
admission archives alone.

Archives of different systems and years have different fields. Conversion keeps them all: each archive
gets an output with its own columns, written by the task that decoded it.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions import names as N
from respira.functions.cleaning import NUMBER_PATTERN
from respira.operators import gold, metrics
from respira.operators.bronze import (ADMISSION_COLUMNS, AMOUNT_COLUMNS, COUNT_COLUMNS, standardize)
from respira.operators.silver import read_silver, silver_admissions, study_admissions, write_silver
from respira.session import new_output_dir, small_splits
from respira.sources import dbc
from respira.sources.archives import archive_records, decoded_rows, failed_archives, spread
from respira.sources.landing import filesystem_for
from respira.sources.tables import read_table

NUMERIC_COLUMNS = COUNT_COLUMNS + AMOUNT_COLUMNS
OUTCOME_SCHEMA = ("archive_id bigint, file_name string, system string, records bigint, "
                  "columns array<string>, error string")
# Lineage of each published row: the archive's name and the record's position in it.
SOURCE_FILE, POSITION = "_source_file", "_position"


def _numbers(texts) -> pa.Array:
    number = re.compile(NUMBER_PATTERN, re.ASCII)
    return pa.array([float(t) if t is not None and number.match(t) else None for t in texts], pa.float64())


def archive_table(raw: bytes, file_name: str) -> pa.Table:
    """All live records of an archive: one column per header field that holds a value, named in upper
    case, with counts and amounts as doubles, and the lineage columns."""
    blocks = list(dbc.dbf_blocks(dbc.dbc_to_dbf(raw)))
    table = {}
    for name in (blocks[0][1] if blocks else ()):
        texts = [t if t.strip() else None for _, columns in blocks for t in columns[name].tolist()]
        if any(t is not None for t in texts):
            upper = name.upper()
            table[upper] = _numbers(texts) if upper in NUMERIC_COLUMNS else pa.array(texts, pa.string())
    positions = np.concatenate([p for p, _ in blocks]) if blocks else np.empty(0, np.int64)
    table[SOURCE_FILE] = pa.array([file_name] * len(positions), pa.string())
    table[POSITION] = pa.array(positions, pa.int64())
    return pa.table(table)


def _publish(table: pa.Table, folder: str) -> None:
    """Write under a temporary name and rename, so a stopped or repeated task leaves one whole file."""
    fs, path = filesystem_for(folder)
    fs.create_dir(path, recursive=True)
    temporary = f"{path}/_incoming-{uuid.uuid4().hex}"
    pq.write_table(table, temporary, filesystem=fs, compression="snappy")
    fs.move(temporary, f"{path}/records.parquet")


def _converter(target: str):
    def convert(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                archive_id, name, system, raw = (batch.column(i)[row].as_py() for i in range(4))
                outcome = [archive_id, name, system, None, None, None]
                try:
                    table = archive_table(raw or b"", name)
                except Exception as exc:
                    outcome[5] = f"{type(exc).__name__}: {exc}"
                else:
                    if table.num_rows:
                        _publish(table, f"{target}/system={system}/archive_id={archive_id}")
                    outcome[3:5] = table.num_rows, table.column_names[:-2]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame([outcome], columns=_OUTCOMES.names), schema=_OUTCOMES, preserve_index=False)
    return convert


_OUTCOMES = pa.schema([("archive_id", pa.int64()), ("file_name", pa.string()), ("system", pa.string()),
                       ("records", pa.int64()), ("columns", pa.list_(pa.string())), ("error", pa.string())])


def convert_archives(archives: DataFrame, target: str) -> DataFrame:
    """Write each archive (archive_id, file_name, content) to
    ``target``/records/system=<S>/archive_id=<id> and return one outcome per archive: rows and columns
    written, or the error. Archives without records have no output."""
    system = F.coalesce(N.classify_system(F.upper("file_name")), F.lit(N.UNKNOWN_SYSTEM))
    plan = archives.select("archive_id", "file_name", system.alias("system"), "content")
    outcomes = spread(plan).mapInArrow(_converter(f"{target}/records"), OUTCOME_SCHEMA)
    outcomes.write.parquet(f"{target}/outcomes")
    return archives.sparkSession.read.parquet(f"{target}/outcomes")


def published_records(outcomes: DataFrame, target: str) -> DataFrame:
    """The rows of all converted archives; a column that an archive lacks is null in its rows."""
    # The driver gets the distinct field names of the archive layouts.
    columns = sorted(r[0] for r in outcomes.select(F.explode("columns")).distinct().collect())
    fields = [f"`{c}` {'double' if c in NUMERIC_COLUMNS else 'string'}" for c in columns]
    schema = ", ".join([*fields, f"{SOURCE_FILE} string", f"{POSITION} bigint", "system string", "archive_id bigint"])
    if not columns:
        return outcomes.sparkSession.createDataFrame([], schema)
    return outcomes.sparkSession.read.schema(schema).parquet(f"{target}/records")


def column_catalogue(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Per archive and column: rows, rows with a value, different values, and the sum of numbers."""
    kept = outcomes.filter("records > 0").select("archive_id", "file_name", "system", "records",
                                                 F.explode("columns").alias("column_name"))
    data = [(name, kind) for name, kind in records.dtypes
            if name not in (SOURCE_FILE, POSITION, "system", "archive_id")]
    if not data:
        values = records.select("archive_id", F.lit("").alias("column_name"), F.lit("").alias("text"),
                                F.lit(0.0).alias("number"))
    else:
        cells = F.array(*[F.struct(
            F.lit(name).alias("column_name"),
            (F.col(f"`{name}`") if kind == "string" else F.lit(None).cast("string")).alias("text"),
            (F.col(f"`{name}`") if kind == "double" else F.lit(None).cast("double")).alias("number"))
            for name, kind in data])
        values = (records.select("archive_id", F.explode(cells).alias("cell")).select("archive_id", "cell.*")
                  .filter("text is not null or number is not null"))
    # Equal values are counted first, so no task gathers all values of a column.
    found = (values.groupBy("archive_id", "column_name", "text", "number").agg(F.count("*").alias("n"))
             .groupBy("archive_id", "column_name")
             .agg(F.sum("n").alias("filled"), F.count("*").alias("distinct_values"),
                  F.sum(F.col("number") * F.col("n")).alias("total")))
    zero = F.lit(0).cast("bigint")
    return (kept.join(found, ["archive_id", "column_name"], "left")
            .select("archive_id", "file_name", "system", "column_name", "records",
                    F.coalesce("filled", zero).alias("filled"),
                    F.coalesce("distinct_values", zero).alias("distinct_values"), "total"))


def study_from_archives(spark: SparkSession, archives: DataFrame, municipalities: DataFrame,
                        target: str) -> DataFrame:
    """Admission archives (archive_id, file_name, content) through Bronze, Silver and Gold under
    ``target`` to the study's yearly report by region.

    ``target``/outcomes has one row per archive: its records, or why it could not be decoded."""
    admissions = archives.filter(F.upper("file_name").startswith("RD")).select(
        F.col("archive_id").alias("file_id"), F.col("file_name").alias("path"), "content")
    archive_records(admissions, content="content").write.parquet(f"{target}/decoded")
    decoded = spark.read.parquet(f"{target}/decoded")
    failed = failed_archives(decoded)
    rows = decoded_rows(decoded, [c for c in ADMISSION_COLUMNS if c not in ("SEQUENCIA", "ARQUIVO_ORIGEM")])
    with small_splits(spark):
        (standardize(rows.drop("path").withColumnRenamed("record_no", "SEQUENCIA"))
         .write.partitionBy("file_id").parquet(f"{target}/bronze"))
    schema = ", ".join(f"{c} {'bigint' if c == 'SEQUENCIA' else 'string'}" for c in ADMISSION_COLUMNS)
    bronze = spark.read.schema(schema + ", file_id bigint").parquet(f"{target}/bronze")
    (admissions.select("file_id", "path").join(bronze.groupBy("file_id").agg(F.count("*").alias("records")),
                                               "file_id", "left")
     .join(failed.select("file_id", "error"), "file_id", "left").write.parquet(f"{target}/outcomes"))
    write_silver(silver_admissions(bronze), f"{target}/silver")
    silver = read_silver(spark, f"{target}/silver")
    gold.write_star_schema(gold.star_schema(spark, silver, municipalities), f"{target}/gold")
    return metrics.respiratory_by_year_and_region(study_admissions(silver), municipalities)


def convert_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every archive of ``dbc_archives`` and describe the columns published."""
    target = new_output_dir(spark, "converted")
    outcomes = convert_archives(read_table(spark, folder, "dbc_archives"), target)
    return column_catalogue(outcomes, published_records(outcomes, target))


def study_from_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    return study_from_archives(spark, read_table(spark, folder, "dbc_archives"),
                               read_table(spark, folder, "municipalities"), new_output_dir(spark, "study"))
