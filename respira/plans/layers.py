"""Refreshing the Bronze, Silver and Gold layers from the input tables in one run.

Each layer is written once and the next one reads it back from storage, so the raw records are
de-duplicated and cleaned once per refresh rather than once per report, and reports can read
the Silver table (partitioned by admission year) with partition pruning.

A refresh writes a new set of tables beside the earlier ones. Only once its Gold tables have passed the
quality gate does it become the current set, so a failed refresh leaves readers with the last good one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.operators import gold
from respira.operators.quality import enforce
from respira.operators.silver import (DEFAULT_LANDING_ROOT, FULL_SILVER, SILVER_COLUMNS,
                                      current_admissions, raw_inputs, read_silver,
                                      silver_admissions, write_silver)
from respira.plans.lake import Sources, publish
from respira.sources.listing import listed_archives
from respira.sources.tables import read_table


# Log of the refreshes that passed, beside their folders.
REFRESHES = "_refreshes"


@dataclass
class Layers:
    bronze: str
    silver: str
    gold: dict


def refresh_layers(spark: SparkSession, folder: str, target: str,
                   root: str = DEFAULT_LANDING_ROOT) -> Layers:
    """Write Bronze (by system, year folder and source file), Silver (by admission year) and Gold (one
    folder per table) from the tables in ``folder`` to a new folder under ``target`` and make them
    current; raise, leaving the current set as it was, if the Gold tables fail the quality gate.

    Earlier sets stay until whoever runs the lake removes them."""
    sources = Sources.from_folder(spark, folder)
    version = f"refresh-{uuid.uuid4().hex[:12]}"
    base = f"{target}/{version}"
    bronze_path, silver_path = f"{base}/bronze", f"{base}/silver"
    publish(sources, bronze_path, root)
    listed = listed_archives(sources.archive_files, root)
    # Only the raw columns Silver reads are de-duplicated, as a hash aggregate.
    current = current_admissions(sources.admissions_raw, listed, raw_inputs(FULL_SILVER))
    write_silver(silver_admissions(current).select(*SILVER_COLUMNS), silver_path)
    silver = read_silver(spark, silver_path)
    tables = gold.star_schema(spark, silver, read_table(spark, folder, "municipalities"))
    paths = gold.write_star_schema(tables, f"{base}/gold")
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    enforce(gold.gate_report(stored))
    (spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("finished_at"))
     .write.mode("append").parquet(f"{target}/{REFRESHES}"))
    return Layers(bronze_path, silver_path, paths)


def current_layers(spark: SparkSession, target: str) -> Layers:
    """The tables of the last refresh that passed the quality gate."""
    done = spark.read.parquet(f"{target}/{REFRESHES}")
    base = f"{target}/{done.agg(F.max_by('version', 'finished_at')).first()[0]}"
    names = (gold.FACT_TABLE, *gold.DIMENSION_KEYS)
    return Layers(f"{base}/bronze", f"{base}/silver", {name: f"{base}/gold/{name}" for name in names})


def study_from_silver(spark: SparkSession, silver_path: str, years=None) -> DataFrame:
    """Study admissions read from a stored Silver table; ``years`` prunes partitions."""
    from respira.operators.silver import study_admissions

    table = spark.read.parquet(silver_path)
    if years is not None:
        table = table.filter(F.col("admit_year").isin(list(years)))
    return study_admissions(table.drop("admit_year"))
