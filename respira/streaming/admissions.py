"""Admission counts per admission month, kept up to date as decoded records stream in.

The stream counts records per archive and month, whatever the listing says. Each micro-batch then adds up
the archives that are current now, so the rows of a superseded version leave the counts as soon as the
listing names its successor. Exact repeats of a record count once: the state holds one bit per position in
an archive, not one entry per record. Counts are keyed by admission month, not billing month, so a record
billed years late still updates its own month. The result is small (one row per month) and is rewritten
whole by each micro-batch, which makes replaying a batch harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from respira.functions.cleaning import yyyymmdd_date
from respira.operators.silver import STUDY_END, STUDY_START
from respira.streaming.files import landed_files


def positions_by_month(records: DataFrame, start: dt.date = STUDY_START,
                       end: dt.date = STUDY_END) -> DataFrame:
    """Per archive, admission month in [start, end] and block of 32,768 positions: a bitmap of the
    positions (``SEQUENCIA``) seen."""
    admit = yyyymmdd_date(F.col("DT_INTER"))
    return (records.select("file_id", "SEQUENCIA", admit.alias("admit_date"))
            .filter(F.col("admit_date").between(F.lit(start), F.lit(end)))
            .groupBy("file_id", F.year("admit_date").cast("int").alias("year"),
                     F.month("admit_date").cast("int").alias("month"),
                     F.bitmap_bucket_number("SEQUENCIA").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("SEQUENCIA")).alias("positions")))


def admissions_by_month(positions: DataFrame, current_files: DataFrame) -> DataFrame:
    """Admissions per (year, month) over the archives in ``current_files`` (file_id)."""
    return (positions.join(current_files.select("file_id"), "file_id", "left_semi")
            .groupBy("year", "month").agg(F.sum(F.bitmap_count("positions")).alias("admissions")))


def start_admissions_by_month(spark: SparkSession, source_dir: str, schema, current_files: DataFrame,
                              output: str, checkpoint: str, files_per_batch: int | None = None,
                              every: str | None = None) -> StreamingQuery:
    """Process every record file available under ``source_dir`` and stop, or with ``every``
    (e.g. '10 minutes') keep running and pick up new files at that interval. Started again with
    the same checkpoint, it continues with files that arrived since."""
    stream = landed_files(spark, source_dir, schema, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        admissions_by_month(batch, current_files).write.mode("overwrite").parquet(output)

    return (positions_by_month(stream).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(every)).start())


def _trigger(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}
