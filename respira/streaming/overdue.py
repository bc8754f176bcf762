"""Watching the landing area: monthly admission archives that are overdue, and late ones as they land.

An archive is due when the third month after its own begins. The clock is the latest landing time seen, not
the wall clock, so a replay of old listings gives the reports of that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from respira.functions import names
from respira.operators.archives import STATES, STUDY_YEARS, expected_monthly_archives
from respira.streaming.files import landed_files

DUE_AFTER_MONTHS = 3


def landings(archive_files: DataFrame, expected: DataFrame) -> DataFrame:
    """Per expected archive name: when it first landed with content. All other files share one row without a
    name, so the state stays as small as the calendar; ``seen_at`` is the latest landing of any file in a row."""
    name = names.upper_name(names.base_name(F.col("path")))
    files = archive_files.select(name.alias("upper_name"), "length", "modification_time")
    known = files.join(F.broadcast(expected.select("upper_name", F.lit(True).alias("known"))), "upper_name", "left")
    return (known.groupBy(F.when(F.col("known"), F.col("upper_name")).alias("upper_name"))
            .agg(F.min(F.when(F.col("length") > 0, F.col("modification_time"))).alias("landed_at"),
                 F.max("modification_time").alias("seen_at")))


def overdue_archives(landed: DataFrame, expected: DataFrame) -> DataFrame:
    """Archives that were not there when due, with the time at which they landed after all."""
    clock = landed.agg(F.max("seen_at").alias("now"))
    due = F.add_months(F.make_date("year", "month", F.lit(1)), DUE_AFTER_MONTHS).cast("timestamp")
    return (expected.withColumn("due_at", due)
            .join(clock, F.col("due_at") <= F.col("now"))
            .join(landed.filter("upper_name is not null").select("upper_name", "landed_at"), "upper_name", "left")
            .filter("landed_at is null or landed_at >= due_at")
            .select("uf", "year", "month", "due_at", "landed_at"))


def start_overdue_watch(spark: SparkSession, listing_dir: str, schema, output: str, checkpoint: str,
                        states=STATES, years=STUDY_YEARS, files_per_batch: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Follow the listing files under ``listing_dir`` and keep the report of overdue archives in ``output``
    current, rewriting it whole with every batch, so a batch repeated after a restart does no harm.

    Takes what is there and stops, or with ``every`` (e.g. '10 minutes') keeps running."""
    expected = expected_monthly_archives(spark, states, years)
    stream = landed_files(spark, listing_dir, schema, files_per_batch)

    def report(landed: DataFrame, batch_id: int) -> None:
        overdue_archives(landed, expected).coalesce(1).write.mode("overwrite").parquet(output)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (landings(stream, expected).writeStream.outputMode("complete").foreachBatch(report)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
