"""Continuous ingestion: archives are published as their listing rows stream in.

Each micro-batch takes the newly landed listing rows, keeps those an ingestion run would list
(directly in a year folder, '.dbc' or '.DBC'), the latest copy of a path within the batch, and
publishes their records to the lake with dynamic partition overwrite, so a path landing again
replaces its earlier output, also when the new copy holds no records. Records come from decoding just the batch's archives (the default:
each batch reads only what landed), or from tables of already decoded records. Files with no
records get an error row in a table partitioned by batch id. Both writes replace exactly what the
batch owns, so a batch replayed after a restart leaves the same result; the checkpoint records
which listing files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from respira.operators.audit import file_outcomes
from respira.plans.lake import Sources, clear_emptied, keep_fields, publish, sources_from_archives
from respira.streaming.files import landed_files


def ingest_batch(batch: DataFrame, batch_id: int, records: Sources | None, lake: str, errors: str,
                 root: str, work: str | None = None, read_from: str | None = None) -> None:
    """Publish one micro-batch of listing rows. With ``records`` None the batch's archives are
    decoded (into ``work``/batch-<id>); otherwise their records are taken from ``records``."""
    spark = batch.sparkSession
    keep = ["file_id", "path", "length", "modification_time", "load_id"] + ([read_from] if read_from else [])
    listed = batch.select(*keep)
    if records is None:
        sources = sources_from_archives(spark, listed, f"{work}/batch-{batch_id}", read_from)
    else:
        sources = Sources(listed, records.admissions_raw, records.other_records).restricted_to(
            listed.select("file_id"))
    sources = Sources(listed.drop(read_from) if read_from else listed,
                      sources.admissions_raw, sources.other_records)
    outcomes = file_outcomes(sources.archive_files, sources.admissions_raw, sources.other_records,
                             root).persist()
    ok_ids = outcomes.filter(F.col("converted")).select("file_id")
    publish(sources.restricted_to(ok_ids), lake, root)
    emptied = outcomes.filter(~F.col("converted"))
    # Only the year folders of emptied archives are searched for their earlier rows, not the whole lake.
    years = [r.dir_year for r in emptied.select("dir_year").distinct().collect()]
    clear_emptied(spark, emptied, lake, years)
    if records is None:
        keep_fields(spark, f"{work}/batch-{batch_id}", lake)
    (emptied
     .select("file_id", "path", "error", F.lit(batch_id).alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(errors))
    outcomes.unpersist()


def start_archive_ingest(spark: SparkSession, listing_dir: str, schema, records: Sources | None,
                         lake: str, errors: str, checkpoint: str, root: str,
                         files_per_batch: int | None = None, every: str | None = None,
                         work: str | None = None, read_from: str | None = None) -> StreamingQuery:
    """Process every listing file available under ``listing_dir`` (oldest first) and stop, or
    with ``every`` (e.g. '10 minutes') keep running at that interval. Started again with the same
    checkpoint it continues with files that arrived since.

    Pass ``records=None`` and a ``work`` folder to decode each batch's archives (reading from the
    listed path, or from the column ``read_from``); pass decoded tables as ``records`` to take
    the records from them instead."""
    if records is None and not work:
        raise ValueError("decoding archives needs a work folder")
    stream = landed_files(spark, listing_dir, schema, files_per_batch)
    return (stream.writeStream
            .foreachBatch(lambda b, i: ingest_batch(b, i, records, lake, errors, root, work, read_from))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(every)).start())


def _trigger(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}
