"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle sizes at run time
# (broadcasting a join side only once its materialised size is known to be small, splitting
# skewed partitions), timestamps are read in UTC, and the web UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    # Filters on archive names reach the archive reader and skip whole files.
    "spark.sql.python.filterPushdown.enabled": "true",
    # Streaming state (record keys seen, running counts) kept in RocksDB on local disk and in
    # checkpoints, not on the JVM heap, so it can grow with the data.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "respira", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master`` is left to the cluster manager when None. ``shuffle_partitions`` should be sized
    so one shuffle partition holds roughly 128-256 MB at the target scale; adaptive execution
    coalesces them when the data turns out smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells column names apart by letter case, for tables
    whose names differ in nothing else: Spark refuses to store or read those otherwise."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


# What a task that writes into folders reads at most, in bytes of Parquet.
FOLDER_WRITE_SPLIT = 32 * 1024 * 1024


@contextmanager
def small_splits(spark: SparkSession, most: int = FOLDER_WRITE_SPLIT):
    """Writes inside this block read at most ``most`` bytes of files per task; a lower limit of the session stays.

    To write into one folder per archive, a task first sorts its rows in memory, where they take over ten times
    their size in Parquet. The tasks of a small table are small anyway, but those of a large one read 128 MB."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    size, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", before.strip().lower()).groups()
    spark.conf.set(setting, str(min(most, int(size) << 10 * "bkmgtp".index(unit))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints under it, so every executor sees them and a
    lost executor does not lose them. On a cluster it must be set by whoever runs the job. A
    local-mode session, whose only machine is the driver, gets a fresh temporary folder when the
    setting is missing.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        value = tempfile.mkdtemp(prefix="respira-shared-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` write to the shared folder as well."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
