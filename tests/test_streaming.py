import datetime as dt
import os
import tempfile
from respira.streaming.admissions import admissions_by_month, positions_by_month, start_admissions_by_month
from respira.streaming.overdue import start_overdue_watch

RECORD_SCHEMA = "file_id long, SEQUENCIA long, DT_INTER string, ANO_CMPT string"


def test_counts_survive_restart_and_ignore_repeats_and_old_versions(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    current = spark.createDataFrame([(1,), (3,)], "file_id long")
    first = [(1, 1, "20200105", "2020"), (1, 2, "20200107", "2020"), (2, 1, "20200105", "2020")]
    # File 1 arrives again with an exact repeat; a record billed in 2023 for a 2020 admission;
    # one impossible date and one outside the study.
    second = [(1, 2, "20200107", "2020"), (3, 1, "20200210", "2023"), (3, 2, "20200230", "2020"),
              (3, 3, "20140101", "2014")]
    spark.createDataFrame(first, RECORD_SCHEMA).write.mode("append").parquet(src)
    start_admissions_by_month(spark, src, spark.createDataFrame([], RECORD_SCHEMA).schema,
                              current, out, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(2020, 1, 2)]
    spark.createDataFrame(second, RECORD_SCHEMA).write.mode("append").parquet(src)
    start_admissions_by_month(spark, src, spark.createDataFrame([], RECORD_SCHEMA).schema,
                              current, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(2020, 1, 2), (2020, 2, 1)]
    batch = spark.createDataFrame(first + second, RECORD_SCHEMA)
    assert got == sorted(tuple(r) for r in admissions_by_month(positions_by_month(batch), current).collect())


def test_superseded_rows_leave_the_counts(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"

    def run(rows, current):
        records = spark.createDataFrame(rows, RECORD_SCHEMA)
        records.write.mode("append").parquet(src)
        start_admissions_by_month(spark, src, records.schema, spark.createDataFrame(current, "file_id long"),
                                  out, ckpt).awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(out).collect())

    # Positions on both sides of a bitmap block's end.
    first = [(1, n, "20200105", "2020") for n in (1, 32768, 32769)] + [(2, 1, "20200301", "2020")]
    assert run(first, [(1,), (2,)]) == [(2020, 1, 3), (2020, 3, 1)]
    assert run([(3, 1, "20200105", "2020")], [(3,), (2,)]) == [(2020, 1, 1), (2020, 3, 1)]


LISTING_SCHEMA = "file_id long, path string, length long, modification_time timestamp, load_id int"


def _batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def _land_listing(spark, folder):
    """Three listing files, each with one archive."""
    for n in (1, 2, 3):
        row = (n, f"/land/2020/RDSP200{n}.dbc", 10, dt.datetime(2020, 6, n), 1)
        files = spark.createDataFrame([row], LISTING_SCHEMA)
        files.coalesce(1).write.mode("append").parquet(folder)
    return files.schema


def test_overdue_watch_takes_all_landed_files_in_one_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    schema = _land_listing(spark, f"{work}/src")
    reports = []
    for batches, limit in ((1, {}), (3, {"files_per_batch": 1})):
        out, ckpt = f"{work}/out-{batches}", f"{work}/ckpt-{batches}"
        start_overdue_watch(spark, f"{work}/src", schema, out, ckpt, states=("SP",), years=(2020, 2020),
                            **limit).awaitTermination()
        assert _batches(ckpt) == batches
        reports.append(sorted(str(r) for r in spark.read.parquet(out).collect()))
    assert reports[0] == reports[1]


def test_month_counts_take_all_landed_files_in_one_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    for n in (1, 2, 3):
        records = spark.createDataFrame([(n, 1, "20200105", "2020")], RECORD_SCHEMA)
        records.coalesce(1).write.mode("append").parquet(f"{work}/src")
    current = spark.createDataFrame([(1,), (2,), (3,)], "file_id long")
    start_admissions_by_month(spark, f"{work}/src", records.schema, current, f"{work}/out",
                              f"{work}/ckpt").awaitTermination()
    assert _batches(f"{work}/ckpt") == 1
    assert [tuple(r) for r in spark.read.parquet(f"{work}/out").collect()] == [(2020, 1, 3)]
