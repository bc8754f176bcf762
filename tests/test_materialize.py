import pytest
from pyspark.sql import functions as F

from respira.operators.gold import FATO_INTERNACAO_HOSPITALAR_SQL
from respira.plans import materialize as mz
from tests.compare import assert_same


def snapshot_after_run_66(spark, folder):
    return mz.snapshot_as_of_job(spark, folder, load_id=66)


CASES = [
    (mz.materialize_table_job, FATO_INTERNACAO_HOSPITALAR_SQL),
    (mz.materialize_incremental_job, FATO_INTERNACAO_HOSPITALAR_SQL),
    (snapshot_after_run_66, mz.SNAPSHOT_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_invalid_batch_is_rejected_and_target_unchanged(spark):
    target = mz.new_output_dir(spark, "t")
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "file_id long, SEQUENCIA long, v string")
    mz.materialize_table(rows, target)
    bad = spark.createDataFrame([(2, 1, "c"), (2, 1, "d")], rows.schema)
    out = mz.new_output_dir(spark, "o")
    with pytest.raises(mz.InvalidBatchError):
        mz.apply_incremental(spark, target, bad, bad.select("file_id"), out)
    nulls = spark.createDataFrame([(2, None, "c")], rows.schema)
    with pytest.raises(mz.InvalidBatchError):
        mz.apply_incremental(spark, target, nulls, nulls.select("file_id"), out)
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, 1, "a"), (1, 2, "b")]
    with pytest.raises(ValueError):
        mz.apply_incremental(spark, target, rows, rows.select("file_id"), target)


def test_snapshot_picks_version_by_load(spark, sf001):
    from respira.sources.tables import read_table

    files = read_table(spark, sf001, "archive_files")
    raw = read_table(spark, sf001, "admissions_raw")
    early = mz.snapshot_as_of(files, raw, 66).filter(F.col("path").endswith("RDMA2003.dbc"))
    late = mz.snapshot_as_of(files, raw, 10**6).filter(F.col("path").endswith("RDMA2003.dbc"))
    assert {r.file_id for r in early.select("file_id").distinct().collect()} == {7100000000008}
    assert {r.file_id for r in late.select("file_id").distinct().collect()} == {7100000000009}
    assert mz.snapshot_as_of(files, raw, 0).count() == 0
