import pytest

from respira.operators import bronze as b
from respira.operators import quality as q
from tests.compare import assert_same

CASES = [
    (b.bronze_standardize_job, b.BRONZE_STANDARDIZE_SQL),
    (b.source_lineage_job, b.SOURCE_LINEAGE_SQL),
    (b.descriptor_defaults_job, b.DESCRIPTOR_DEFAULTS_SQL),
    (b.drop_null_columns_job, b.DROP_NULL_COLUMNS_SQL),
    (b.coerce_counts_job, b.COERCE_COUNTS_SQL),
    (b.coerce_amounts_job, b.COERCE_AMOUNTS_SQL),
    (b.bronze_admissions_job, b.BRONZE_ADMISSIONS_SQL),
    (b.bronze_generic_records_job, b.BRONZE_GENERIC_RECORDS_SQL),
    (b.union_batches_job, b.UNION_BATCHES_SQL),
    (q.check_unique_job, q.CHECK_UNIQUE_SQL),
    (q.check_not_null_job, q.CHECK_NOT_NULL_SQL),
    (q.check_accepted_values_job, q.CHECK_ACCEPTED_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_coercion_cases(spark):
    rows = [("42", "115.75"), (" 12 ", "1e3"), ("1.5", "1,5"), ("n/a", "1d"), (None, "NaN"),
            ("", "  250.00"), ("+5", ".5")]
    df = spark.createDataFrame(rows, "IDADE string, VAL_TOT string")
    got = [tuple(r) for r in b.coerce_numbers(df).collect()]
    assert got == [(42.0, 115.75), (12.0, 1000.0), (1.5, None), (None, None), (None, None),
                   (None, 250.0), (5.0, 0.5)]


def test_null_columns_drop_before_coercion(spark):
    rows = [(1, "x", None, "", "03"), (1, "x", None, "", "03")]
    df = spark.createDataFrame(rows, "file_id long, PESO string, CEP string, GESTAO string, NUM_FILHOS string")
    kept = b.coerce_numbers(b.drop_null_columns(df))
    assert kept.columns == ["file_id", "PESO", "GESTAO", "NUM_FILHOS"]
    assert [tuple(r) for r in kept.collect()][0] == (1, None, "", "03")
    full = b.drop_null_columns(b.standardize(df))
    assert "GESTAO" not in full.columns


def test_union_batches_allows_missing_columns(spark):
    one = spark.createDataFrame([(1, "a")], "k long, A string")
    two = spark.createDataFrame([(2, "b"), (2, "b")], "k long, B string")
    got = sorted(tuple(r) for r in b.union_batches([one, two]).collect())
    assert got == [(1, "a", None), (2, None, "b"), (2, None, "b")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_drop_set_equals_own_pass(spark, request, which):
    from respira.operators import audit
    from respira.sources.listing import listed_archives
    from respira.sources.tables import read_table

    folder = request.getfixturevalue(which)
    raw, files = read_table(spark, folder, "admissions_raw"), read_table(spark, folder, "archive_files")
    profile = audit.file_profile(raw, read_table(spark, folder, "other_records"))
    listed = listed_archives(files, "/mnt/landing/dbc").select("file_id")
    for ids in [listed] + [listed.filter(f"file_id = {r.file_id}") for r in listed.limit(4).collect()]:
        own = b.bronze_admissions(raw.join(ids, "file_id", "left_semi"), files, "/mnt/landing/dbc")
        from_profile = b.bronze_admissions(raw.join(ids, "file_id", "left_semi"), files, "/mnt/landing/dbc",
                                           audit.batch_null_columns(profile, ids))
        assert own.columns == from_profile.columns


def test_tasks_that_write_archives_read_little(spark):
    """Opening a file counts as 4 MB, so 128 files on 8 cores are dealt in 64 MB unless a task is held to 32."""
    source, target = b.new_output_dir(spark, "many-files"), b.new_output_dir(spark, "bronze")
    spark.range(0, 1280, 1, 128).selectExpr(
        "id", "'SIH' as system", "'2020' as dir_year", "'RDMA2001' as source_stem").write.parquet(source)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = spark.read.parquet(source)
    b.write_partitioned(rows, target)
    written = spark.read.parquet(target)
    assert written.count() == 1280
    # Each task writes a file of its own.
    assert len(written.inputFiles()) >= 16
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


@pytest.mark.parametrize("limit,used", [("128m", 32 << 20), ("134217728b", 32 << 20), ("1GB", 32 << 20), ("16MB", 16 << 20),
                                        ("65536", 65536)])
def test_a_lower_split_limit_stays(spark, limit, used):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, limit)
    try:
        with b.small_splits(spark):
            assert spark.conf.get(setting) == str(used)
        assert spark.conf.get(setting) == limit
    finally:
        spark.conf.set(setting, before)
