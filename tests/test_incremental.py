import tempfile

import pytest
from pyspark.sql import functions as F

from respira.operators import bronze, gold, silver
from respira.plans import incremental
from respira.sources.tables import read_table
from tests.compare import assert_same


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def inputs(spark, folder):
    return [read_table(spark, folder, n) for n in ("archive_files", "admissions_raw", "municipalities")]


def check_full_build(spark, lake, folder):
    """Every layer equals a build from scratch over the tables in ``folder``."""
    now = incremental.tables(spark, lake)
    assert rows(now["silver"]) == rows(silver.silver_admissions_job(spark, folder))
    files, records, places = inputs(spark, folder)
    built, _ = gold.build_gold(spark, folder)
    for name, table in built.items():
        assert rows(now[name].select(*table.columns)) == rows(table), name
    full = bronze.bronze_admissions(records, files, silver.DEFAULT_LANDING_ROOT)
    full = full.withColumn("system", F.coalesce("system", F.lit("unknown")))
    assert set(full.columns) == set(now["bronze"].columns)
    assert rows(now["bronze"].select(*full.columns)) == rows(full)


def test_refresh_equals_a_full_build(spark, odd):
    folder = odd
    files, records, places = inputs(spark, folder)
    lake = tempfile.mkdtemp(prefix="layers-")
    first = incremental.refresh(spark, files.filter("load_id <= 66"), records, places, lake)
    assert {r.action for r in first.collect()} == {"added"}
    changes = incremental.refresh(spark, files, records, places, lake)
    assert {r.action for r in changes.collect()} >= {"added", "replaced", "unchanged"}
    check_full_build(spark, lake, folder)
    # Nothing new has landed: nothing is written and nothing changes.
    before = incremental._log(spark, lake).count()
    again = incremental.refresh(spark, files, records, places, lake)
    assert [r.action for r in again.select("action").distinct().collect()] == ["unchanged"]
    assert incremental._log(spark, lake).count() == before


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_changes_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(incremental.incremental_refresh_job(spark, folder, 66), folder, incremental.INCREMENTAL_REFRESH_SQL)


def test_members_go_with_their_last_row_and_a_failure_changes_nothing(spark, sf001, monkeypatch):
    files, records, places = inputs(spark, sf001)
    lake = tempfile.mkdtemp(prefix="layers-")
    incremental.refresh(spark, files, records, places, lake)
    whole = {name: rows(table) for name, table in incremental.tables(spark, lake).items()}

    def fail(report):
        raise ValueError("gate")

    # One archive is withdrawn; its codes without another admission leave the dimensions.
    some = incremental.holdings(spark, lake).first().file_id
    fewer = files.filter(F.col("file_id") != some)
    with monkeypatch.context() as patched:
        patched.setattr(incremental, "enforce", fail)
        with pytest.raises(ValueError):
            incremental.refresh(spark, fewer, records, places, lake)
    assert {name: rows(table) for name, table in incremental.tables(spark, lake).items()} == whole
    incremental.refresh(spark, fewer, records, places, lake)
    now = incremental.tables(spark, lake)
    used = {r.icd_code for r in now["fato_internacao_hospitalar"].select("icd_code").distinct().collect()}
    assert {r.icd_code for r in now["dim_doenca"].collect()} == used | {"unknown"}


def test_fact_keys_follow_the_municipality_lookup(spark, sf001):
    files, records, places = inputs(spark, sf001)
    lake = tempfile.mkdtemp(prefix="layers-")
    incremental.refresh(spark, files, records, places, lake)
    code = (incremental.tables(spark, lake)["fato_internacao_hospitalar"]
            .filter("municipality_code != 'unknown'").first().municipality_code)
    fewer = places.filter(F.col("municipality_code") != code)
    changes = incremental.refresh(spark, files, records, fewer, lake)
    assert {"replaced"} <= {r.action for r in changes.collect()}
    fact = incremental.tables(spark, lake)["fato_internacao_hospitalar"]
    assert fact.filter(F.col("municipality_code") == code).isEmpty()


def test_empty_tables(spark, sf001):
    files, records, places = inputs(spark, sf001)
    lake = tempfile.mkdtemp(prefix="layers-")
    assert incremental.refresh(spark, files.limit(0), records, places, lake).isEmpty()
    assert all(incremental.tables(spark, lake)[n].isEmpty() for n in ("bronze", "silver", "fato_internacao_hospitalar"))


def test_rows_of_an_archive_are_the_member_counts_of_one_key(spark):
    # Made-up fact rows, some without codes and one twice.
    fact = spark.createDataFrame([(1, "J189", "03"), (1, "J189", "03"), (1, None, "04"), (2, None, None)],
                                 "file_id long, icd_code string, procedure_code string")
    counts = incremental.member_counts(fact)
    for column in incremental.COUNTED_KEYS:
        per_file = counts.filter(F.col("column_name") == column).groupBy("file_id").agg(F.sum("rows"))
        assert rows(per_file) == [(1, 3), (2, 1)]
