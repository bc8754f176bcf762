import pytest

from respira.operators import archives as a
from tests.compare import assert_same

CASES = [
    (a.file_name_parts_job, a.FILE_NAME_PARTS_SQL),
    (a.classify_system_job, a.CLASSIFY_SYSTEM_SQL),
    (a.file_state_job, a.FILE_STATE_SQL),
    (a.file_year_job, a.FILE_YEAR_SQL),
    (a.file_month_job, a.FILE_MONTH_SQL),
    (a.landing_path_job, a.LANDING_PATH_SQL),
    (a.lake_key_job, a.LAKE_KEY_SQL),
    (a.file_manifest_job, a.FILE_MANIFEST_SQL),
    (a.year_discovery_job, a.YEAR_DISCOVERY_SQL),
    (a.filter_extension_job, a.FILTER_EXTENSION_SQL),
    (a.select_files_job, a.SELECT_FILES_SQL),
    (a.count_files_job, a.COUNT_FILES_SQL),
    (a.files_by_system_job, a.FILES_BY_SYSTEM_SQL),
    (a.missing_monthly_files_job, a.MISSING_MONTHLY_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


# Hand-worked archive names: (name, system, type, state, year, month).
NAMES = [
    ("RDMA2501.dbc", "SIH", "RD", "MA", 2025, 1),
    ("RDma2512.DBC", "SIH", "RD", "MA", 2025, 12),
    ("ERSP4912.dbc", "SIH", "ER", "SP", 2049, 12),
    ("RJRJ5001.dbc", "SIH", "RJ", "RJ", 1950, 1),
    ("DNMA2019.dbc", "SINASC", "DN", "MA", 2020, 19),
    ("PASP2301a.dbc", "SIA", "PA", "SP", 2023, 1),
    ("XXMA2501.dbc", None, None, "MA", 2025, 1),
    ("RDMAXX01.dbc", "SIH", "RD", "MA", None, 1),
    ("RDMA+501.dbc", "SIH", "RD", "MA", None, 1),
    ("RDMA25.dbc", "SIH", "RD", "MA", 2025, None),
    ("RDMA.dbc", "SIH", "RD", "MA", None, None),
    ("RD.dbc", "SIH", "RD", None, None, None),
]


def test_name_descriptor_cases(spark):
    from pyspark.sql import functions as F

    from respira.sources.listing import with_name_parts

    rows = [(i, f"/land/2025/{n}", 1, 1) for i, (n, *_rest) in enumerate(NAMES)]
    df = spark.createDataFrame(rows, "file_id long, path string, length long, load_id long")
    got = {r.file_name: (r.system, r.type, r.state, r.year, r.month)
           for r in with_name_parts(df).orderBy(F.col("file_id")).collect()}
    for name, *expected in NAMES:
        assert got[name] == tuple(expected), name


def test_select_files_is_case_sensitive_on_type(spark):
    from respira.sources.listing import select_files

    rows = [(1, "/l/2025/RDMA2501.dbc", 1, 1), (2, "/l/2025/RDma2512.DBC", 1, 1),
            (3, "/l/2025/rdma2502.dbc", 1, 1), (4, "/l/2024/RDMA2412.dbc", 1, 1),
            (5, "/l/2025/RDMA2501.csv", 1, 1), (6, "/l/2025/RDMA25.dbc", 1, 1)]
    df = spark.createDataFrame(rows, "file_id long, path string, length long, load_id long")
    assert sorted(r.file_id for r in select_files(df).collect()) == [1, 2, 6]
