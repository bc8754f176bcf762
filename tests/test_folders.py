import pytest

from respira.plans import folders as k
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(k.ingest_folders_job(spark, folder), folder, k.INGEST_FOLDERS_SQL)


def test_folders_above_files_count(spark):
    files = spark.createDataFrame([(1, "/l/a/b/x.dbc", 1), (2, "/l/y.csv", 1), (3, "/other/z.dbc", 1)],
                                  "file_id long, path string, load_id long")
    assert sorted(r.folder for r in k.folders_with_files(files, "/l/").collect()) == ["/l", "/l/a", "/l/a/b"]
