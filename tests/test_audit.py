import pytest

from respira.operators import audit as a
from tests.compare import assert_same

CASES = [
    (a.split_failures_job, a.SPLIT_FAILURES_SQL),
    (a.year_summary_job, a.YEAR_SUMMARY_SQL),
    (a.run_totals_job, a.RUN_TOTALS_SQL),
    (a.ordered_years_job, a.ORDERED_YEARS_SQL),
    (a.published_preview_job, a.PUBLISHED_PREVIEW_SQL),
    (a.upload_outcomes_job, a.UPLOAD_OUTCOMES_SQL),
    (a.load_diff_job, a.LOAD_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_load_diff_counts_revisions_once_each_side(spark):
    files = spark.createDataFrame(
        [(1, "/r/2020/A.dbc", 5, 1), (2, "/r/2020/A.dbc", 5, 2), (3, "/r/2020/B.dbc", 5, 1)],
        "file_id long, path string, length long, load_id long")
    recs = spark.createDataFrame(
        [(1, 1, "x", "10"), (1, 2, "y", "20"), (1, 3, "y", "20"), (1, 4, None, "5"),
         (2, 1, "x", "11"), (2, 2, "y", "20"), (2, 3, None, "5"), (2, 4, "z", "1"),
         (3, 1, "q", "1")],
        "file_id long, SEQUENCIA long, A string, B string")
    got = a.load_diff(files, [(recs, "SEQUENCIA")]).collect()
    assert [(r.old_file_id, r.new_file_id, r.old_records, r.new_records, r.removed, r.added)
            for r in got] == [(1, 2, 4, 4, 2, 2)]


def test_summary_reports_zeros_for_an_empty_year(spark):
    years = spark.createDataFrame([("2020",), ("2021",)], "dir_year string")
    outcomes = spark.createDataFrame(
        [(1, "2020", "/r/2020/a.dbc", True), (2, "2020", "/r/2020/b.dbc", False)],
        "file_id long, dir_year string, path string, converted boolean")
    log = spark.createDataFrame([(1, "success")], "file_id long, status string")
    rows = {r.dir_year: r for r in a.year_summary(years, outcomes, log).collect()}
    assert (rows["2021"].total_files, rows["2021"].errors) == (0, [])
    assert (rows["2020"].processed, rows["2020"].uploaded, rows["2020"].errors) == (1, 1, ["/r/2020/b.dbc"])
    totals = a.run_totals(a.year_summary(years, outcomes, log)).first()
    assert (totals.total_files, totals.errors, totals.publish_errors) == (2, 1, 0)
