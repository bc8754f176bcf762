"""Approximate and run-specific reports checked against brute-force answers from DuckDB."""

import pytest

from respira.operators import metrics as m
from respira.operators.silver import SILVER_SQL
from tests.compare import duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duckdb_rows(folder, "WITH " + SILVER_SQL + """
        SELECT CAST(year(admit_date) AS INTEGER), count(DISTINCT N_AIH) FROM study GROUP BY 1""")
    got = {r.year: r.distinct_aih for r in m.approx_distinct_admissions_job(spark, folder).collect()}
    assert set(got) == {y for y, _ in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_median_stay_rank_within_one_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duckdb_rows(folder, "WITH " + SILVER_SQL + """
        SELECT icd_category, list(stay_days ORDER BY stay_days) FROM resp
        WHERE stay_days IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    got = {r.icd_category: (r.n, r.median_stay) for r in m.median_stay_by_disease_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for category, values in exact.items():
        n, median = got[category]
        assert n == len(values)
        tolerance = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= tolerance + 0.5, (category, median)
