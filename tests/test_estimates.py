import datetime as dt

import numpy as np
import pytest

from respira.operators import estimates as e
from tests.compare import assert_same

CASES = [(e.excess_admissions_job, e.EXCESS_ADMISSIONS_SQL),
         (e.smoothed_admission_rate_job, e.SMOOTHED_ADMISSION_RATE_SQL),
         (e.stay_outcome_curves_job, e.STAY_OUTCOME_CURVES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_expected_admissions_equal_a_least_squares_fit(spark, sf01):
    series = [r for r in e.excess_admissions_job(spark, sf01).collect() if r.region_name == "Sudeste"]
    series.sort(key=lambda r: (r.year, r.month))
    design = np.array([[i, *[float(r.month == m) for m in range(1, 13)]] for i, r in enumerate(series)])
    y = np.array([r.admissions for r in series], float)
    fit = design @ np.linalg.lstsq(design[:62], y[:62], rcond=None)[0]
    assert len(series) == 120
    np.testing.assert_allclose([r.expected for r in series], fit, atol=1e-4)


def test_small_towns_are_drawn_to_their_state(spark):
    places = spark.createDataFrame([("1", "MA"), ("2", "MA"), ("3", "MA"), ("4", "PI")],
                                   "municipality_code string, uf string").selectExpr(
        "*", "'n' municipality_name", "'Nordeste' region_name")
    people = spark.createDataFrame([("1", 2020, 100), ("2", 2020, 900), ("3", 2020, 0), ("4", 2020, 50), ("5", 2020, 9)],
                                   "municipality_code string, ref_year int, population long")
    admitted = spark.createDataFrame([("1",)] * 40 + [("2",)] * 60 + [("3",)] * 2, "municipality_code string").selectExpr(
        "*", "date'2020-05-01' admit_date", "'J18' icd_category")
    got = {r.municipality_code: r for r in e.smoothed_admission_rate(admitted, places, people).collect()}
    # m = 100 / 1000; v = (100 * 0.3^2 + 900 * (1/30)^2) / 1000 - 0.1 * 2 / 1000 = 0.0098
    assert set(got) == {"1", "2", "3", "4"}
    assert got["1"].rate == pytest.approx(40000)
    assert got["1"].smoothed_rate == pytest.approx(1e5 * (0.1 + 0.3 * 0.0098 / (0.0098 + 0.001)))
    assert got["3"].rate is None and got["3"].smoothed_rate is None and got["3"].admissions == 2
    assert got["4"].rate == 0 and got["4"].smoothed_rate == 0


def test_outcome_curves_by_hand(spark):
    day = dt.date(2020, 1, 1)
    stays = spark.createDataFrame(
        [(day, "J18", 1, False, False), (day, "J18", 1, True, True), (day, "J18", 2, False, True),
         (day, "J18", 3, False, None), (day, "J18", 4, True, False), (day, "J18", None, True, False),
         (day, "J18", 2, None, False), (day, "I10", 2, True, False)],
        "admit_date date, icd_category string, stay_days long, death boolean, stays_on boolean")
    got = sorted(tuple(r) for r in e.stay_outcome_curves(stays).collect())
    # Of five, one dies and one leaves on day 1; one is lost sight of on day 2; of the two left, one leaves.
    expected = [("J18", 1, 5, 1, 1, 0.2, 0.2), ("J18", 2, 3, 0, 0, 0.2, 0.2), ("J18", 3, 2, 0, 1, 0.2, 0.5),
                ("J18", 4, 1, 1, 0, 0.5, 0.5)]
    assert [tuple(round(x, 9) if isinstance(x, float) else x for x in row)
            for row in got] == expected
