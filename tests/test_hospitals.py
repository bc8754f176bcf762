import datetime as dt

import pytest

from respira.operators import hospitals as h
from tests.compare import assert_same

CASES = [(h.hospital_load_peaks_job, h.HOSPITAL_LOAD_PEAKS_SQL), (h.catchment_areas_job, h.CATCHMENT_AREAS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_load_by_hand(spark):
    d = dt.date
    stays = spark.createDataFrame([
        ("1", "a", d(2014, 12, 30), d(2015, 1, 3)),   # two days of 2015
        ("1", "b", d(2015, 1, 2), d(2015, 1, 2)),     # home the same day
        ("1", "b", d(2015, 1, 2), d(2015, 1, 5)),     # continuation record
        ("1", "b", d(2015, 1, 4), d(2015, 1, 6)),
        ("2", "c", d(2024, 12, 31), d(2025, 2, 1)),
        ("2", "d", d(2016, 5, 2), d(2016, 5, 1)),     # ends before it begins
        ("2", "e", d(2016, 5, 2), None), (None, "f", d(2016, 5, 2), d(2016, 5, 3)),
    ], "hospital_municipality string, N_AIH string, admit_date date, discharge_date date").selectExpr(
        "*", "'J18' icd_category")
    got = sorted(tuple(r) for r in h.hospital_load_peaks(stays).collect())
    assert got == [("1", 2015, 6, 2, d(2015, 1, 2)), ("2", 2024, 1, 1, d(2024, 12, 31))]


def test_a_long_chain_is_one_area(spark):
    flows = [(f"{i:03}", f"{i + 1:03}") for i in range(1, 40)] + [("040", "039"), ("100", "100"), ("200", "201"),
                                                                  ("200", "100")]
    study = spark.createDataFrame(flows, "municipality_code string, hospital_municipality string").selectExpr(
        "*", "'J18' icd_category")
    places = study.select("municipality_code")
    got = {r.municipality_code: r for r in h.catchment_areas(study, places).collect()}
    assert {got[f"{i:03}"].area for i in range(1, 41)} == {"001"} and got["007"].municipalities == 40
    # Residence 200 is tied between 100 and 201; the smaller code wins, and 201 is nobody's main place.
    assert got["200"].area == "100" and "201" not in got
    assert tuple(got["100"])[2:] == (2, 3, 2, 2 / 3)
