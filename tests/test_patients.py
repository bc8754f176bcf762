import datetime as dt

import pytest

from respira.operators import patients as p
from tests.compare import assert_same

CASES = [(p.readmissions_job, p.READMISSIONS_SQL), (p.patient_flows_job, p.PATIENT_FLOWS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_returns_within_thirty_days(spark):
    d = dt.date
    silver = spark.createDataFrame([
        ("a", d(2020, 1, 1), d(2020, 1, 5)),
        ("a", d(2020, 1, 5), d(2020, 1, 10)),   # continuation of the same stay
        ("b", d(2020, 1, 10), d(2020, 1, 12)),  # transfer on the day of discharge
        ("c", d(2020, 2, 11), d(2020, 12, 20)),  # 30 days after b, 32 after a
        ("d", d(2021, 1, 19), d(2021, 1, 20)),  # return in the next year
        ("e", d(2021, 5, 9), d(2021, 5, 1)),    # ends before it begins: not its own return
        ("f", None, d(2021, 5, 3)),
        ("g", d(2021, 1, 21), d(2021, 1, 22)),  # another patient
        ("h", d(2021, 1, 25), d(2021, 1, 26)),  # no patient known
    ], "N_AIH string, admit_date date, discharge_date date")
    patients = spark.createDataFrame([(n, 1) for n in "abcdef"] + [("g", 2)], "N_AIH string, patient_id long")
    got = sorted(tuple(r) for r in p.readmissions(p.hospital_stays(silver), patients).collect())
    assert got == [(2020, 3, 2, 2 / 3), (2021, 3, 0, 0.0)]


def test_main_destination(spark):
    study = spark.createDataFrame(
        [("1", "1", "J18"), ("1", "3", "J18"), ("1", "2", "J20"), ("1", None, "J18"), ("1", "2", "A00"),
         ("2", "2", "J18"), ("9", "1", "J18")],
        "municipality_code string, hospital_municipality string, icd_category string")
    places = spark.createDataFrame([("1",), ("1",), ("2",), ("3",)], "municipality_code string")
    got = sorted(tuple(r) for r in p.patient_flows(study, places).collect())
    assert got == [("1", 3, 2, 2 / 3, "2", 1), ("2", 1, 0, 0.0, None, 0)]
