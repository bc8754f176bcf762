"""Each report over five admissions, with the expected rows worked out by hand."""
from datetime import date
from decimal import Decimal

import pytest

from respira.operators import metrics as m

STUDY = [
    # Made-up admissions for the test.
    (date(2019, 1, 10), Decimal("100.00"), 2, "60-69", "M", "J18", True, False, "210010"),
    (date(2019, 1, 20), Decimal("200.01"), 4, "60-69", "F", "J18", True, True, "210010"),
    (date(2020, 2, 29), None, None, "0-4", "M", "J45", True, False, "210010"),
    (date(2020, 3, 1), Decimal("50.00"), 1, "60-69", "F", "I10", False, None, "310010"),
    (date(2020, 12, 31), Decimal("10.00"), 3, "60-69", "F", "J45", True, False, "999999"),
]
COLUMNS = ("admit_date date, cost decimal(12,2), stay_days int, faixa_etaria string, sexo string, "
           "icd_category string, respiratory boolean, death boolean, municipality_code string")


@pytest.fixture(scope="module")
def study(spark):
    return spark.createDataFrame(STUDY, COLUMNS)


@pytest.fixture(scope="module")
def towns(spark):
    # One code comes twice, in two spellings; it must not double its admissions or residents.
    return spark.createDataFrame(
        [("210010", "Town", "MA", "Nordeste"), ("210010", "TOWN", "MA", "Nordeste"), ("310010", "City", "MG", "Sudeste")],
        "municipality_code string, municipality_name string, uf string, region_name string")


@pytest.fixture(scope="module")
def residents(spark):
    return spark.createDataFrame([("210010", 2019, 1000), ("210010", 2020, 0), ("310010", 2019, 500)],
                                 "municipality_code string, ref_year int, population long")


def check(result, expected):
    got = sorted((tuple(r) for r in result.collect()), key=repr)
    expected = sorted(expected, key=repr)
    assert len(got) == len(expected)
    for row, wanted in zip(got, expected):
        assert row == tuple(pytest.approx(x) if isinstance(x, float) else x for x in wanted)


def test_volume(study):
    check(m.admissions_by_period(study), [
        (2019, 1, 0, 2), (2020, 2, 0, 1), (2020, 3, 0, 1), (2020, 12, 0, 1), (2019, None, 1, 2), (2020, None, 1, 3),
        (None, None, 3, 5)])


def test_stay(study):
    check(m.avg_length_of_stay(study), [(2019, 2, 2, 3.0), (2020, 3, 2, 2.0)])
    check(m.stay_by_age_band(study), [("60-69", 3, 3.0), ("0-4", 1, None)])


def test_cost(study, towns):
    check(m.avg_cost(study), [(2019, 2, Decimal("300.01"), 150.005), (2020, 2, Decimal("60.00"), 30.0)])
    check(m.cost_by_state_year(study, towns), [
        ("MA", 2019, 2, 2, Decimal("300.01"), 150.005), ("MA", 2020, 1, 0, None, None),
        ("MG", 2020, 1, 1, Decimal("50.00"), 50.0), (None, 2020, 1, 1, Decimal("10.00"), 10.0)])


def test_age_and_sex(study):
    check(m.age_sex_distribution(study), [("60-69", "M", 1, 0.2), ("60-69", "F", 3, 0.6), ("0-4", "M", 1, 0.2)])


def test_pandemic(study):
    # 62 months before March 2020 and 58 from then on.
    check(m.pandemic_comparison(study), [
        (3, 2, 3 / 62, 2 / 58, 124 / 174 - 1, 150.005, 30.0, 3.0, 2.0)])
    check(m.pandemic_by_disease(study), [("J18", 2, 0, -1.0), ("J45", 1, 1, 62 / 58 - 1)])


def test_rates(study, towns, residents):
    check(m.admission_rate(study, residents), [
        ("210010", 2019, 1000, 2, 200.0), ("210010", 2020, 0, 1, None), ("310010", 2019, 500, 0, 0.0)])
    check(m.respiratory_admission_rate(study, towns, residents), [
        ("MA", 2019, 1000, 2, 200.0), ("MA", 2020, 0, 1, None), ("MG", 2019, 500, 0, 0.0)])


def test_diseases(study, towns):
    # J18 and J45 tie; the smaller code comes first.
    check(m.top_respiratory_diseases(study, 1), [(1, "J18", 2)])
    check(m.top_diseases_by_region(study, towns, 1), [("Nordeste", 1, "J18", 2), (None, 1, "J45", 1)])
    check(m.in_hospital_mortality(study), [("J18", 2, 2, 1, 0.5), ("J45", 2, 2, 0, 0.0)])
    check(m.respiratory_monthly_by_region(study, towns), [
        ("2019-01", "Nordeste", 2), ("2020-02", "Nordeste", 1), ("2020-12", None, 1)])


def test_cube(study, towns):
    cube = m.admissions_cube(study, towns)
    assert cube.select("level").distinct().count() == 16
    check(cube.filter("level = 15").select("admissions"), [(5,)])
    check(cube.filter("level = 7").select("icd_category", "admissions"), [("J18", 2), ("J45", 2), ("I10", 1)])
    check(cube.filter("level = 14").select("uf", "admissions"), [("MA", 3), ("MG", 1), (None, 1)])
