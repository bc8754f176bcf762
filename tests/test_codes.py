import pytest

from respira.functions import cleaning as c
from respira.operators import silver as s
from tests.compare import assert_same

CASES = [
    (s.age_band_job, s.AGE_BAND_SQL),
    (s.decode_sex_job, s.DECODE_SEX_SQL),
    (s.normalize_icd_job, s.NORMALIZE_ICD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_hand_worked_codes(spark):
    from pyspark.sql import functions as F

    rows = [(" j18.9 ", "42", "4", "1"), ("J45", "1.5", "4", "3"), ("", "n/a", "4", "2"),
            ("0000", "7", "3", " 1 "), ("J18.9", "3", "5", "0"), (None, None, None, None),
            ("a00", " 80 ", "4", "")]
    df = spark.createDataFrame(rows, "d string, age string, unit string, sex string")
    got = [tuple(r) for r in df.select(
        c.icd_code(F.col("d")), c.icd_category(c.icd_code(F.col("d"))),
        c.age_band(F.col("age"), F.col("unit")), c.decode_sex(F.col("sex"))).collect()]
    assert got == [("J189", "J18", "40-59", "M"), ("J45", "J45", "unknown", "F"),
                   (None, None, "unknown", "F"), (None, None, "0-4", "M"),
                   ("J189", "J18", "80+", "unknown"), (None, None, "unknown", "unknown"),
                   ("A00", "A00", "80+", "unknown")]


def test_dates_and_money(spark):
    from pyspark.sql import functions as F

    rows = [("20200230", "115.755"), ("20200229", "1e3"), ("", "1,5"), ("2020-02-01", " 0.125 ")]
    df = spark.createDataFrame(rows, "d string, v string")
    got = [(None if r[0] is None else str(r[0]), None if r[1] is None else str(r[1]))
           for r in df.select(c.yyyymmdd_date(F.col("d")), c.money(F.col("v"))).collect()]
    assert got == [(None, "115.76"), ("2020-02-29", "1000.00"), (None, None), (None, "0.13")]


def test_sex_codes_can_be_stored(spark, tmp_path):
    codes = spark.createDataFrame([("1",), ("3",), ("3",), (None,)], "SEXO string")
    codes.write.parquet(f"{tmp_path}/admissions_raw.parquet")
    labels = s.decode_sex_job(spark, str(tmp_path))
    labels.write.parquet(f"{tmp_path}/labels")
    stored = labels.sparkSession.read.parquet(f"{tmp_path}/labels")
    assert stored.columns == ["SEXO", "sexo"]
    assert {tuple(r) for r in stored.collect()} == {("1", "M"), ("3", "F"), (None, "unknown")}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
