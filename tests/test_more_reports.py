import pytest

from respira.operators import metrics as m
from respira.operators import mortality as d
from tests.compare import assert_same

CASES = [
    (m.cost_by_procedure_job, m.COST_BY_PROCEDURE_SQL),
    (m.stay_consistency_job, m.STAY_CONSISTENCY_SQL),
    (m.respiratory_seasonality_job, m.RESPIRATORY_SEASONALITY_SQL),
    (d.respiratory_deaths_by_year_job, d.RESPIRATORY_DEATHS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_death_year_pivot(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("2022",), (" 22",), ("49",), ("50",), ("",), (None,), ("2x",)], "a string")
    assert [r[0] for r in df.select(d.death_year(F.col("a"))).collect()] == [2022, 2022, 2049, 1950, None, None, None]
