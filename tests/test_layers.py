import tempfile

import pytest

from respira.operators import metrics
from respira.plans.layers import current_layers, refresh_layers, study_from_silver


def test_reports_from_stored_silver_equal_reports_from_raw(spark, odd):
    target = tempfile.mkdtemp(prefix="layers-")
    layers = refresh_layers(spark, odd, target)
    from_silver = metrics.top_respiratory_diseases(study_from_silver(spark, layers.silver))
    from_raw = metrics.top_respiratory_diseases_job(spark, odd)
    assert [tuple(r) for r in from_silver.collect()] == [tuple(r) for r in from_raw.collect()]
    one_year = study_from_silver(spark, layers.silver, years=[2020])
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "admit_year" in plan
    assert {r[0] for r in one_year.selectExpr("year(admit_date)").distinct().collect()} <= {2020}
    assert set(layers.gold) == {"fato_internacao_hospitalar", "dim_tempo", "dim_localidade", "dim_doenca",
                                "dim_procedimento", "dim_faixa_etaria_sexo"}


def test_refreshed_silver_equals_the_silver_job(spark, odd):
    from respira.operators import silver

    target = tempfile.mkdtemp(prefix="layers-")
    layers = refresh_layers(spark, odd, target)
    stored = silver.read_silver(spark, layers.silver).select(*silver.SILVER_COLUMNS)
    built = silver.silver_admissions_job(spark, odd)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(stored) == rows(built)


def test_failed_refresh_leaves_the_last_good_tables(spark, odd, monkeypatch):
    from respira.plans import layers as module

    target = tempfile.mkdtemp(prefix="layers-")
    good = refresh_layers(spark, odd, target)
    assert current_layers(spark, target) == good

    def fail(report):
        raise ValueError("gate")

    monkeypatch.setattr(module, "enforce", fail)
    with pytest.raises(ValueError):
        refresh_layers(spark, odd, target)
    assert current_layers(spark, target) == good
    assert spark.read.parquet(good.silver).count() > 0
