import pytest
from pyspark.sql import functions as F

from respira.operators import gold as g
from respira.operators.silver import silver_from_tables
from respira.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (g.fato_internacao_hospitalar_job, g.FATO_INTERNACAO_HOSPITALAR_SQL),
    (g.gold_star_schema_job, g.GOLD_STAR_SCHEMA_SQL),
    (g.dim_localidade_job, g.DIM_LOCALIDADE_SQL),
    (g.dim_tempo_job, g.DIM_TEMPO_SQL),
    (g.dim_faixa_etaria_sexo_job, g.DIM_FAIXA_ETARIA_SEXO_SQL),
    (g.dim_doenca_job, g.DIM_DOENCA_SQL),
    (g.dim_procedimento_job, g.DIM_PROCEDIMENTO_SQL),
    (g.enrich_locality_job, g.ENRICH_LOCALITY_SQL),
    (g.enrich_time_job, g.ENRICH_TIME_SQL),
    (g.gold_quality_gate_job, g.GOLD_QUALITY_GATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_fact_keeps_every_row_and_has_no_orphans(spark, odd):
    silver = silver_from_tables(spark, odd)
    tables = g.star_schema(spark, silver, read_table(spark, odd, "municipalities"))
    assert tables[g.FACT_TABLE].count() == silver.count()
    dims = {n: tables[n] for n in g.DIMENSION_KEYS}
    assert g.orphan_keys(tables[g.FACT_TABLE], dims).count() == 0


def test_gate_counts_planted_faults(spark, sf001):
    from respira.operators.quality import QualityGateError, enforce

    silver = silver_from_tables(spark, sf001)
    tables = g.star_schema(spark, silver, read_table(spark, sf001, "municipalities"))
    dim = tables["dim_doenca"]
    tables["dim_doenca"] = dim.unionByName(dim.limit(2))
    pairs = tables["dim_faixa_etaria_sexo"]
    tables["dim_faixa_etaria_sexo"] = pairs.unionByName(
        spark.createDataFrame([("x|Q", "x", "Q")], pairs.schema))
    fact = tables[g.FACT_TABLE]
    tables[g.FACT_TABLE] = fact.withColumn(
        "icd_code", F.when(F.col("SEQUENCIA") % 100 == 1, F.lit(None)).otherwise(F.col("icd_code")))
    report = {(r.test, r.table_name, r.column_name): r.failures for r in g.gate_report(tables).collect()}
    assert report[("unique", "dim_doenca", "icd_code")] == 2
    assert report[("accepted_values", "dim_faixa_etaria_sexo", "sexo")] == 1
    assert report[("accepted_values", "dim_faixa_etaria_sexo", "faixa_etaria")] == 1
    expected_nulls = fact.filter(F.col("SEQUENCIA") % 100 == 1).count()
    assert report[("not_null", g.FACT_TABLE, "icd_code")] == expected_nulls > 0
    with pytest.raises(QualityGateError):
        enforce(g.gate_report(tables))


def test_orphan_keys_come_from_one_scan_of_the_fact(spark, tmp_path):
    columns = list(g.DIMENSION_KEYS.values())
    known = (20200101, "210005", "J189", "0301", "0-4|M")
    # A row that matches, twice; one that matches nowhere; one without keys.
    rows = [known, known, (-5, "x", "x", "x", " "), (None,) * 5]
    schema = ", ".join(f"{c} {'int' if c == 'date_key' else 'string'}" for c in columns)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/fact")
    members = spark.createDataFrame([known, (None,) * 5], schema)
    orphans = g.orphan_keys(spark.read.parquet(f"{tmp_path}/fact"),
                            {name: members.select(key) for name, key in g.DIMENSION_KEYS.items()})
    # A missing key matches nothing, not even a dimension row without one.
    keys = dict(zip(g.DIMENSION_KEYS, ("-5", "x", "x", "x", " ")))
    assert {tuple(r) for r in orphans.collect()} == {*keys.items(), *((name, None) for name in keys)}
    assert orphans.count() == 10
    assert orphans._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
