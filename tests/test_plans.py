"""Physical plans: pruned scans, broadcast lookups, hash aggregation, no Python in the reports,
partition pruning on the lake."""

import re

import pytest
from pyspark.sql import functions as F

from respira.operators import audit, gold, metrics, silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [metrics.top_respiratory_diseases_job, metrics.admissions_by_period_job, metrics.avg_cost_job,
           metrics.admissions_cube_job, metrics.admission_rate_job, metrics.cost_by_state_year_job,
           gold.fato_internacao_hospitalar_job, silver.filter_respiratory_job, audit.year_summary_job,
           audit.load_diff_job]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_flagship_scan_reads_only_used_columns(spark, sf001):
    plan = plan_of(metrics.top_respiratory_diseases_job(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    admissions = [s for s in scans if "DIAG_PRINC" in s]
    assert admissions and all(len(s.split(",")) <= 4 for s in admissions)
    assert "SortAggregate" not in plan


def test_lookup_joins_are_broadcast(spark, sf001):
    for job in (gold.fato_internacao_hospitalar_job, metrics.cost_by_state_year_job):
        plan = plan_of(job(spark, sf001))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_found_equals_converted_plus_failed(spark, odd):
    from respira.sources.tables import read_table

    outcomes = audit.file_outcomes(*(read_table(spark, odd, n) for n in
                                     ("archive_files", "admissions_raw", "other_records")),
                                   "/mnt/landing/dbc")
    ok, failed = audit.split_failures(outcomes)
    assert ok.count() + failed.count() == outcomes.count()
    assert failed.filter(F.col("error").isNull()).count() == 0


def test_incremental_batch_restricts_records_before_de_duplication(spark, sf001):
    from respira.plans import materialize as m

    files, raw, muni = m._inputs(spark, sf001)
    batch, _ = m.incremental_batch(files, raw, muni, m.DEFAULT_SPLIT_LOAD, "/mnt/landing/dbc")
    lines = plan_of(batch).splitlines()
    first_agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line and "SEQUENCIA" in line)
    semi = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    # Both semi-joins (current listing, archives of the batch) sit below the de-duplication.
    assert len(semi) >= 2 and all(i > first_agg for i in semi)
