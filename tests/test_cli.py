import os
import tempfile

from respira import cli
from respira.plans import materialize
from respira.sources.tables import read_table


def test_report_command_writes_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    assert cli.main(["report", "top_respiratory_diseases", "--tables", sf001, "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert 0 < len(rows) <= 10 and rows[0].rank == 1


def test_every_registered_report_is_reachable():
    for name in ("admissions_cube", "year_summary", "gold_quality_gate", "load_diff", "snapshot_as_of"):
        assert name in cli.REPORTS


def test_apply_brings_a_stored_fact_up_to_date(spark, odd):
    base = tempfile.mkdtemp(prefix="cli-")
    files, raw, towns = (read_table(spark, odd, n) for n in ("archive_files", "admissions_raw", "municipalities"))
    root = materialize.DEFAULT_LANDING_ROOT
    materialize.fact_for_listing(files.filter("load_id <= 60"), raw, towns, root).write.parquet(base + "/old")
    assert cli.main(["apply", "--tables", odd, "--fact", base + "/old", "--since", "60", "--out", base + "/new"]) == 0
    full = materialize.fact_for_listing(files, raw, towns, root)
    new = spark.read.parquet(base + "/new")
    assert new.exceptAll(full).isEmpty() and full.exceptAll(new).isEmpty()
