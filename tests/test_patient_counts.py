import os
import tempfile

import pytest

from respira.plans import patient_counts as p
from respira.operators.silver import SILVER_SQL
from respira.sources.tables import read_table
from tests.compare import duckdb_rows

EXACT_SQL = "WITH " + SILVER_SQL + """,
loc AS (SELECT municipality_code, min(region_name) AS region_name FROM municipalities GROUP BY 1)
SELECT CAST(year(admit_date) AS INTEGER) AS year, region_name,
       CAST(grouping(year(admit_date), region_name) AS INTEGER) AS level, count(DISTINCT patient_id) AS patients
FROM study JOIN aih_patients USING (N_AIH) LEFT JOIN loc USING (municipality_code)
GROUP BY ROLLUP (year(admit_date), region_name)"""


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_estimates_are_close(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.year, r.region_name, r.level): r.patients for r in p.distinct_patients_job(spark, folder).collect()}
    exact = {row[:3]: row[3] for row in duckdb_rows(folder, EXACT_SQL)[1]}
    assert set(got) == set(exact)
    assert all(abs(got[key] - exact[key]) <= 0.05 * exact[key] for key in exact)


def test_a_reissue_replaces_only_its_own_summary(spark, odd):
    files, records, places, patients = (read_table(spark, odd, n) for n in (
        "archive_files", "admissions_raw", "municipalities", "aih_patients"))
    target = tempfile.mkdtemp(prefix="summaries-") + "/patients"

    def written():
        return {os.path.join(folder, name) for folder, _, found in os.walk(target) for name in found
                if name.endswith(".parquet")}

    p.update_summaries(files.filter("load_id <= 66"), records, places, patients, target)
    before = written()
    p.update_summaries(files, records, places, patients, target)
    replaced = {os.path.dirname(name) for name in before - written()}
    assert len(replaced) == 1
    # As good as summarising everything at once; merging in another order may move an estimate by a patient.
    once = {tuple(r)[:3]: r.patients for r in p.distinct_patients_job(spark, odd).collect()}
    assert {tuple(r)[:3]: r.patients for r in p.distinct_patients(files, target).collect()} == pytest.approx(once, rel=0.01)
