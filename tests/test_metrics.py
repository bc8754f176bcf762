import pytest

from respira.operators import metrics as m
from respira.operators import silver as s
from tests.compare import assert_same

CASES = [
    (s.silver_admissions_job, s.SILVER_ADMISSIONS_SQL),
    (s.silver_types_job, s.SILVER_TYPES_SQL),
    (s.filter_respiratory_job, s.FILTER_RESPIRATORY_SQL),
    (s.filter_study_window_job, s.FILTER_STUDY_WINDOW_SQL),
    (m.admissions_by_period_job, m.ADMISSIONS_BY_PERIOD_SQL),
    (m.avg_length_of_stay_job, m.AVG_LENGTH_OF_STAY_SQL),
    (m.avg_cost_job, m.AVG_COST_SQL),
    (m.cost_by_state_year_job, m.COST_BY_STATE_YEAR_SQL),
    (m.age_sex_distribution_job, m.AGE_SEX_DISTRIBUTION_SQL),
    (m.pandemic_comparison_job, m.PANDEMIC_COMPARISON_SQL),
    (m.pandemic_by_disease_job, m.PANDEMIC_BY_DISEASE_SQL),
    (m.admission_rate_job, m.ADMISSION_RATE_SQL),
    (m.respiratory_admission_rate_job, m.RESPIRATORY_ADMISSION_RATE_SQL),
    (m.admissions_cube_job, m.ADMISSIONS_CUBE_SQL),
    (m.top_respiratory_diseases_job, m.TOP_RESPIRATORY_DISEASES_SQL),
    (m.top_diseases_by_region_job, m.TOP_DISEASES_BY_REGION_SQL),
    (m.respiratory_monthly_by_region_job, m.RESPIRATORY_MONTHLY_BY_REGION_SQL),
    (m.stay_by_age_band_job, m.STAY_BY_AGE_BAND_SQL),
    (m.in_hospital_mortality_job, m.IN_HOSPITAL_MORTALITY_SQL),
    (m.late_billing_lag_job, m.LATE_BILLING_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
