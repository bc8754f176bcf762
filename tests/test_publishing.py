import pytest

from respira.operators.audit import file_outcomes
from respira.operators.silver import DEFAULT_LANDING_ROOT
from respira.plans import publishing
from respira.session import new_output_dir
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_log_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(publishing.publish_with_retries_job(spark, folder), folder, publishing.PUBLISH_WITH_RETRIES_SQL)
