import pytest

from tests.oracle import assert_matches, duck
from tests.test_importance import CASES as IMPORTANCE_CASES
from tests.test_splits import CASES as SPLIT_CASES
from tests.test_trials import CASES as TRIAL_CASES

ALL = TRIAL_CASES + SPLIT_CASES + IMPORTANCE_CASES


@pytest.mark.parametrize("job,sql", ALL, ids=[c[0].__name__ for c in ALL])
def test_jobs_on_odd_rows_match_reference_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck(odd_dir), sql)
