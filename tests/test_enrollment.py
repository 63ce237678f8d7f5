import pytest

from carelake.operators import enrollment
from tests.oracle import assert_same

CASES = [
    (enrollment.beneficiary_history_job, enrollment.BENEFICIARY_HISTORY_SQL),
    (enrollment.age_distribution_job, enrollment.AGE_DISTRIBUTION_SQL),
    (enrollment.location_rollup_job, enrollment.LOCATION_ROLLUP_SQL),
    (enrollment.mortality_by_year_job, enrollment.MORTALITY_BY_YEAR_SQL),
    (enrollment.dual_eligible_share_job, enrollment.DUAL_ELIGIBLE_SHARE_SQL),
    (enrollment.coverage_month_summary_job, enrollment.COVERAGE_MONTH_SUMMARY_SQL),
    (enrollment.enrollment_gaps_job, enrollment.ENROLLMENT_GAPS_SQL),
    (enrollment.beneficiary_annual_cost_job, enrollment.BENEFICIARY_ANNUAL_COST_SQL),
    (enrollment.service_after_death_job, enrollment.SERVICE_AFTER_DEATH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, lake, job, sql):
    assert_same(job(spark, lake), lake, sql)
