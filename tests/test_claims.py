import pytest

from carelake.operators import claims
from tests.oracle import assert_same

CASES = [
    (claims.claim_headers_job, claims.CLAIM_HEADERS_SQL),
    (claims.claim_facts_job, claims.CLAIM_FACTS_SQL),
    (claims.chronic_condition_prevalence_job, claims.CHRONIC_CONDITION_PREVALENCE_SQL),
    (claims.diagnosis_pairs_job, claims.DIAGNOSIS_PAIRS_SQL),
    (claims.utilization_by_person_year_job, claims.UTILIZATION_BY_PERSON_YEAR_SQL),
    (claims.inpatient_readmissions_job, claims.INPATIENT_READMISSIONS_SQL),
    (claims.spending_by_type_year_job, claims.SPENDING_BY_TYPE_YEAR_SQL),
    (claims.provider_claim_volume_job, claims.PROVIDER_CLAIM_VOLUME_SQL),
    (claims.provider_payment_percentiles_job, claims.PROVIDER_PAYMENT_PERCENTILES_SQL),
    (claims.provider_payment_outliers_job, claims.PROVIDER_PAYMENT_OUTLIERS_SQL),
    (claims.readmission_rates_job, claims.READMISSION_RATES_SQL),
    (claims.claim_landing_lag_job, claims.CLAIM_LANDING_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, lake, job, sql):
    assert_same(job(spark, lake), lake, sql)


def test_payment_outliers_mid_lake(spark, lake_mid):
    assert_same(claims.provider_payment_outliers_job(spark, lake_mid), lake_mid, claims.PROVIDER_PAYMENT_OUTLIERS_SQL)
