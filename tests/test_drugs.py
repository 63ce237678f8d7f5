import pytest

from carelake.operators import drugs
from tests.oracle import assert_same

CASES = [
    (drugs.top_drugs_job, drugs.TOP_DRUGS_SQL),
    (drugs.brand_generic_share_job, drugs.BRAND_GENERIC_SHARE_SQL),
    (drugs.patient_cost_share_job, drugs.PATIENT_COST_SHARE_SQL),
    (drugs.drug_days_covered_job, drugs.DRUG_DAYS_COVERED_SQL),
    (drugs.monthly_drug_spend_job, drugs.MONTHLY_DRUG_SPEND_SQL),
    (drugs.early_refills_job, drugs.EARLY_REFILLS_SQL),
    (drugs.late_event_counts_job, drugs.LATE_EVENT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, lake, job, sql):
    assert_same(job(spark, lake), lake, sql)
