import pytest

from carelake.operators import quality
from tests.oracle import assert_same

CASES = [
    (quality.bronze_quality_report_job, quality.BRONZE_QUALITY_REPORT_SQL, True),
    (quality.bronze_load_validation, quality.BRONZE_LOAD_VALIDATION_SQL, False),
    (quality.model_test_suite, quality.MODEL_TEST_SUITE_SQL, False),
    (quality.claim_beneficiary_orphans, quality.CLAIM_BENEFICIARY_ORPHANS_SQL, False),
    (quality.drug_event_beneficiary_orphans, quality.DRUG_EVENT_BENEFICIARY_ORPHANS_SQL, False),
    (quality.claim_type_violations, quality.CLAIM_TYPE_VIOLATIONS_SQL, False),
    (quality.duplicate_event_ids, quality.DUPLICATE_EVENT_IDS_SQL, False),
    (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL, False),
    (quality.claim_date_anomalies, quality.CLAIM_DATE_ANOMALIES_SQL, False),
    (quality.claim_type_labels, quality.CLAIM_TYPE_LABELS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, lake, job, sql, ordered):
    assert_same(job(spark, lake), lake, sql, ordered=ordered)


MORE = [
    (quality.string_width_violations, quality.STRING_WIDTH_VIOLATIONS_SQL),
    (quality.cast_failures, quality.CAST_FAILURES_SQL),
    (quality.dataset_freshness, quality.DATASET_FRESHNESS_SQL),
    (quality.beneficiary_year_conflicts, quality.BENEFICIARY_YEAR_CONFLICTS_SQL),
    (quality.claim_quarantine, quality.CLAIM_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_reference_sql(spark, lake, job, sql):
    assert_same(job(spark, lake), lake, sql)


def test_trimmed_text_and_manifest(spark, lake):
    from carelake.operators import files
    from carelake.sources import raw
    assert_same(raw.trimmed_text(spark, lake), lake, raw.TRIMMED_TEXT_SQL)
    assert_same(files.file_manifest_job(spark, lake), lake, files.FILE_MANIFEST_SQL)
