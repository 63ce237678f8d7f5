from carelake.operators import silver, staging
from carelake.sources import raw
from tests.oracle import assert_same


def test_stg_beneficiaries_matches_sql(spark, lake):
    df = staging.stg_beneficiaries(raw.beneficiary_raw(spark, lake))
    assert_same(df, lake, staging.STG_BENEFICIARIES_SQL)


def test_stg_claims_matches_sql(spark, lake):
    df = staging.stg_claims(raw.claim_raw(spark, lake))
    assert_same(df, lake, staging.STG_CLAIMS_SQL)


def test_stg_part_d_events_matches_sql(spark, lake):
    df = staging.stg_part_d_events(raw.drug_event_raw(spark, lake))
    assert_same(df, lake, staging.STG_PART_D_EVENTS_SQL)


def test_silver_matches_sql(spark, lake):
    df = silver.silver_from_raw(raw.beneficiary_raw(spark, lake))
    assert_same(df, lake, silver.SILVER_BENEFICIARIES_SQL)


def test_silver_one_row_per_key(spark, lake):
    df = silver.silver_from_raw(raw.beneficiary_raw(spark, lake))
    assert df.count() == df.select("beneficiary_id").distinct().count()
