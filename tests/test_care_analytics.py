"""Episodes, provider mix, refill gaps and member months on small rows worked out by hand (all made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from carelake.operators import claims, drugs, enrollment, quality, staging
from carelake.sources import raw
from tests.oracle import spark_rows


def day(text):
    return dt.date.fromisoformat(text)


def test_claims_join_into_episodes(spark):
    rows = [("a", "p", "2020-01-01", "2020-01-05", "60", 10), ("b", "p", "2020-01-01", "2020-01-02", "40", None),
            ("c", "p", "2020-02-04", "2020-02-04", "40", 5),      # 30 days after the latest end
            ("d", "p", "2020-03-06", "2020-03-07", None, None),   # 31 days after it
            ("e", "p", "2020-03-06", "2020-03-01", "60", 1), ("f", None, "2020-03-06", "2020-03-06", "60", 1),
            ("g", "q", "2020-01-03", "2020-12-31", "40", 2), ("h", "q", "2020-06-01", "2020-06-02", "60", 2),
            ("i", "q", "2021-01-30", "2021-01-30", "40", 2)]
    headers = spark.createDataFrame([(i, p, day(a), day(b), t, None if m is None else Decimal(m)) for i, p, a, b, t, m in rows],
                                    "claim_id string, beneficiary_id string, claim_start_date date, claim_end_date date, "
                                    "claim_type_cd string, payment_amount decimal(20,2)")
    codes = spark.createDataFrame([("60", "INP"), ("40", "OUT")], "code string, category string")
    got = [tuple(r) for r in claims.care_episodes(headers, codes).orderBy("beneficiary_id", "episode_start").collect()]
    assert got == [
        ("p", day("2020-01-01"), day("2020-02-04"), 3, ["INP", "OUT"], Decimal(15)),
        ("p", day("2020-03-06"), day("2020-03-07"), 1, ["UNKNOWN"], None),
        ("q", day("2020-01-03"), day("2021-01-30"), 3, ["OUT", "INP"], Decimal(6))]


def test_provider_mix_beside_its_specialty(spark):
    lines = spark.createDataFrame(
        [("A", "E11.9", "e119", None), ("A", "I10", "E11", None), ("A", None, None, None), ("B", "I10", None, None),
         ("C", "I10", None, None), (None, "I10", None, None)],
        "provider_number string, diagnosis_code_1 string, diagnosis_code_2 string, diagnosis_code_3 string")
    registry = spark.createDataFrame(
        [("A", "01", 2), ("A", "09", 1), ("B", "00", 3), ("B", "01", 3), ("D", "01", 1)],
        "PRVDR_NUM string, PRVDR_SPCLTY_CD string, delivered_at int")
    got = sorted(spark_rows(claims.provider_specialty_mix(lines, registry)))
    third, quarter = round(1 / 3, 9), 0.25
    assert got == [("A", "01", "E11", 2, round(2 / 3, 9), 0.5), ("A", "01", "I10", 1, third, 2 * quarter),
                   ("B", "01", "I10", 1, 1.0, 0.5), ("C", None, "I10", 1, 1.0, 1.0)]


def test_refill_gaps(spark):
    fills = [("p", "x", "2020-01-01"), ("p", "x", "2020-01-01"), ("p", "x", "2020-01-31"), ("q", "x", "2020-01-01"),
             ("q", "x", "2020-01-31"), ("q", "y", "2020-01-31"), (None, "x", "2020-01-31"), ("q", "x", None)]
    events = spark.createDataFrame([(p, x, t and day(t)) for p, x, t in fills],
                                   "beneficiary_id string, product_service_id string, service_date date")
    got = sorted(spark_rows(drugs.refill_gap_distribution(events)))
    assert got == [("x", 0, 1, round(1 / 3, 9), round(1 / 3, 9)), ("x", 30, 2, round(2 / 3, 9), 1.0)]


def test_member_months(spark, lake_small):
    stg = staging.stg_beneficiaries(raw.beneficiary_raw(spark, lake_small)).limit(0)
    people = [("p", 2020, "99", 12, None, 6), ("q", 2020, None, 3, 9, None), ("r", 2020, "10", None, None, 0)]
    made = spark.createDataFrame(people, "beneficiary_id string, enrollment_year bigint, state_code string, "
                                         "part_a_months bigint, part_b_months bigint, part_d_months bigint")
    costs = spark.createDataFrame([("p", 2020, Decimal(42), Decimal(3)), ("p", 2021, Decimal(9), Decimal(9)), ("z", 2020, Decimal(9), Decimal(9))],
                                  "beneficiary_id string, year int, medical_paid decimal(20,2), drug_cost decimal(20,2)")
    got = spark_rows(enrollment.member_month_cost(stg.unionByName(made, allowMissingColumns=True), costs).orderBy("state_code"))
    assert got == [(2020, None, 2, 21, 6, Decimal(42), Decimal(3), 2.0, 0.5), (2020, "10", 1, 0, 0, Decimal(0), Decimal(0), None, None)]


def test_line_table_serves_the_analytics(spark, lake, tmp_path):
    path = str(tmp_path / "lines")
    table = claims.claim_line_table_job(spark, lake, path)
    distinct = {r["table_name"]: r["distinct_rows"] for r in quality.duplicate_rows_report(spark, lake).collect()}
    assert table.count() == distinct["claim_raw"]
    for job in (claims.claim_headers_job, claims.provider_claim_volume_job, claims.spending_by_type_year_job):
        assert sorted(map(repr, spark_rows(job(spark, lake, lines_table=path)))) == sorted(map(repr, spark_rows(job(spark, lake))))


def test_tied_deliveries_keep_the_greatest_event(spark, lake_small):
    source = raw.drug_event_raw(spark, lake_small)
    row = source.where("PDE_ID is not null").first().asDict()
    tied = [row | {"BENE_ID": 1, "source_file": "z"}, row | {"BENE_ID": 2, "source_file": "a"}, row | {"PDE_ID": None}] * 2
    events = staging.settled_drug_events(spark.createDataFrame(tied, source.schema))
    assert events.columns == staging.drug_events(source).columns
    assert events.where("prescription_event_id is not null").select("beneficiary_id").collect() == [("2",)]
    assert events.count() == 2
