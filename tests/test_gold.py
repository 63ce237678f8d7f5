"""Completion forecasts and the gold layer, on hand-worked rows (made up) and against plain Python."""

import datetime as dt
from decimal import Decimal

from carelake.operators import claims, enrollment, staging
from carelake.plans import gold
from carelake.sources import raw


def test_forecast_grows_young_months(spark):
    rows = [("2025-03-05", "2025-03-20", 100), ("2025-03-05", "2025-04-02", 50), ("2025-03-31", "2025-06-30", 30),
            ("2025-05-01", "2025-05-31", 10), ("2025-05-01", "2025-06-01", 10), ("2025-05-01", "2025-07-01", 7),
            ("2025-06-09", "2025-05-01", 40), ("2025-07-01", "2025-06-01", 99), ("2025-06-09", "2025-06-09", None),
            ("2025-04-01", "2025-09-09", 5), (None, "2025-06-09", 1)]
    lines = spark.createDataFrame(
        [(s and dt.date.fromisoformat(s), dt.datetime.fromisoformat(d), None if p is None else Decimal(p)) for s, d, p in rows],
        "claim_start_date date, delivered_at timestamp, claim_payment_amount decimal(10,2)")
    got = {str(r["month"])[:7]: (r["age"], r["paid_to_date"], round(r["expected_total"], 6), r["landed_total"])
           for r in claims.claims_completion_forecast(lines).collect()}
    # Growth from delay 0 to 1: (150 + 20) / (100 + 10); from 1 to 2: 150 / 150; from 2 to 3: 180 / 150.
    assert got == {"2025-03": (3, 180, 180.0, 180), "2025-04": (2, 0, 0.0, 5), "2025-05": (1, 20, 24.0, 27),
                   "2025-06": (0, 40, round(40 * 170 / 110 * 1.2, 6), 40)}


def test_facts_have_the_version_of_their_year(spark, lake):
    facts = gold.gold_layer_build_job(spark, lake).collect()
    versions = {}
    for v in enrollment.beneficiary_history(staging.stg_beneficiaries(raw.beneficiary_raw(spark, lake))).collect():
        versions.setdefault(v["beneficiary_id"], []).append(v)
    headers = claims.claim_headers_job(spark, lake).count()
    events = staging.drug_events(raw.drug_event_raw(spark, lake)).count()
    assert [sum(f["source"] == s for f in facts) for s in ("claim", "drug_event")] == [headers, events]
    for f in facts:
        year = f["service_date"] and f["service_date"].year
        valid = [v for v in versions.get(f["beneficiary_id"], []) if f["beneficiary_id"] is not None and year
                 and v["valid_from_year"] <= year and (v["valid_to_year"] is None or v["valid_to_year"] > year)]
        want = (valid[0]["version"], valid[0]["state_code"], valid[0]["dual_status"]) if valid else (None, None, None)
        assert (f["version"], f["state_code"], f["dual_status"]) == want
    assert any(f["version"] for f in facts)
