"""Provider clusters and risk scores: structure, and a planted signal (rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.operators import models, staging
from carelake.sources import raw


def test_clusters_cover_each_provider_once(spark, lake_small):
    lines = staging.claim_lines(raw.claim_raw(spark, lake_small))
    out = models.provider_cost_clusters(lines, raw.claim_type_codes(spark, lake_small), k=4)
    rows = out.collect()
    providers = lines.where(F.col("provider_number").isNotNull()).select("provider_number").distinct().count()
    assert len(rows) == providers == len({r["provider_number"] for r in rows})
    assert {r["cluster"] for r in rows} <= set(range(4))
    assert all(r["distance"] >= 0 for r in rows)
    shares = [sum(r[c] for c in out.columns if c.startswith("share_")) for r in rows]
    assert all(abs(s - 1) < 1e-9 for s in shares)
    unusual = sum(r["unusual"] for r in rows)
    assert 0 < unusual <= 0.02 * len(rows) + 1


def _planted(spark):
    d = dt.date(2023, 1, 1)
    headers = spark.createDataFrame(
        [(f"c{i}", f"b{i % 20}", "71", f"p{i % 5}", d + dt.timedelta(days=i), Decimal("100.00")) for i in range(200)]
        + [("dead1", "b_dead", "71", "p9", dt.date(2024, 6, 1), Decimal("5000.00")),
           ("dead2", "b_dead", "71", "p9", dt.date(2024, 7, 1), Decimal("5000.00"))],
        "claim_id string, beneficiary_id string, claim_type_cd string, provider_number string, "
        "claim_start_date date, payment_amount decimal(20,2)")
    lines = headers.select("claim_id", "beneficiary_id", "provider_number",
                           F.col("payment_amount").cast("decimal(10,2)").alias("claim_payment_amount"))
    events = spark.createDataFrame(
        [(f"e{i}", "b_dead", "drugX", d + dt.timedelta(days=3 * i), 30, Decimal("10.00")) for i in range(12)]
        + [(f"f{i}", f"b{i}", "drugY", d + dt.timedelta(days=30 * i), 30, Decimal("10.00")) for i in range(12)],
        "prescription_event_id string, beneficiary_id string, product_service_id string, service_date date, "
        "days_supply bigint, total_cost decimal(10,2)")
    silver_df = spark.createDataFrame([("b_dead", dt.date(2024, 1, 1))] + [(f"b{i}", None) for i in range(20)],
                                      "beneficiary_id string, death_date date")
    return headers, lines, events, silver_df


def test_planted_beneficiary_and_provider_rank_first(spark):
    scores = models.fraud_risk_scores(*_planted(spark))
    top_bene = scores.where(F.col("entity_type") == "beneficiary").orderBy(F.col("risk_score").desc()).first()
    assert top_bene["entity_id"] == "b_dead"
    assert "after_death" in top_bene["signals"] and "early_refills" in top_bene["signals"]
    top_prov = scores.where(F.col("entity_type") == "provider").orderBy(F.col("risk_score").desc()).first()
    assert top_prov["entity_id"] == "p9"
