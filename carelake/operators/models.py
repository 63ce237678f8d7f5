"""Provider billing clusters and fraud-risk scores (Spark MLlib and native aggregates).

Both models work on per-entity feature tables built with partial aggregates, so a heavy
provider or beneficiary is reduced before any shuffle; MLlib then trains on one row per
entity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import claims, drugs, enrollment, silver, staging
from carelake.sources import raw
from carelake.tables import job_table, write_table

def setting_categories(codes_df: DataFrame) -> list[str]:
    """The care settings of the claim type codes, a short list, and the one for unlisted codes."""
    return sorted({row[0] for row in codes_df.select("category").distinct().collect()} | {"UNKNOWN"})


def provider_features(lines: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Per provider: share of lines in each setting, log mean and log median payment, volume."""
    categories = setting_categories(codes_df)
    base = claims.with_category(lines.where(F.col("provider_number").isNotNull()), codes_df)
    mix = base.groupBy("provider_number").pivot("category", categories).agg(F.count(F.lit(1)))
    money = base.groupBy("provider_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("claim_payment_amount").cast("double").alias("mean_payment"),
        F.percentile_approx("claim_payment_amount", 0.5, 1000).cast("double").alias("median_payment"))
    feats = money.join(mix, "provider_number")
    total = F.col("lines")
    return feats.select(
        "provider_number", "lines", "mean_payment", "median_payment",
        *[(F.coalesce(F.col(c), F.lit(0)) / total).alias(f"share_{c}") for c in categories],
        F.log1p(F.greatest(F.coalesce("mean_payment", F.lit(0.0)), F.lit(0.0))).alias("log_mean_payment"),
        F.log1p(F.greatest(F.coalesce("median_payment", F.lit(0.0)), F.lit(0.0))).alias("log_median_payment"),
        F.log1p("lines").alias("log_lines"))


def provider_cost_clusters(lines: DataFrame, codes_df: DataFrame, k: int = 8, seed: int = 7,
                           unusual_quantile: float = 0.99) -> DataFrame:
    """K-means clusters of providers by billing mix and payment level.

    ``distance`` is the provider's distance to its cluster centre in standardized feature
    space; ``unusual`` marks providers beyond the ``unusual_quantile`` of distances.
    """
    # Every pass of the fit reads the features again.
    feats = write_table(provider_features(lines, codes_df), job_table(lines.sparkSession, "provider_features"))
    shares = [name for name in feats.columns if name.startswith("share_")]
    inputs = shares + ["log_mean_payment", "log_median_payment", "log_lines"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    # k centres of a dozen coordinates each: model parameters, inlined as literals.
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in center]) for center in model.stages[-1].clusterCenters()])
    scored = model.transform(feats).withColumn("_v", vector_to_array("features"))
    mine = F.element_at(centers, F.col("cluster") + 1)
    squares = F.zip_with("_v", mine, lambda a, b: (a - b) * (a - b))
    scored = scored.withColumn("distance", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)))
    cutoff = scored.select(F.percentile_approx("distance", unusual_quantile, 10000)).scalar()
    return scored.select("provider_number", F.col("cluster").cast("int"), "lines", "mean_payment", "median_payment",
                         *shares, "distance",
                         (F.col("distance") > cutoff).alias("unusual"))


def provider_cost_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_cost_clusters(claims.lines_from_lake(spark, root), raw.claim_type_codes(spark, root))


def _zscores(df: DataFrame, signals: list[str]) -> DataFrame:
    """Standardize each signal over the population; the means and deviations are one row of scalars."""
    df = write_table(df, job_table(df.sparkSession, "risk_signals"))
    stats = df.agg(*[F.avg(s).alias(f"m_{s}") for s in signals],
                   *[F.stddev_pop(s).alias(f"s_{s}") for s in signals]).first()
    out = df
    for s in signals:
        mean, sd = stats[f"m_{s}"], stats[f"s_{s}"]
        out = out.withColumn(f"z_{s}", (F.col(s) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0))
    return out


def _score(df: DataFrame, entity_type: str, key: str, signals: list[str]) -> DataFrame:
    z = _zscores(df, signals)
    parts = [F.greatest(F.col(f"z_{s}"), F.lit(0.0)) for s in signals]
    score = reduce(lambda a, b: a + b, parts) / len(signals)
    reasons = F.filter(F.array(*[F.when(F.col(f"z_{s}") > 2, F.lit(s)) for s in signals]), lambda x: x.isNotNull())
    return z.select(F.lit(entity_type).alias("entity_type"), F.col(key).alias("entity_id"),
                    score.alias("risk_score"), reasons.alias("signals"))


def fraud_risk_scores(headers: DataFrame, lines: DataFrame, events: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Risk scores for beneficiaries and providers from claim and drug signals.

    Beneficiary signals: services after death, early refills, claims, total payments and
    distinct providers. Provider signals: payment outlier z-score against peers of the same
    claim type, mean payment, share of patients with services after death, and volume. The
    score is the mean of the positive standardized signals; ``signals`` names those more
    than two standard deviations above the population.
    """
    c = F.col
    after = enrollment.service_after_death(headers, events, silver_df)
    refills = drugs.early_refills(events)
    per_bene = (headers.where(c("beneficiary_id").isNotNull()).groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("payment_amount"), F.lit(0)).cast("double").alias("paid"),
        F.count_distinct("provider_number").alias("providers")))
    bene = (per_bene
            .join(after.groupBy("beneficiary_id").agg(F.count(F.lit(1)).alias("after_death")), "beneficiary_id", "full")
            .join(refills.groupBy("beneficiary_id").agg(F.count(F.lit(1)).alias("early_refills")), "beneficiary_id",
                  "full")
            .na.fill(0, ["claims", "paid", "providers", "after_death", "early_refills"]))
    bene_scores = _score(bene, "beneficiary", "beneficiary_id",
                         ["after_death", "early_refills", "claims", "paid", "providers"])
    outliers = claims.provider_payment_outliers(headers, min_claims=5, z_limit=float("-inf"))
    prov_z = outliers.groupBy("provider_number").agg(F.max("z").alias("peer_z"))
    dead_patients = after.where(c("source") == "claim").join(
        headers.select(c("claim_id").alias("record_id"), "provider_number"), "record_id").groupBy(
        "provider_number").agg(F.count_distinct("beneficiary_id").alias("after_death_patients"))
    prov = (lines.where(c("provider_number").isNotNull()).groupBy("provider_number").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("claim_payment_amount").cast("double").alias("mean_payment"))
        .join(prov_z, "provider_number", "left").join(dead_patients, "provider_number", "left")
        .na.fill(0, ["peer_z", "after_death_patients", "mean_payment"]))
    prov_scores = _score(prov, "provider", "provider_number", ["peer_z", "mean_payment", "after_death_patients",
                                                                "lines"])
    return bene_scores.unionByName(prov_scores)


def fraud_risk_scores_job(spark: SparkSession, root: str) -> DataFrame:
    lines = claims.lines_from_lake(spark, root)
    return fraud_risk_scores(claims.claim_headers(lines), lines, staging.drug_events(raw.drug_event_raw(spark, root)),
                             silver.silver_from_raw(raw.beneficiary_raw(spark, root)))
