"""Predict each beneficiary's total cost in the following year, with a strict split in time.

A model for year t learns from pairs of a year before t and the year after it, up to t itself.
The predictions for the last year but one can therefore be compared with what
happened, and nothing of the last year has a part in them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators import claims, enrollment, staging
from carelake.session import work_dir
from carelake.sources import raw
from carelake.tables import write_table

FEATURES = ["total", "medical_paid", "claims", "fills", "before", "usual", "first_year", "known", "age", "female", "died"]

# Weight of the penalty on coefficients, which are of standardized features.
PENALTY = 0.01


def cost_features(costs: DataFrame, person_years: DataFrame) -> DataFrame:
    """One row per beneficiary and year with costs: what is known by then, and the following year's total.

    ``next_total`` is 0 where the beneficiary has no costs in the following year.
    """
    c = F.col
    years = Window.partitionBy("beneficiary_id").orderBy("year")
    year_at = lambda distance: F.coalesce(F.sum("total").over(years.rangeBetween(distance, distance)), F.lit(0))
    so_far = years.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    people = person_years.select(
        "beneficiary_id", c("enrollment_year").cast("int").alias("year"), F.lit(1.0).alias("known"),
        (c("enrollment_year") - F.year("birth_date")).cast("double").alias("age"), (c("gender") == "2").cast("double").alias("female"),
        (F.year("death_date") <= c("enrollment_year")).cast("double").alias("died"))
    table = costs.select(
        "beneficiary_id", c("year").cast("int").alias("year"), "total", c("medical_paid").cast("double").alias("medical_paid"),
        c("claims").cast("double").alias("claims"), c("fills").cast("double").alias("fills"), year_at(-1).cast("double").alias("before"),
        F.avg(c("total").cast("double")).over(so_far).alias("usual"), (F.count("*").over(so_far) == 1).cast("double").alias("first_year"),
        year_at(1).cast("decimal(21,2)").alias("next_total"))
    return table.join(people, ["beneficiary_id", "year"], "left").na.fill(0.0, ["known", "age", "female", "died"])


def _predictions(features: DataFrame, year: int) -> DataFrame:
    """Predicted following-year totals of the rows of ``year``, learned from pairs of years up to it."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features.withColumn("total", F.col("total").cast("double")))
    past = rows.where(F.col("year") < year).withColumn("label", F.col("next_total").cast("double"))
    known, mean, spread = past.agg(F.count("*"), F.avg("label"), F.stddev_pop("label")).first()
    asked = rows.where(F.col("year") == year).select("beneficiary_id", "year", "features")
    if known <= len(FEATURES) or not spread:
        # Too little has happened to learn more than the mean.
        return asked.select("beneficiary_id", "year", F.lit(float(mean or 0)).alias("predicted_next"))
    model = LinearRegression(solver="normal", regParam=PENALTY * spread, predictionCol="predicted").fit(past)
    # Costs are in cents; rounding also hides the order in which partitions are added up.
    return model.transform(asked).select("beneficiary_id", "year", F.round(F.greatest("predicted", F.lit(0.0)), 2).alias("predicted_next"))


def next_year_cost_prediction(costs: DataFrame, person_years: DataFrame) -> DataFrame:
    """Predictions for the last year with costs (forecasts) and the one before it (tests).

    ``costs`` has one row per beneficiary and year, ``person_years`` the snapshot of each beneficiary and
    year. ``actual_next`` is what a tested beneficiary cost in the following year, and null for forecasts.
    """
    spark = costs.sparkSession
    features = write_table(cost_features(costs, person_years), work_dir(spark, "cost-features"))
    last = features.agg(F.max("year")).first()[0]
    if last is None:
        return features.select("beneficiary_id", "year", "total", F.col("next_total").alias("actual_next"), F.lit(0.0).alias("predicted_next"))
    predicted = _predictions(features, last - 1).unionByName(_predictions(features, last))
    actual = F.when(F.col("year") < last, F.col("next_total")).alias("actual_next")
    return features.select("beneficiary_id", "year", "total", actual).join(predicted, ["beneficiary_id", "year"])


def next_year_cost_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    headers = claims.headers_from_lake(spark, root)
    costs = enrollment.annual_cost(headers, staging.settled_drug_events(raw.drug_event_raw(spark, root)))
    total = (F.col("medical_paid") + F.col("drug_cost")).cast("decimal(21,2)")
    stg = staging.stg_beneficiaries(raw.beneficiary_raw(spark, root))
    return next_year_cost_prediction(costs.withColumn("total", total), staging.person_years(stg))
