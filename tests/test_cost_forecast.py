"""Cost predictions: quality against the mean, and no look into the last year (costs are made up for the tests)."""

import os
import random

from pyspark.sql import functions as F

from carelake.operators import cost_forecast

COSTS = "beneficiary_id string, year int, claims long, fills long, medical_paid decimal(20,2), drug_cost decimal(20,2), total decimal(21,2)"
PEOPLE = "beneficiary_id string, enrollment_year long, birth_date date, gender string, death_date date"


def costs(spark, change=1.0):
    rng, rows = random.Random(5), []
    for person in range(300):
        level = rng.choice([100, 1000, 8000])
        for year in range(2018, 2024):
            if rng.random() < 0.8:
                amount = level * rng.uniform(0.6, 1.4) * (change if year == 2023 else 1)
                rows.append((str(person), year, 2, 1, round(amount, 2), 0.0, round(amount, 2)))
    table = spark.createDataFrame(rows, COSTS.replace("decimal(20,2)", "double").replace("decimal(21,2)", "double"))
    return table.select(*[F.col(c).cast(t) for c, t in (part.split(" ") for part in COSTS.split(", "))])


def errors(rows, mean):
    tests = [r for r in rows if r["actual_next"] is not None]
    square = lambda guess: sum((float(r["actual_next"]) - guess(r)) ** 2 for r in tests) / len(tests)
    return len(tests), square(lambda r: r["predicted_next"]), square(lambda r: mean)


def test_tests_do_not_see_the_last_year(spark):
    nobody = spark.createDataFrame([], PEOPLE)
    first, changed = (cost_forecast.next_year_cost_prediction(costs(spark, change), nobody).collect() for change in (1.0, 50.0))
    guesses = [{r["beneficiary_id"]: r["predicted_next"] for r in rows if r["year"] == 2022} for rows in (first, changed)]
    assert guesses[0] == guesses[1] and len(guesses[0]) > 200
    assert {r["year"] for r in first if r["actual_next"] is None} == {2023}
    past = costs(spark).where("year < 2022")
    following = past.select("beneficiary_id", (F.col("year")).alias("next"), "total").collect()
    by_year = {(r["beneficiary_id"], r["next"]): float(r["total"]) for r in following}
    by_year |= {(r["beneficiary_id"], 2022): float(r["total"]) for r in first if r["year"] == 2022}
    labels = [by_year.get((person, year + 1), 0.0) for person, year in by_year if year < 2022]
    count, model, mean = errors(first, sum(labels) / len(labels))
    assert count > 200 and model < 0.6 * mean


def test_few_or_no_costs(spark):
    nobody = spark.createDataFrame([], PEOPLE)
    assert cost_forecast.next_year_cost_prediction(costs(spark).limit(0), nobody).collect() == []
    rows = cost_forecast.next_year_cost_prediction(costs(spark).where("beneficiary_id = '1'"), nobody).collect()
    assert rows and all(r["predicted_next"] >= 0 for r in rows)


def test_predictions_of_a_lake_beat_the_mean(spark, lake_mid):
    lake = lake_mid.replace("sf0.01", "sf0.1")
    rows = cost_forecast.next_year_cost_prediction_job(spark, lake if os.path.isdir(lake) else lake_mid).collect()
    tests = [float(r["actual_next"]) for r in rows if r["actual_next"] is not None]
    count, model, mean = errors(rows, sum(tests) / len(tests))
    assert count >= 200 and model < mean
    assert len({(r["beneficiary_id"], r["year"]) for r in rows}) == len(rows)
