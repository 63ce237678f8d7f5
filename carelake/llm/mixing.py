"""Mix sources to target weights without repeating any document too often.

Targets come from capped water-filling: every source gets its weight's share of the words, a
source whose share exceeds ``max_epochs`` times its own words is clamped there, and the excess
goes to the others by weight until no share is too high.

A target is met by whole repetitions of all the source's documents and one part repetition: in
a seeded order that depends on the document id only, documents are taken again until the
target is reached, and the last one is taken in part. So the words taken match the target,
and a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import work_dir
from carelake.tables import write_table

WORD = r"[^\x20\x09-\x0D]+"

# Weights of the sources in order of name, used again from the start when they run out.
WEIGHTS = [5.0, 2.0, 1.0]

MAX_EPOCHS = 3

SEED = 1

# The seeded order is first cut into this many ranges, so that only one of a source is sorted.
RANGE_BITS = 12


def fill_level(sources: DataFrame, total: float, weight_col: str = "weight", cap_col: str = "cap") -> float:
    """Level at which ``min(cap, level * weight)`` adds up to ``total`` over all sources.

    Only sums reach the driver. The level rises with each pass and stops once no further
    source is clamped; without any weight below its cap it is infinite.
    """
    level, clamped = 0.0, -1
    while True:
        over = F.col(cap_col) < level * F.col(weight_col)
        row = sources.agg(
            F.count_if(over).alias("clamped"), F.sum(F.when(over, F.col(cap_col)).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(~over, F.col(weight_col)).otherwise(0.0)).alias("weight")).first()
        if not row["weight"]:
            return float("inf")
        if row["clamped"] == clamped:
            return level
        level, clamped = (total - row["fixed"]) / row["weight"], row["clamped"]


def source_plan(sized: DataFrame, weights: list[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source of ``sized`` (``source``, ``size``, ``place``): its target and how to meet it.

    ``epochs`` whole repetitions, then documents up to place ``cut``, of which those at ``cut``
    itself count for the share ``cut_share`` of their words.
    """
    spark = sized.sparkSession
    order = Window.orderBy(F.asc_nulls_last("source"))  # one row per source
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights))
    sources = write_table(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
            "source", "source_size", weight.alias("weight"), (max_epochs * F.col("source_size")).cast("double").alias("cap")),
        work_dir(spark, "mix-sources"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources, float(total))
    target = F.least("cap", F.lit(level) * F.col("weight"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("target", target).withColumn("epochs", epochs.cast("int"))
               .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
               .drop("weight", "cap"))

    def crossing(sums: DataFrame, step: str, rest: str) -> DataFrame:
        """For each source the step at which the running sum of sizes passes what is left to take."""
        running = F.sum("size").over(Window.partitionBy("source").orderBy(step).rowsBetween(Window.unboundedPreceding, 0))
        return (sums.withColumn("before", running - F.col("size"))
                .where((F.col("before") < F.col(rest)) & (F.col(rest) <= F.col("before") + F.col("size"))))

    ranged = sized.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("size"))
    left = sources.select(F.col("source").alias("of"), "rest")
    ranges = crossing(sums.join(left, F.col("source").eqNullSafe(F.col("of"))), "range", "rest").select(
        "of", F.col("range").alias("at"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = (ranged.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
              .groupBy("source", "place").agg(F.sum("size").alias("size"), F.min("rest").alias("rest")))
    cuts = crossing(inside, "place", "rest").select(
        F.col("source").alias("of"), F.col("place").alias("cut"),
        ((F.col("rest") - F.col("before")) / F.col("size")).alias("cut_share"))
    return sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        keep: list[str] | None = None, weights: list[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        seed: int = SEED) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words) to the ``keep`` columns (default: all).

    ``taken`` counts repetitions and never exceeds ``max_epochs`` times the size. A null text has
    size 0 and is never taken; a null source is a source of its own, the last in order. Rows
    with one id share a place in the seeded order and are cut alike. Input columns named like
    a new one are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("size", "source_size", "target", "taken")]
    row = {"__source": F.col(source_col).cast("string"),
           "__size": F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long"),
           "__place": F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))}
    sized = write_table(docs.select(row["__source"].alias("source"), row["__size"].alias("size"),
                                    row["__place"].alias("place")), work_dir(docs.sparkSession, "mix-sizes"))
    plan = write_table(source_plan(sized, weights, max_epochs), work_dir(docs.sparkSession, "mix-plan"))
    plan = plan.select(F.col("source").alias("__of"), F.struct("*").alias("__plan"))
    size, place, plan_of = F.col("__size"), F.col("__place"), F.col("__plan")
    part = (F.when(place < plan_of["cut"], size)
            .when(place == plan_of["cut"], F.floor(size * plan_of["cut_share"])).otherwise(0))
    return (docs.select(*keep, *[c.alias(name) for name, c in row.items()])
            .join(plan, F.col("__source").eqNullSafe(F.col("__of")))
            .select(*keep, size.alias("size"), plan_of["source_size"].alias("source_size"), plan_of["target"].alias("target"),
                    (plan_of["epochs"] * size + part).cast("long").alias("taken")))


def document_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix(spark.read.parquet(f"{lake_dir}/documents.parquet"), keep=["doc_id"])
