"""Connected components of a graph that is held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import work_dir
from carelake.tables import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node in ``links`` (``src``, ``dst``).

    Each pass links the neighbours of a node to the smallest of them, first those larger than
    the node and then the node with those smaller. Chains shrink by half or more per pass, so
    the number of passes grows with the logarithm of the longest one. Passes are written to
    the shared work folder. The smallest neighbour comes from an aggregate and a join, so a
    node with very many links is split among tasks.
    """
    spark = links.sparkSession
    edges = write_table(links.select("src", "dst").where("src <> dst").distinct(), work_dir(spark, "links"))
    before = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        larger = (both.where("dst > src").join(least, "src")
                  .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())
        down = larger.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = (larger.join(down, "src")
                   .select(F.explode(F.array(F.struct("dst", "least"), F.struct(F.col("src").alias("dst"), "least"))).alias("e"))
                   .select(F.col("e.dst").alias("src"), F.col("e.least").alias("dst")).where("src <> dst").distinct())
        edges = write_table(smaller, work_dir(spark, "links"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return stars.union(edges.select("dst", "dst").distinct())
