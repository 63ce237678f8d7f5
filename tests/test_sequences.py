"""Range-partitioned sequence steps against plain per-key windows, with one very hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators import sequences


def _data(spark):
    # Made-up rows: key 'hot' holds most rows (ties and NULL values included), others are small.
    rows = [("hot", i // 3, i % 7 if i % 11 else None) for i in range(600)]
    rows += [(f"k{j}", i, (i * j) % 13) for j in range(20) for i in range(j % 4 + 1)]
    rows += [(None, 1, 5), (None, 2, 3)]
    return spark.createDataFrame(rows, "k string, t int, v int").withColumn("id", F.monotonically_increasing_id())


def test_previous_row_matches_window(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r["id"]: (r["p_id"], r["p_v"]) for r in df.select(
        "id", F.lag("id").over(w).alias("p_id"), F.lag("v").over(w).alias("p_v")).collect()}
    for n in (1, 3, 8, 40, None):
        got = {r["id"]: (r["previous_id"], r["previous_v"])
               for r in sequences.previous_row(df, ["k"], ["t", "id"], ["id", "v"], partitions=n).collect()}
        assert got == want


def test_max_before_matches_window(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = {r["id"]: r["m"] for r in df.select("id", F.max("v").over(w).alias("m")).collect()}
    for n in (1, 3, 8, 40, None):
        got = {r["id"]: r["m"] for r in sequences.max_before(df, ["k"], ["t", "id"], "v", "m", partitions=n).collect()}
        assert got == want


def test_sum_through_matches_window(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r["id"]: r["s"] for r in df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s")).collect()}
    for n in (1, 3, 8, 40, None):
        got = {r["id"]: r["s"] for r in sequences.sum_through(df, ["k"], ["t", "id"], "v", "s", partitions=n).collect()}
        assert got == want
