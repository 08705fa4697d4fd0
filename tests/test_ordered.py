"""The sliced neighbour lookup agrees with a plain window, also with one very large key."""

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from martsmith.operators.ordered import neighbour_values


def brute(df, keys, order, direction):
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    fn = F.lag if direction < 0 else F.lead
    return df.withColumn("n", fn("v").over(w))


def test_matches_window_with_hot_key_and_nulls(spark):
    rnd = random.Random(7)
    rows = [("hot", i, i * 10) for i in range(3000)]                 # one key holds most rows
    rows += [(f"k{rnd.randint(0, 40)}", rnd.randint(0, 500), rnd.randint(0, 99)) for _ in range(1500)]
    rows += [(None, 5, 1), (None, 6, 2), ("k1", None, 3)]
    df = spark.createDataFrame(rows, "k string, o long, v long").dropDuplicates(["k", "o"])
    for direction in (-1, 1):
        got = neighbour_values(df, ["k"], ["o"], {"n": "v"}, direction, slices=16).select("k", "o", "v", "n")
        want = brute(df, ["k"], ["o"], direction).select("k", "o", "v", "n")
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_ungrouped_order_spans_slices(spark):
    df = spark.range(2000).select(F.col("id").alias("o"), (F.col("id") * 2).alias("v"))
    got = neighbour_values(df, [], ["o"], {"n": "v"}, -1, slices=8)
    assert got.where("n is null").count() == 1
    assert got.where("o > 0 and n <> (o - 1) * 2").count() == 0
