"""Dealing rows into shards by a uniform random shuffle with exact shard sizes.

1. Rows fall into blocks by a hash, and each block is put in random order.
2. A communication matrix says how many rows each block sends to each shard. It is drawn from the
   multivariate hypergeometric distribution, row by row: exactly the counts that a uniform shuffle of
   all rows would give. Its columns add up to the shard sizes, which differ by one row at most.
3. Rows are exchanged, and each shard is put in random order again. For this a shard is ordered by
   ranges of a second hash, so that no task has to hold a whole shard.

Order comes from seeded hashes of the key columns, so a task that runs again gives the same rows the
same places. Rows that are equal in all key columns can change places with one another only.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows per block and per ordered range of a shard that one task sorts.
ROWS_PER_BLOCK = 1_000_000
#: Fewest blocks, so that small inputs are also sorted by more than one task.
LEAST_BLOCKS = 64


def shard_sizes(rows: int, shards: int) -> list[int]:
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def draw_count(good: int, bad: int, drawn: int, random: np.random.Generator) -> int:
    """How many of ``drawn`` rows out of ``good + bad`` are good: an exact hypergeometric draw for any table size.

    The probabilities follow from each other by their ratios, so no large factorials are needed. Counts over
    twelve standard deviations from the most likely one are left out; all of them together have less chance than
    the generator can resolve.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    rows = good + bad
    likely = min(max((drawn + 1) * (good + 1) // (rows + 2), low), high)
    reach = 50 + int(12 * math.sqrt(drawn * (good / rows) * (bad / rows) * ((rows - drawn) / max(1, rows - 1))))
    low, high = max(low, likely - reach), min(high, likely + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(chances, random.random() * chances[-1], side="right"))


def communication_matrix(block_rows: list[int], sizes: list[int], seed: int) -> list[list[int]]:
    """How many rows each block sends to each shard, drawn as a uniform shuffle would send them."""
    random, left, matrix = np.random.default_rng(seed), list(sizes), []
    for rows in block_rows:
        others, sent = sum(left), []
        for room in left:
            others -= room
            sent.append(draw_count(room, others, rows, random))
            rows -= sent[-1]
        left = [room - n for room, n in zip(left, sent)]
        matrix.append(sent)
    return matrix


def deal(df: DataFrame, shards: int, key: list[str], seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Columns of ``df`` that have these names are replaced. ``key`` should tell rows apart: rows with
    equal keys, NULL included, share a block. An empty ``df`` gives an empty result.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")

    def hashed(part: str):
        return F.xxhash64(F.lit(f"{part}{seed}"), *key)

    rows = df.count()
    blocks = max(LEAST_BLOCKS, -(-rows // ROWS_PER_BLOCK))
    placed = df.withColumn("_block", F.pmod(hashed("block"), F.lit(blocks)).cast("int"))
    counts = {r._block: r.n for r in placed.groupBy("_block").agg(F.count("*").alias("n")).collect()}
    order = sorted(counts)
    matrix = communication_matrix([counts[b] for b in order], shard_sizes(rows, shards), seed)
    bounds = spark.createDataFrame(
        [(b, np.cumsum(sent).tolist()) for b, sent in zip(order, matrix)], "_block int, _bounds array<bigint>")

    first = Window.partitionBy("_block").orderBy(hashed("first"), *key)
    sent = (placed.withColumn("_place", F.row_number().over(first))
            .join(F.broadcast(bounds), "_block")  # one row per block of a million rows
            .withColumn("shard", F.size(F.filter("_bounds", lambda b: b < F.col("_place"))))
            .withColumn("_second", hashed("second"))
            .withColumn("_range", F.pmod(F.shiftright("_second", 32), F.lit(max(1, blocks // shards))).cast("int"))
            .drop("_block", "_bounds", "_place"))
    ranges = sent.groupBy("shard", "_range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("shard", "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    again = Window.partitionBy("shard", "_range").orderBy("_second", *key)
    return (sent.withColumn("_place", F.row_number().over(again) - 1)
            .join(F.broadcast(offsets), ["shard", "_range"])  # as many rows as blocks, or shards
            .withColumn("slot", F.col("_offset") + F.col("_place"))
            .drop("_range", "_second", "_place", "_offset"))
