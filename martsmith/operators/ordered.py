"""Neighbouring rows under an ordering, for checks that compare a row with the next or previous.

A window partitioned by a key sorts each key's rows in one task. When one key holds a large
share of the table that task becomes the bottleneck, so ``neighbour_values`` splits every key
into ordered slices, works within each slice, and looks up the neighbour of each slice's edge
row in a small table with one row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.sources.tables import materialize_shared


def neighbour_values(df: DataFrame, partition_by: list[str], order_by: list[str],
                     values: dict[str, str], direction: int,
                     slices: int | None = None, tie_breakers: list[str] = ()) -> DataFrame:
    """Add, for each row, columns from the previous (``direction=-1``) or next (``+1``) row.

    Rows are ordered within ``partition_by`` by ``order_by`` ascending, NULL first; ``values``
    maps output names to the source columns taken from the neighbour, which is NULL for the
    first (or last) row. Also adds ``_has_neighbour``. Rows that tie on every ordering column
    are ordered by ``tie_breakers`` (ascending), and arbitrarily when those tie as well.

    The table is range-partitioned on (partition_by, order_by, tie-breaker) into ``slices``
    sorted slices and written once to the shared folder; within a slice an ordinary
    window finds the neighbour. A key spread over several slices is stitched with one summary
    row per (slice, key).
    """
    spark = df.sparkSession
    # One slice per shuffle partition unless told otherwise.
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [F.col(c) for c in partition_by]
    order_by = list(order_by) + list(tie_breakers)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    # The slices are written once: the windows and the edge summary below must see the same
    # slice boundaries, and a recomputed range partitioning could sample different ones.
    ranged = materialize_shared(df.withColumn("_tie", tie)
                                .repartitionByRange(n, *keys, *order, F.col("_tie"))
                                .withColumn("_slice", F.spark_partition_id()), "slices")
    w = Window.partitionBy("_slice", *partition_by).orderBy(*order, F.col("_tie"))
    shift = F.lag if direction < 0 else F.lead
    local = ranged
    for out, src in values.items():
        local = local.withColumn(out, shift(F.col(src)).over(w))
    local = local.withColumn("_has_neighbour", shift(F.lit(1)).over(w).isNotNull())
    # An edge row has no neighbour inside its slice: the first row of each (slice, key) for a
    # previous-row lookup, the last for a next-row lookup. Its neighbour is the edge row of the
    # adjacent slice holding the key.
    summary_cols = list(set(values.values()))
    far_edge = F.row_number().over(
        Window.partitionBy("_slice", *partition_by)
        .orderBy(*([F.col(c).desc_nulls_last() for c in order_by] + [F.col("_tie").desc()]
                   if direction < 0 else order + [F.col("_tie")])))
    summary = (ranged.withColumn("_far", far_edge).where(F.col("_far") == 1)
               .select("_slice", *partition_by, *summary_cols))
    ws = Window.partitionBy(*partition_by).orderBy("_slice")
    adjacent = summary
    for src in summary_cols:
        adjacent = adjacent.withColumn(f"_adj_{src}", shift(F.col(src)).over(ws))
    adjacent = adjacent.withColumn("_adj_found", shift(F.lit(1)).over(ws).isNotNull())
    adjacent = adjacent.select("_slice", *partition_by,
                               *[F.col(f"_adj_{s}") for s in summary_cols], "_adj_found")
    joined = local.alias("l").join(adjacent.alias("a"),
                                   [F.col("l._slice") == F.col("a._slice")] +
                                   [F.col(f"l.{c}").eqNullSafe(F.col(f"a.{c}")) for c in partition_by],
                                   "left")
    fill = ~F.col("l._has_neighbour") & F.coalesce(F.col("a._adj_found"), F.lit(False))
    out_cols = [F.col(f"l.`{c}`") for c in df.columns]
    for out, src in values.items():
        out_cols.append(F.when(fill, F.col(f"a._adj_{src}")).otherwise(F.col(f"l.{out}")).alias(out))
    out_cols.append((F.col("l._has_neighbour") | fill).alias("_has_neighbour"))
    return joined.select(*out_cols)
