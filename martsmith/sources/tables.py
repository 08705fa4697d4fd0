"""Writing warehouse tables and publishing views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition column added to tables laid out by day.
DAY_COLUMN = "invoice_day"
#: Largest number of rows in one file of a day-partitioned table.
MAX_RECORDS_PER_FILE = 5_000_000


def materialize_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table as Parquet and return it read back, so later steps start from storage.

    An existing target is an error unless ``mode`` is ``append`` or ``overwrite``.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_shared(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the cluster's shared folder and read it back.

    This cuts the lineage in a single pass (a checkpoint computes its input twice) and the
    copy outlives any executor, so later stages never recompute the input.
    """
    from martsmith.session import new_run_dir
    return materialize_table(df, new_run_dir(df.sparkSession, purpose), mode="errorifexists")


def materialize_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store ``query`` in the catalog as a view, which runs anew on each read.

    Other sessions can read it, and it lives as long as the catalog does: with a metastore, longer than
    the application. The query may name stored tables and files, but no temporary view.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def day_of(col: Column | str, granularity: str = "day") -> Column:
    """Partition value of a timestamp: its day, or the first day of its month or year."""
    c = F.col(col) if isinstance(col, str) else col
    if granularity == "day":
        return F.to_date(c)
    if granularity in ("month", "year"):
        return F.to_date(F.date_trunc(granularity, c))
    raise ValueError(f"granularity must be day, month or year, not {granularity!r}")


def write_partitioned(df: DataFrame, path: str, time_col: str, cluster_by: list[str],
                      granularity: str = "day", mode: str = "errorifexists",
                      partitions: int | None = None) -> None:
    """Write a table partitioned by the day of ``time_col`` and sorted by ``cluster_by``.

    Rows are rebalanced on the day first, so a busy day is split over several tasks and files
    instead of landing in one, and each file is sorted by the clustering columns, whose Parquet
    min/max statistics let filters on them skip row groups. With ``partitions`` the rows are
    range-partitioned on (day, *cluster_by) into that many tasks instead. An
    existing target is an error unless ``mode`` says otherwise; with ``mode="overwrite"`` only
    the days present in ``df`` are replaced (dynamic partition overwrite).
    """
    keyed = df.withColumn(DAY_COLUMN, day_of(time_col, granularity))
    order = [DAY_COLUMN, *cluster_by]
    # Rebalancing on the day needs no sampling pass over the input; adaptive execution splits
    # a day that is too large for one task and merges small ones, sizing from measured bytes.
    spread = keyed.repartitionByRange(partitions, *order) if partitions else keyed.hint("rebalance", DAY_COLUMN)
    (spread.sortWithinPartitions(*order)
           .write.mode(mode)
           .option("partitionOverwriteMode", "dynamic")
           .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
           .partitionBy(DAY_COLUMN)
           .parquet(path))


def read_partitioned(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a day-partitioned table; ``columns`` selects the stored columns without the day."""
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_day(spark: SparkSession, path: str, day, columns: list[str]) -> DataFrame:
    """Rows of one day from a day-partitioned table; only that day's folder is read."""
    d = F.lit(day).cast("date")
    return spark.read.parquet(path).where(F.col(DAY_COLUMN) == d).select(*columns)
