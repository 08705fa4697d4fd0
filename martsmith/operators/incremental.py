"""Incremental loads: merge a delivery into staging and extend the marts without rebuilding them.

Each function returns the rows a later run adds or the table it leaves; storage is handled by
:mod:`martsmith.plans.warehouse`. Increments are anti-joins against stored keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.marts import datetime_rows, dim_customer, dim_product, fact_sales
from martsmith.operators.staging import stg_invoices

#: Cutoff used when the stored staging table has no datetime yet.
EMPTY_CUTOFF = "1900-01-01 00:00:00"


def merge_upsert(existing: DataFrame, batch: DataFrame, unique_key: str) -> DataFrame:
    """Keyed upsert of ``batch`` into ``existing``.

    A batch row whose key equals that of stored rows overwrites every column of each of them;
    batch rows matching no stored row are inserted, even when several share a key; stored
    rows without a matching batch row stay. NULL keys never match. Two batch rows matching the
    same stored key fail the query when it runs.
    """
    k = unique_key
    batch = batch.select(*existing.columns)
    # Batch rows are joined to the stored rows, so these are not sorted or moved for a batch that fits a broadcast.
    # A key that several batch rows hold fails when it meets a stored row. Counting the rows of a key takes no sort.
    keyed = batch.where(F.col(k).isNotNull())
    by_key = (keyed.select(F.col(k).alias("_key"), F.struct(*batch.columns).alias("_new"))
              .join(keyed.groupBy(F.col(k).alias("_key")).agg(F.count("*").alias("_rows")), "_key"))
    one_row = F.when(F.col("_rows") > 1, F.raise_error(
        F.concat(F.lit("several batch rows match stored key "), F.col("_key"))).cast(by_key.schema["_new"].dataType)
    ).otherwise(F.col("_new"))
    merged = (existing.join(by_key, F.col(k) == F.col("_key"), "left")
              .withColumn("_new", F.when(F.col("_key").isNotNull(), one_row))
              .select(*(F.when(F.col("_key").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in existing.columns)))
    return merged.unionByName(batch.join(stored_keys(existing, batch, k), k, "left_anti").select(*existing.columns))


def stored_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The keys of ``batch`` that ``existing`` holds. Stored keys that the batch doesn't hold are not shuffled."""
    return existing.select(key).join(batch.select(key), key, "left_semi").distinct()


def staging_cutoff(existing: DataFrame):
    """Latest stored invoice datetime, or 1900-01-01 when there is none, as a scalar Column."""
    return existing.agg(F.coalesce(F.max("invoice_datetime"),
                                   F.lit(EMPTY_CUTOFF).cast("timestamp_ntz"))).scalar()


def new_staging_rows(raw_batch: DataFrame, existing: DataFrame, loaded_at=None) -> DataFrame:
    """Staged delivery rows strictly later than the stored cutoff.

    Late, equal-time and NULL-date rows are skipped; a full refresh recovers them.
    """
    staged = stg_invoices(raw_batch.select(*[c for c in raw_batch.columns if c != "SentAt"]),
                          loaded_at)
    return staged.where(F.col("invoice_datetime") > staging_cutoff(existing))


#: Columns that decide which of several new lines replaces the stored lines of an invoice: the greatest one.
NEWEST_BY = ["invoice_datetime", "stock_code", "description", "quantity", "unit_price", "customer_id", "country"]


def staging_changes(new_rows: DataFrame, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What merging staged delivery rows on invoice_no adds: lines of new invoices, and lines that replace stored ones.

    All lines of an invoice that isn't stored are added. Of an invoice sent again, the greatest new line (see
    :data:`NEWEST_BY`) takes the place of each stored one, and the others are dropped.
    """
    known = stored_keys(existing, new_rows, "invoice_no")
    added = new_rows.join(known, "invoice_no", "left_anti").select(new_rows.columns)
    newest = (new_rows.join(known, "invoice_no", "left_semi").groupBy("invoice_no")
              .agg(F.max_by(F.struct(*new_rows.columns), F.struct(*NEWEST_BY)).alias("_new")))
    replacing = existing.select("invoice_no").join(newest, "invoice_no").select("_new.*")
    return added, replacing


def dim_datetime_increment(invoices: DataFrame, existing: DataFrame) -> DataFrame:
    """Datetime rows later than the latest stored one; all of them if nothing is stored."""
    latest = existing.agg(F.max("invoice_datetime")).scalar()
    new = (invoices.where(F.col("invoice_datetime").isNotNull())
           .where(latest.isNull() | (F.col("invoice_datetime") > latest))
           .select("invoice_datetime").distinct())
    return datetime_rows(new)


def dim_customer_increment(invoices: DataFrame, countries: DataFrame, existing: DataFrame) -> DataFrame:
    """Customer rows whose key is not stored yet; stored rows are never refreshed."""
    return dim_customer(invoices, countries).join(existing.select("customer_id"), "customer_id",
                                                  "left_anti")


def dim_product_increment(invoices: DataFrame, existing: DataFrame) -> DataFrame:
    """Product rows whose key is not stored yet."""
    return dim_product(invoices).join(existing.select("product_id"), "product_id", "left_anti")


def fact_sales_increment(invoices: DataFrame, datetimes: DataFrame, products: DataFrame,
                         customers: DataFrame, existing: DataFrame) -> DataFrame:
    """Every qualifying line of an invoice not yet in the fact.

    New or changed lines of a stored invoice are ignored. The rows come out hash-partitioned
    by invoice, so all lines of one invoice are written by one task.
    """
    candidates = fact_sales(invoices, datetimes, products, customers)
    stored = existing.select("invoice_id").distinct()
    return (candidates.join(stored, "invoice_id", "left_anti").select(*existing.columns)
            .repartition("invoice_id"))
