"""Staging: bronze tables cleaned into typed, trimmed silver tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.dates import with_invoice_datetime
from martsmith.functions.text import strip_whitespace

#: Columns of the staging invoice table, in order.
STG_INVOICE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_datetime",
                       "unit_price", "customer_id", "country", "created_at"]

#: Header names of the scraped country code table and the bronze names they become.
ISO_HEADER_NAMES = {
    "ISO Country Name": "ISO_Country_Name",
    "ISO 3 digit": "ISO_3_digit",
    "ISO 3 char": "ISO_3_char",
    "ISO 2 char": "ISO_2_char",
}
#: Registry and comment headers of the scraped table, which are not kept.
DROPPED_HEADER_NAMES = ["Registry Country Name", "Registry 3 digit", "Registry 2 char", "Comments"]


def load_time(loaded_at: str | _dt.datetime | None) -> Column:
    """The load stamp: a fixed time for repeatable runs, or the current time."""
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


def stg_invoices(raw: DataFrame, loaded_at=None, strict: bool = True) -> DataFrame:
    """Bronze invoice lines as the staging table.

    Lines without an invoice number or date text are dropped; every other line stays, repeats,
    returns, zero prices and unparsed dates included. Text is stripped of edge white space, a
    blank customer becomes NULL, the date text is parsed by its length rule and the load time
    is stamped.
    """
    kept = raw.where(F.col("InvoiceNo").isNotNull() & F.col("InvoiceDate").isNotNull())
    return (with_invoice_datetime(kept, "InvoiceDate", "_invoice_datetime", strict)
            .select(
                strip_whitespace("InvoiceNo").alias("invoice_no"),
                strip_whitespace("StockCode").alias("stock_code"),
                strip_whitespace("Description").alias("description"),
                F.col("Quantity").try_cast("bigint").alias("quantity"),
                F.col("_invoice_datetime").alias("invoice_datetime"),
                F.col("UnitPrice").try_cast("double").alias("unit_price"),
                F.nullif(strip_whitespace("CustomerID"), F.lit("")).alias("customer_id"),
                strip_whitespace("Country").alias("country"),
                load_time(loaded_at).alias("created_at"),
            ))


def stg_country(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Bronze country codes as distinct trimmed (name, two-letter, three-letter) rows.

    Rows need a name and a two-letter code. Duplicates are removed after trimming, so a padded
    name merges with its twin.
    """
    return (raw.where(F.col("ISO_Country_Name").isNotNull() & F.col("ISO_2_char").isNotNull())
            .select(strip_whitespace("ISO_Country_Name").alias("country_name"),
                    strip_whitespace("ISO_2_char").alias("iso"),
                    strip_whitespace("ISO_3_char").alias("iso3"))
            .distinct()
            .withColumn("created_at", load_time(loaded_at)))


def widen_table_rows(cells: DataFrame, headers: list[str]) -> DataFrame:
    """Long (page_id, row_no, column_name, value) cells as one row per page row.

    Each listed header becomes a column; other headers are left out. Written as one
    conditional aggregate per header, so no pass is needed to discover the headers.
    """
    return cells.groupBy("page_id", "row_no").agg(
        *[F.max(F.when(F.col("column_name") == h, F.col("value"))).alias(h) for h in headers])


def conform_country_codes(cells: DataFrame) -> DataFrame:
    """Extracted code-table cells as distinct rows of the four ISO columns, renamed."""
    wide = widen_table_rows(cells, list(ISO_HEADER_NAMES))
    return (wide.select(*[F.col(f"`{h}`").alias(n) for h, n in ISO_HEADER_NAMES.items()])
            .dropDuplicates())
