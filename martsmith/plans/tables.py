"""Reading source tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The eight columns of an invoice delivery, without the delivery time of later files.
INVOICE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                   "UnitPrice", "CustomerID", "Country"]


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def invoice_delivery(spark: SparkSession, tables_dir: str, name: str = "raw_invoices") -> DataFrame:
    """An invoice delivery reduced to its eight invoice columns."""
    return read_source(spark, tables_dir, name).select(*INVOICE_COLUMNS)
