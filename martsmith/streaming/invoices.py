"""Invoice deliveries arriving as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martsmith.operators.marts import customer_key, product_key
from martsmith.operators.reports import MONEY_SUM_TYPE
from martsmith.operators.staging import stg_invoices
from martsmith.plans.warehouse import Warehouse
from martsmith.sources.csv import RAW_INVOICES_SCHEMA
from martsmith.streaming.sinks import batch_log_writer, latest_rows


def invoice_file_stream(spark: SparkSession, landing_dir: str, file_format: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New invoice files under ``landing_dir`` as a stream of the eight bronze columns."""
    reader = spark.readStream.schema(RAW_INVOICES_SCHEMA).format(file_format)
    if file_format == "csv":
        reader = reader.options(header=True, quote='"', escape='"', nullValue="\u0000",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                mode="FAILFAST", multiLine=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def start_staging_stream(warehouse: Warehouse, landing_dir: str, checkpoint_dir: str, loaded_at=None,
                         file_format: str = "parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Stage arriving invoice lines into the warehouse's staging table.

    Every line is staged by the batch staging rules. Each micro-batch is a delivery named after its number, so a
    batch that runs again after a restart from ``checkpoint_dir`` takes its own place: no line is lost or doubled.
    """
    staged = stg_invoices(invoice_file_stream(warehouse.spark, landing_dir, file_format, max_files_per_trigger),
                          loaded_at)

    def add(batch: DataFrame, batch_id: int) -> None:
        table, name = warehouse.tables["stg_invoices"], f"stream-{batch_id:012d}"
        table.put(name, batch) if table.exists() else table.create(name, batch)

    writer = staged.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def sale_lines(staged: DataFrame) -> DataFrame:
    """Staged lines that the sales fact keeps: positive quantity and price, known date,
    stock code and customer, so that all three dimension keys exist."""
    return (staged.where((F.col("quantity") > 0) & F.col("invoice_datetime").isNotNull()
                         & F.col("stock_code").isNotNull() & (F.col("unit_price") > 0)
                         & F.col("customer_id").isNotNull())
            .select(F.col("invoice_no").alias("invoice_id"), "invoice_datetime",
                    product_key().alias("product_id"), customer_key().alias("customer_id"),
                    (F.col("quantity") * F.col("unit_price")).alias("total_amount")))


def start_monthly_sales_stream(spark: SparkSession, landing_dir: str, log_dir: str,
                               checkpoint_dir: str, loaded_at=None,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keep revenue per (year, month, invoice) current as invoice files land.

    The running sums live in the streaming state; each micro-batch appends the changed sums to
    a batch log (see :mod:`martsmith.streaming.sinks`). :func:`monthly_sales` turns the log into
    distinct invoices and revenue per month.
    """
    staged = stg_invoices(invoice_file_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger),
                          loaded_at)
    lines = sale_lines(staged)
    per_invoice = (lines.groupBy(F.year("invoice_datetime").cast("bigint").alias("year"),
                                 F.month("invoice_datetime").cast("bigint").alias("month"),
                                 "invoice_id")
                   .agg(F.sum(F.col("total_amount").cast(MONEY_SUM_TYPE)).alias("amount")))
    writer = (per_invoice.writeStream.outputMode("update").foreachBatch(batch_log_writer(log_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monthly_sales(spark: SparkSession, log_dir: str) -> DataFrame:
    """Distinct invoices and revenue per (year, month) from the monthly sales log."""
    per_invoice = latest_rows(spark, log_dir, ["year", "month", "invoice_id"], ["amount"])
    return (per_invoice.groupBy("year", "month")
            .agg(F.count("*").alias("total_transactions"),
                 F.sum("amount").cast("double").alias("total_revenue"))
            .orderBy("year", "month"))
