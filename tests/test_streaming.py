"""Streaming jobs: stopping and restarting from saved progress loses and doubles nothing."""

import datetime as dt

from pyspark.sql import functions as F

from martsmith.operators.marts import fact_sales_of_own_dimensions
from martsmith.operators.staging import stg_invoices
from martsmith.plans.warehouse import Warehouse
from martsmith.sources.csv import RAW_INVOICES_SCHEMA
from martsmith.streaming.invoices import monthly_sales, start_monthly_sales_stream, start_staging_stream

# Made-up invoice lines with repeats, a return, a blank customer and a missing invoice number.
LINES = [
    ("1", "A", "Mug", 2, "12/1/10 8:26", 2.5, "1", "UK"), ("1", "A", "Mug", 2, "12/1/10 8:26", 2.5, "1", "UK"),
    ("2", "B", None, 1, "12/02/2010 09:00", 3.0, "2", "UK"), ("3", "A", "Mug", -1, "1/6/11 9:00", 2.5, "1", "UK"),
    ("4", "C", "Gift", 5, "1/7/11 9:00", 1.0, " ", "UK"), (None, "A", "Mug", 1, "1/6/11 9:00", 2.5, "1", "UK"),
    ("5", "A", "Mug", 3, "1/8/11 9:00", 2.5, "3", "FR"), ("6", "A", "Mug", 1, "2/1/11 10:00", 2.5, "3", "FR"),
]


def land(spark, rows, path, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_staging_stream_restart(spark, scratch):
    landing, ckpt = scratch + "/landing", scratch + "/ckpt"
    for part in (LINES[:4], LINES[4:], []):
        if part:
            land(spark, part, landing, RAW_INVOICES_SCHEMA)
        start_staging_stream(Warehouse(spark, scratch + "/wh"), landing, ckpt, "2011-01-10 00:00:00").awaitTermination()
    wh = Warehouse(spark, scratch + "/wh")
    second = wh.tables["stg_invoices"].read(after="stream-000000000000")
    wh.tables["stg_invoices"].put("stream-000000000001", second)  # a batch that runs again adds nothing
    want = stg_invoices(spark.createDataFrame(LINES, RAW_INVOICES_SCHEMA), "2011-01-10 00:00:00")
    assert sorted(map(tuple, wh.read("stg_invoices").collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert fact_sales_of_own_dimensions(wh.read("stg_invoices")).count() == 5


def test_monthly_sales_stream_restart(spark, scratch):
    landing, log, ckpt = scratch + "/landing", scratch + "/log", scratch + "/ckpt"
    land(spark, LINES[:3], landing, RAW_INVOICES_SCHEMA)
    start_monthly_sales_stream(spark, landing, log, ckpt).awaitTermination()
    land(spark, LINES[3:], landing, RAW_INVOICES_SCHEMA)
    start_monthly_sales_stream(spark, landing, log, ckpt).awaitTermination()
    assert [tuple(r) for r in monthly_sales(spark, log).collect()] == [(2010, 12, 2, 13.0), (2011, 1, 1, 7.5),
                                                                       (2011, 2, 1, 2.5)]
