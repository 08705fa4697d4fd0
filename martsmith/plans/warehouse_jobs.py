"""Named warehouse jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the source tables, builds what it needs in
a fresh warehouse folder under the cluster's shared folder, and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the source tables and serve as
reference queries in tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.functions.arithmetic import safe_divide
from martsmith.functions.dates import parse_invoice_datetime
from martsmith.functions.keys import surrogate_key
from martsmith.operators import marts, reports
from martsmith.operators.staging import stg_country, stg_invoices
from martsmith.plans import sql_parts as q
from martsmith.plans import warehouse as wh_
from martsmith.plans.tables import invoice_delivery, read_source
from martsmith.plans.warehouse import Warehouse
from martsmith.session import new_run_dir
from martsmith.sources.tables import materialize_shared, read_day, write_partitioned

FIRST_LOAD = q.FIRST_LOAD
LATER_LOAD = q.LATER_LOAD
#: Day read back from the day-partitioned staging table.
PARTITION_PROBE_DAY = "2011-11-30"


def _raw(spark, tables_dir):
    return (read_source(spark, tables_dir, "raw_invoices"),
            read_source(spark, tables_dir, "raw_country"))


def _staged_warehouse(spark, tables_dir) -> Warehouse:
    wh = Warehouse.fresh(spark, "warehouse")
    raw_invoices, raw_country = _raw(spark, tables_dir)
    wh.replace("stg_invoices", stg_invoices(raw_invoices, FIRST_LOAD), FIRST_LOAD)
    wh.replace("stg_country", stg_country(raw_country, FIRST_LOAD), FIRST_LOAD)
    return wh


def _built_warehouse(spark, tables_dir) -> Warehouse:
    wh = Warehouse.fresh(spark, "warehouse")
    wh_.full_build(wh, *_raw(spark, tables_dir), loaded_at=FIRST_LOAD)
    return wh


def _after_delivery(spark, tables_dir) -> Warehouse:
    """A built warehouse with the later delivery merged into staging."""
    wh = _built_warehouse(spark, tables_dir)
    wh_.merge_staging(wh, read_source(spark, tables_dir, "raw_invoices_delta"), LATER_LOAD)
    return wh


def star_schema(raw_invoices: DataFrame, raw_country: DataFrame, loaded_at=FIRST_LOAD) -> dict:
    """Staging, dimensions and fact for analyses that keep no warehouse.

    Staging is computed once and written to the shared folder; the dimensions and the fact
    all read that copy instead of parsing the raw lines again.
    """
    staged = materialize_shared(stg_invoices(raw_invoices, loaded_at), "staging")
    countries = stg_country(raw_country, loaded_at)
    customers = marts.dim_customer(staged, countries)
    products = marts.dim_product(staged)
    datetimes = marts.dim_datetime(staged)
    return {"stg_invoices": staged, "stg_country": countries, "dim_customer": customers,
            "dim_product": products, "dim_datetime": datetimes,
            "fact_sales": marts.fact_sales_of_own_dimensions(staged)}


# Staging and star schema -----------------------------------------------------------------

def run_stg_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze invoice lines cleaned into the day-partitioned staging table."""
    return _staged_warehouse(spark, tables_dir).read("stg_invoices")


def run_stg_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze country list cleaned into distinct trimmed code rows."""
    raw_country = read_source(spark, tables_dir, "raw_country")
    return Warehouse.fresh(spark).replace("stg_country", stg_country(raw_country, FIRST_LOAD))


def run_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension written from stored staging tables."""
    wh = _staged_warehouse(spark, tables_dir)
    return wh.replace("dim_customer", marts.dim_customer(wh.read("stg_invoices"), wh.read("stg_country")))


def run_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension written from stored staging."""
    wh = _staged_warehouse(spark, tables_dir)
    return wh.replace("dim_product", marts.dim_product(wh.read("stg_invoices")))


def run_dim_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datetime dimension written from stored staging."""
    wh = _staged_warehouse(spark, tables_dir)
    return wh.replace("dim_datetime", marts.dim_datetime(wh.read("stg_invoices")))


def run_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact written from stored staging and dimensions."""
    wh = Warehouse.fresh(spark, "warehouse")
    wh_.transform_only(wh, *_raw(spark, tables_dir), loaded_at=FIRST_LOAD)
    return wh.read("fact_sales")


def run_report_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten countries by revenue, published as a view after a full build."""
    return _built_warehouse(spark, tables_dir).publish_reports()["report_customer"]


def run_report_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten products by quantity, published as a view after a full build."""
    return _built_warehouse(spark, tables_dir).publish_reports()["report_product"]


def run_report_sales_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices and revenue per year and month, published as a view after a full build."""
    return _built_warehouse(spark, tables_dir).publish_reports()["report_sales_year"]


# Whole runs ------------------------------------------------------------------------------

def run_retail_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run over both raw sources; row counts of the nine tables and views."""
    wh = Warehouse.fresh(spark, "warehouse")
    return wh_.full_build(wh, *_raw(spark, tables_dir), loaded_at=FIRST_LOAD)


def run_retail_transform_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging and star schema from the stored bronze tables; row counts of six tables."""
    wh = Warehouse.fresh(spark, "warehouse")
    return wh_.transform_only(wh, *_raw(spark, tables_dir), loaded_at=FIRST_LOAD)


def run_retail_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first run, then a later run that merges the later delivery; row counts after it."""
    wh = _built_warehouse(spark, tables_dir)
    return wh_.incremental_run(wh, read_source(spark, tables_dir, "raw_invoices_delta"), LATER_LOAD)


def run_retail_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table of a built warehouse replaced from both deliveries at once; row counts."""
    wh = _built_warehouse(spark, tables_dir)
    deliveries = [invoice_delivery(spark, tables_dir, "raw_invoices"),
                  invoice_delivery(spark, tables_dir, "raw_invoices_delta")]
    return wh_.full_refresh(wh, deliveries, read_source(spark, tables_dir, "raw_country"), LATER_LOAD)


def run_publish_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report views as another session reads them after all tables were replaced.

    The views are published by the first build alone. ``total`` adds up revenue, or units of products.
    """
    wh = _built_warehouse(spark, tables_dir)
    both = invoice_delivery(spark, tables_dir).unionByName(invoice_delivery(spark, tables_dir, "raw_invoices_delta"))
    wh_.build_star(wh, both, read_source(spark, tables_dir, "raw_country"), LATER_LOAD)
    reader = spark.newSession()
    totals = {"report_customer": "total_revenue", "report_product": "total_quantity_sold",
              "report_sales_year": "total_revenue"}
    return reduce(DataFrame.union, [
        reader.table(view).select(F.lit(view).alias("view_name"), F.col(total).cast("double").alias("t"))
        .groupBy().agg(F.lit(view).alias("view_name"), F.count("*").alias("row_count"),
                       F.coalesce(F.sum("t"), F.lit(0.0)).alias("total"))
        for view, total in totals.items()])


# Incremental steps -----------------------------------------------------------------------

def run_stg_invoices_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after merging the later delivery past the stored cutoff."""
    wh = _staged_warehouse(spark, tables_dir)
    wh_.merge_staging(wh, read_source(spark, tables_dir, "raw_invoices_delta"), LATER_LOAD)
    return wh.read("stg_invoices")


def run_dim_datetime_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datetime dimension extended with minutes later than the stored ones."""
    return wh_.extend_mart(_after_delivery(spark, tables_dir), "dim_datetime", LATER_LOAD)


def run_dim_customer_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension extended with unseen keys."""
    return wh_.extend_mart(_after_delivery(spark, tables_dir), "dim_customer", LATER_LOAD)


def run_dim_product_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension extended with unseen keys."""
    return wh_.extend_mart(_after_delivery(spark, tables_dir), "dim_product", LATER_LOAD)


def run_fact_sales_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact extended with the lines of unseen invoices."""
    wh = _after_delivery(spark, tables_dir)
    wh_.extend_marts(wh, LATER_LOAD)
    return wh.read("fact_sales")


def run_write_partitioned_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging written by day, clustered by country, customer and stock code; one day read back."""
    from martsmith.operators.staging import STG_INVOICE_COLUMNS
    path = new_run_dir(spark, "stg-invoices-by-day")
    staged = stg_invoices(read_source(spark, tables_dir, "raw_invoices"), FIRST_LOAD)
    write_partitioned(staged, path, "invoice_datetime", wh_.STAGING_CLUSTER_BY)
    return read_day(spark, path, PARTITION_PROBE_DAY, STG_INVOICE_COLUMNS)


# Analyses over staging and the star schema -----------------------------------------------

def run_parse_invoice_datetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of both deliveries with its parsed datetime."""
    texts = (read_source(spark, tables_dir, "raw_invoices").select("InvoiceDate")
             .union(read_source(spark, tables_dir, "raw_invoices_delta").select("InvoiceDate"))
             .where(F.col("InvoiceDate").isNotNull()).distinct())
    return texts.select("InvoiceDate", parse_invoice_datetime("InvoiceDate").alias("invoice_datetime"))


def run_invoice_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line keyed by the hash of invoice, stock code, quantity and price."""
    raw = read_source(spark, tables_dir, "raw_invoices")
    cols = ["InvoiceNo", "StockCode", "Quantity", "UnitPrice"]
    return raw.select(*cols, surrogate_key(cols, raw).alias("line_key"))


def run_country_year_revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer country with one column per sales year 2009 to 2011."""
    s = star_schema(*_raw(spark, tables_dir))
    return reports.country_year_revenue(s["fact_sales"], s["dim_customer"], s["dim_datetime"],
                                        [2009, 2010, 2011])


def run_daily_revenue_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and invoices for every day of the sales span, zero on days without sales."""
    s = star_schema(*_raw(spark, tables_dir))
    return reports.daily_revenue_dense(s["fact_sales"], s["dim_datetime"])


def run_return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned over sold units per stock code."""
    staged = stg_invoices(read_source(spark, tables_dir, "raw_invoices"), FIRST_LOAD)
    qty = F.col("quantity")
    totals = (staged.where(F.col("stock_code").isNotNull()).groupBy("stock_code")
              .agg(F.coalesce(F.sum(F.when(qty > 0, qty)), F.lit(0)).cast("bigint").alias("sold_units"),
                   F.coalesce(F.sum(F.when(qty < 0, -qty)), F.lit(0)).cast("bigint").alias("returned_units")))
    return totals.withColumn("return_rate", safe_divide(F.col("returned_units").cast("double"), "sold_units"))


def run_approx_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct known customers per staged country (HyperLogLog++, 1% error)."""
    staged = stg_invoices(read_source(spark, tables_dir, "raw_invoices"), FIRST_LOAD)
    return staged.groupBy("country").agg(
        F.approx_count_distinct("customer_id", 0.01).cast("bigint").alias("customers"))


def run_approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per stock code over priced lines."""
    raw = read_source(spark, tables_dir, "raw_invoices")
    q = F.percentile_approx("UnitPrice", [0.5, 0.9], 10000)
    return (raw.where(F.col("StockCode").isNotNull() & (F.col("UnitPrice") > 0))
            .groupBy("StockCode").agg(q.alias("_q"))
            .select("StockCode", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# Reference SQL ---------------------------------------------------------------------------

STG_INVOICES_SQL = q.stg_invoices_select("raw_invoices", FIRST_LOAD)
STG_COUNTRY_SQL = q.stg_country_select("raw_country", FIRST_LOAD)
DIM_CUSTOMER_SQL = f"WITH {q.star_ctes()} SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = f"WITH {q.star_ctes()} SELECT * FROM dim_product"
DIM_DATETIME_SQL = f"WITH {q.star_ctes()} SELECT * FROM dim_datetime"
FACT_SALES_SQL = f"WITH {q.star_ctes()} SELECT * FROM fact_sales"
REPORT_CUSTOMER_SQL = f"WITH {q.star_ctes()} {q.REPORT_CUSTOMER_SELECT}"
REPORT_PRODUCT_SQL = f"WITH {q.star_ctes()} {q.REPORT_PRODUCT_SELECT}"
REPORT_SALES_YEAR_SQL = f"WITH {q.star_ctes()} {q.REPORT_SALES_YEAR_SELECT}"

_COUNTS = """SELECT 'stg_invoices' AS table_name, count(*)::BIGINT AS row_count FROM stg_invoices
UNION ALL SELECT 'stg_country', count(*) FROM stg_country
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_datetime', count(*) FROM dim_datetime
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""
_REPORT_COUNTS = f"""
UNION ALL SELECT 'report_customer', count(*) FROM ({q.REPORT_CUSTOMER_SELECT})
UNION ALL SELECT 'report_product', count(*) FROM ({q.REPORT_PRODUCT_SELECT})
UNION ALL SELECT 'report_sales_year', count(*) FROM ({q.REPORT_SALES_YEAR_SELECT})"""
RETAIL_TRANSFORM_ONLY_SQL = f"WITH {q.star_ctes()} {_COUNTS}"
RETAIL_FULL_BUILD_SQL = f"WITH {q.star_ctes()} {_COUNTS} {_REPORT_COUNTS}"
_BOTH_DELIVERIES = """(SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM raw_invoices
 UNION ALL SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM raw_invoices_delta)"""
RETAIL_FULL_REFRESH_SQL = f"WITH {q.star_ctes(_BOTH_DELIVERIES, LATER_LOAD)} {_COUNTS} {_REPORT_COUNTS}"

PARSE_INVOICE_DATETIMES_SQL = f"""SELECT InvoiceDate, {q.parse_date('InvoiceDate')} AS invoice_datetime FROM (
  SELECT InvoiceDate FROM raw_invoices UNION SELECT InvoiceDate FROM raw_invoices_delta) WHERE InvoiceDate IS NOT NULL"""

INVOICE_LINE_KEYS_SQL = f"""SELECT InvoiceNo, StockCode, Quantity, UnitPrice,
  {q.key('InvoiceNo', 'StockCode', 'CAST(Quantity AS VARCHAR)', q.price_text('UnitPrice'))} AS line_key
FROM raw_invoices"""

COUNTRY_YEAR_REVENUE_PIVOT_SQL = f"""WITH {q.star_ctes()}
SELECT c.country,
  sum(CASE WHEN d.year = 2009 THEN f.total_amount::{q.MONEY} ELSE 0 END)::DOUBLE AS _2009,
  sum(CASE WHEN d.year = 2010 THEN f.total_amount::{q.MONEY} ELSE 0 END)::DOUBLE AS _2010,
  sum(CASE WHEN d.year = 2011 THEN f.total_amount::{q.MONEY} ELSE 0 END)::DOUBLE AS _2011
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_datetime d ON f.datetime_id = d.datetime_id GROUP BY c.country"""

DAILY_REVENUE_DENSE_SQL = f"""WITH {q.star_ctes()},
daily AS (SELECT d.date AS day, sum(f.total_amount::{q.MONEY}) AS revenue, count(DISTINCT f.invoice_id) AS invoices
          FROM fact_sales f JOIN dim_datetime d ON f.datetime_id = d.datetime_id GROUP BY d.date),
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily)
SELECT s.day, coalesce(daily.revenue, 0)::DOUBLE AS revenue, coalesce(daily.invoices, 0)::BIGINT AS invoices
FROM span s LEFT JOIN daily ON s.day = daily.day ORDER BY s.day"""

RETURN_RATE_BY_PRODUCT_SQL = f"""WITH stg_invoices AS ({STG_INVOICES_SQL}),
t AS (SELECT stock_code, coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS sold_units,
             coalesce(sum(CASE WHEN quantity < 0 THEN -quantity END), 0)::BIGINT AS returned_units
      FROM stg_invoices WHERE stock_code IS NOT NULL GROUP BY stock_code)
SELECT stock_code, sold_units, returned_units,
       CASE WHEN sold_units = 0 THEN NULL ELSE returned_units::DOUBLE / sold_units END AS return_rate FROM t"""

WRITE_PARTITIONED_INVOICES_SQL = f"""SELECT * FROM ({STG_INVOICES_SQL})
WHERE CAST(invoice_datetime AS DATE) = DATE '{PARTITION_PROBE_DAY}'"""
