"""Named jobs that analyse sales, over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators import customers as buyers
from martsmith.operators import reports, visits
from martsmith.operators import sales_analysis as sales
from martsmith.operators.staging import stg_invoices
from martsmith.plans.tables import read_source
from martsmith.plans.utility_jobs import run_deduplicate_visits, run_site_nearest_depot
from martsmith.plans.warehouse import Warehouse, build_star
from martsmith.plans.warehouse_jobs import FIRST_LOAD, star_schema
from martsmith.session import new_run_dir
from martsmith.sources.tables import materialize_shared, materialize_table, materialize_view


def _star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return star_schema(read_source(spark, tables_dir, "raw_invoices"), read_source(spark, tables_dir, "raw_country"))


def run_reconcile_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and amount per outcome of the invoice export; lines kept out are written with their reason."""
    lines = sales.with_outcome(read_source(spark, tables_dir, "raw_invoices"))
    lines.where("outcome != 'loaded'").write.parquet(new_run_dir(spark, "quarantined-lines"))
    return sales.outcome_totals(lines)


def run_match_returns_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned line with the latest earlier sale to that customer."""
    staged = stg_invoices(read_source(spark, tables_dir, "raw_invoices"), FIRST_LOAD)
    return sales.match_returns_to_sales(materialize_shared(staged, "staging"))


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new customers that buys again, month by month."""
    star = _star(spark, tables_dir)
    return sales.cohort_retention(star["fact_sales"], star["dim_customer"], star["dim_datetime"])


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products often bought on one invoice, with confidence and lift."""
    star = _star(spark, tables_dir)
    held = materialize_shared(sales.baskets(star["fact_sales"], star["dim_product"]), "baskets")
    return sales.products_bought_together(held)


def run_price_at_sale_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price charged on every sale line against the list price of that day."""
    staged = stg_invoices(read_source(spark, tables_dir, "raw_invoices"), FIRST_LOAD)
    return sales.price_at_sale(materialize_shared(staged, "staging"), read_source(spark, tables_dir, "price_list"))


def run_revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, units and revenue by country, year and product with all subtotals."""
    star = _star(spark, tables_dir)
    return reports.revenue_cube(star["fact_sales"], star["dim_customer"], star["dim_datetime"], star["dim_product"])


def run_customer_reach_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers of the 7, 28 and 364 days up to each day, from stored daily sketches."""
    star = _star(spark, tables_dir)
    daily = reports.daily_buyers(star["fact_sales"], star["dim_customer"], star["dim_datetime"])
    return reports.customer_reach(materialize_shared(daily, "daily-buyers"), [7, 28, 364])


def run_visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storefront visits with entry page and outcome."""
    return visits.visit_sessions(run_deduplicate_visits(spark, tables_dir)).select(
        "CustomerID", "session_id", "started_at", "ended_at", "events", "entry_url", "purchased")


def run_stock_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that each product's stock lasts at its recent rate of sale."""
    star = _star(spark, tables_dir)
    return sales.stock_cover_days(read_source(spark, tables_dir, "stock_levels"), star["fact_sales"], star["dim_product"])


def run_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four segments of customers by how recently, how often and for how much they bought."""
    star = _star(spark, tables_dir)
    habits = buyers.buying_habits(star["fact_sales"], star["dim_customer"], star["dim_datetime"])
    return buyers.customer_segments(materialize_shared(habits, "habits"))


def run_recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each known customer, from what others bought together with the customer's own."""
    star = _star(spark, tables_dir)
    held = materialize_shared(sales.baskets(star["fact_sales"], star["dim_product"]), "baskets")
    bought = (star["fact_sales"].select("customer_id", "product_id").distinct()
              .join(star["dim_customer"].select("customer_id", "customer_code").distinct(), "customer_id")
              .join(star["dim_product"].select("product_id", "stock_code").distinct(), "product_id")
              .select("customer_code", "stock_code").distinct())
    pairs = materialize_shared(sales.products_bought_together(held), "pairs")
    return buyers.recommend_products(materialize_shared(bought, "bought"), pairs)


def run_report_customer_by_site_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices and revenue per depot nearest to the buyers' sites, published as a stored view."""
    wh = Warehouse.fresh(spark, "regions")
    build_star(wh, read_source(spark, tables_dir, "raw_invoices"), read_source(spark, tables_dir, "raw_country"), FIRST_LOAD)
    regions = f"{wh.root}/gold/customer_regions"
    materialize_table(buyers.customer_regions(run_site_nearest_depot(spark, tables_dir),
                                              read_source(spark, tables_dir, "depots")), regions)
    return materialize_view(spark, "report_customer_by_site_region", buyers.REPORT_REGION.format(
        fact=wh.tables["fact_sales"].name, customers=wh.tables["dim_customer"].name,
        regions=f"parquet.`{regions}`"))
