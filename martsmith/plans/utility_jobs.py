"""Named jobs built from the table utilities: stock measures, storefront visits and invoices.

``*_SQL`` constants state the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions import arithmetic as A
from martsmith.functions import web
from martsmith.operators import reshape as R
from martsmith.operators.generators import date_spine, generate_series
from martsmith.operators.geo import nearest_place
from martsmith.operators.staging import stg_invoices
from martsmith.plans import sql_parts as q
from martsmith.plans.tables import read_source

#: Storefront event types that get a column of their own.
EVENT_TYPES = ["page_view", "search", "add_to_cart", "checkout", "purchase"]
#: Stock measures of a snapshot.
STOCK_MEASURES = ["on_hand", "reserved", "damaged", "in_transit"]
#: First day after the invoice calendar.
SPINE_END = "2011-12-24"


def run_stock_by_leading_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows and units on hand per (snapshot_date, depot_id), the two leading columns."""
    stock = read_source(spark, tables_dir, "stock_levels").select(
        "snapshot_date", "depot_id", "StockCode", "on_hand")
    return R.group_by_leading(stock, 2, F.count("*").alias("snapshot_rows"),
                              F.sum("on_hand").cast("bigint").alias("total_on_hand"))


def run_stock_with_latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot with the latest snapshot date of the whole table."""
    stock = read_source(spark, tables_dir, "stock_levels")
    latest = stock.agg(F.max("snapshot_date").alias("latest_snapshot_date"))
    return R.with_single_value(stock.select("snapshot_id", "depot_id", "snapshot_date"), latest,
                               "latest_snapshot_date")


def run_pivot_session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, the number of events of each listed type."""
    visits = read_source(spark, tables_dir, "web_visits")
    return R.pivot(visits, ["session_id"], "event_type", EVENT_TYPES, agg="sum",
                   then_value=F.lit(1).cast("bigint"), else_value=F.lit(0).cast("bigint"),
                   slug_names=True)


def run_unpivot_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four stock measures as (field_name, value) rows per snapshot."""
    stock = read_source(spark, tables_dir, "stock_levels")
    return R.unpivot(stock, "string", exclude=["snapshot_id", "snapshot_date", "depot_id", "StockCode"],
                     remove=["recorded_at"])


def run_deduplicate_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit_id: the copy received last."""
    visits = read_source(spark, tables_dir, "web_visits")
    return R.deduplicate(visits, ["visit_id"], [F.desc("received_at")])


def run_number_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 to N for N distinct stock codes of the price list."""
    n = read_source(spark, tables_dir, "price_list").select("StockCode").distinct().count()
    return generate_series(spark, n)


def run_invoice_day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first invoice day up to, not including, 2011-12-24."""
    staged = stg_invoices(read_source(spark, tables_dir, "raw_invoices"), q.FIRST_LOAD)
    start = staged.agg(F.min(F.to_date("invoice_datetime"))).first()[0]
    if start is None:
        raise ValueError("no invoice has a datetime")
    return date_spine(spark, "day", start, SPINE_END)


def run_stock_total_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units across the four measures per snapshot, missing measures as zero."""
    stock = read_source(spark, tables_dir, "stock_levels")
    return stock.select("snapshot_id", A.safe_add(STOCK_MEASURES).cast("bigint").alias("total_units"))


def run_stock_available_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On hand minus reserved minus damaged per snapshot, missing measures as zero."""
    stock = read_source(spark, tables_dir, "stock_levels")
    return stock.select("snapshot_id", A.safe_subtract(["on_hand", "reserved", "damaged"])
                        .cast("bigint").alias("available_units"))


def run_site_nearest_depot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery site with valid coordinates, its nearest depot and the distance in km."""
    sites = (read_source(spark, tables_dir, "customer_sites")
             .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                    & (F.abs("lat") <= 90) & (F.abs("lon") <= 180))
             .select("site_id", "CustomerID", "lat", "lon"))
    depots = read_source(spark, tables_dir, "depots")
    near = nearest_place(sites, depots, "lat", "lon", "depot_id", "lat", "lon", unit="km",
                         distance_name="distance_km")
    return near.select("site_id", "CustomerID", "depot_id", "distance_km")


def run_approx_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per day of event time (HyperLogLog++, 1% error)."""
    visits = read_source(spark, tables_dir, "web_visits")
    return visits.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("session_id", 0.01).cast("bigint").alias("sessions"))


def run_page_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per page host."""
    visits = read_source(spark, tables_dir, "web_visits")
    return visits.groupBy(web.url_host("page_url").alias("host")).agg(
        F.count("*").alias("visit_count"))


def run_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per page path."""
    visits = read_source(spark, tables_dir, "web_visits")
    return visits.groupBy(web.url_path("page_url").alias("path")).agg(
        F.count("*").alias("visit_count"))


def run_campaign_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct sessions per utm_campaign value."""
    visits = read_source(spark, tables_dir, "web_visits")
    return visits.groupBy(web.url_parameter("page_url", "utm_campaign").alias("campaign")).agg(
        F.count("*").alias("visit_count"), F.count_distinct("session_id").alias("session_count"))


def run_cart_product_parameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-to-cart events per product code taken from the URL's id parameter."""
    visits = read_source(spark, tables_dir, "web_visits").where(F.col("event_type") == "add_to_cart")
    return visits.groupBy(web.url_parameter("page_url", "id").alias("product")).agg(
        F.count("*").alias("cart_adds"))


def run_country_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw country value with its line count, most frequent first."""
    return R.column_values(read_source(spark, tables_dir, "raw_invoices"), "Country")


def run_star_invoice_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice columns without description and country, prefixed with ``inv_``."""
    return R.star(read_source(spark, tables_dir, "raw_invoices"), ["DESCRIPTION", "country"], prefix="inv_")


def run_nullcheck_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoices with empty strings turned into NULL."""
    return R.nullcheck_table(read_source(spark, tables_dir, "raw_invoices"))


def run_union_invoice_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both invoice deliveries stacked by column name and labelled by source."""
    return R.union_relations([("raw_invoices", read_source(spark, tables_dir, "raw_invoices")),
                              ("raw_invoices_delta", read_source(spark, tables_dir, "raw_invoices_delta"))],
                             source_column_name="source_relation")


def run_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per price bucket: ten buckets of width 5 over 0 to 50, plus under- and overflow."""
    raw = read_source(spark, tables_dir, "raw_invoices").where(F.col("UnitPrice").isNotNull())
    return raw.groupBy(A.width_bucket("UnitPrice", 0.0, 50.0, 10).cast("bigint").alias("bucket")).agg(
        F.count("*").alias("line_count"))


# Reference SQL ---------------------------------------------------------------------------

STOCK_BY_LEADING_COLUMNS_SQL = """SELECT snapshot_date, depot_id, count(*)::BIGINT AS snapshot_rows,
  sum(on_hand)::BIGINT AS total_on_hand FROM stock_levels GROUP BY 1, 2"""

STOCK_WITH_LATEST_DATE_SQL = """SELECT snapshot_id, depot_id, snapshot_date,
  (SELECT max(snapshot_date) FROM stock_levels) AS latest_snapshot_date FROM stock_levels"""

PIVOT_SESSION_EVENTS_SQL = "SELECT session_id, " + ", ".join(
    f"sum(CASE WHEN event_type = '{e}' THEN 1 ELSE 0 END)::BIGINT AS {e}" for e in EVENT_TYPES
) + " FROM web_visits GROUP BY session_id"

UNPIVOT_STOCK_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT snapshot_id, snapshot_date, depot_id, StockCode, '{m}' AS field_name, CAST({m} AS VARCHAR) AS value FROM stock_levels"
    for m in STOCK_MEASURES)

DEDUPLICATE_VISITS_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn
FROM web_visits) WHERE rn = 1"""

NUMBER_SERIES_SQL = """SELECT generate_series AS generated_number
FROM generate_series(1, (SELECT count(DISTINCT StockCode) FROM price_list))"""

INVOICE_DAY_SPINE_SQL = f"""WITH stg_invoices AS ({q.stg_invoices_select('raw_invoices', q.FIRST_LOAD)})
SELECT CAST(d AS DATE) AS date_day FROM (SELECT unnest(generate_series(
  (SELECT min(CAST(invoice_datetime AS DATE)) FROM stg_invoices)::TIMESTAMP,
  DATE '{SPINE_END}'::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)"""

STOCK_TOTAL_UNITS_SQL = """SELECT snapshot_id, (coalesce(on_hand, 0) + coalesce(reserved, 0) + coalesce(damaged, 0)
  + coalesce(in_transit, 0))::BIGINT AS total_units FROM stock_levels"""

STOCK_AVAILABLE_UNITS_SQL = """SELECT snapshot_id, (coalesce(on_hand, 0) - coalesce(reserved, 0)
  - coalesce(damaged, 0))::BIGINT AS available_units FROM stock_levels"""

SITE_NEAREST_DEPOT_SQL = """WITH pairs AS (
  SELECT s.site_id, s.CustomerID, d.depot_id,
    2 * 3961 * asin(sqrt(pow(sin((radians(d.lat) - radians(s.lat)) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(d.lat)) * pow(sin((radians(d.lon) - radians(s.lon)) / 2), 2))) * 1.60934 AS distance_km
  FROM customer_sites s, depots d
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND abs(s.lat) <= 90 AND abs(s.lon) <= 180)
SELECT site_id, CustomerID, depot_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY distance_km, depot_id) AS rn FROM pairs) WHERE rn = 1"""

_HOST = ("split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), "
         "'https://', ''), '/', 1), '?', 1)")
PAGE_HOSTS_SQL = f"SELECT {_HOST} AS host, count(*)::BIGINT AS visit_count FROM web_visits GROUP BY 1"

_STRIPPED = "replace(replace(page_url, 'http://', ''), 'https://', '')"
PAGE_PATHS_SQL = f"""SELECT CASE WHEN strpos({_STRIPPED}, '/') > 0
    THEN split_part(substr({_STRIPPED}, strpos({_STRIPPED}, '/') + 1), '?', 1)
    WHEN strpos({_STRIPPED}, '?') > 0 THEN '' END AS path,
  count(*)::BIGINT AS visit_count FROM web_visits GROUP BY 1"""

CAMPAIGN_VISITS_SQL = """SELECT nullif(split_part(split_part(page_url, 'utm_campaign=', 2), '&', 1), '') AS campaign,
  count(*)::BIGINT AS visit_count, count(DISTINCT session_id)::BIGINT AS session_count FROM web_visits GROUP BY 1"""

CART_PRODUCT_PARAMETER_SQL = """SELECT nullif(split_part(split_part(page_url, 'id=', 2), '&', 1), '') AS product,
  count(*)::BIGINT AS cart_adds FROM web_visits WHERE event_type = 'add_to_cart' GROUP BY 1"""

COUNTRY_VALUE_COUNTS_SQL = """SELECT Country, count(*)::BIGINT AS row_count FROM raw_invoices GROUP BY Country
ORDER BY row_count DESC, Country ASC NULLS FIRST"""

STAR_INVOICE_COLUMNS_SQL = """SELECT InvoiceNo AS inv_InvoiceNo, StockCode AS inv_StockCode, Quantity AS inv_Quantity,
  InvoiceDate AS inv_InvoiceDate, UnitPrice AS inv_UnitPrice, CustomerID AS inv_CustomerID FROM raw_invoices"""

NULLCHECK_INVOICES_SQL = """SELECT nullif(InvoiceNo, '') AS InvoiceNo, nullif(StockCode, '') AS StockCode,
  nullif(Description, '') AS Description, Quantity, nullif(InvoiceDate, '') AS InvoiceDate, UnitPrice,
  nullif(CustomerID, '') AS CustomerID, nullif(Country, '') AS Country FROM raw_invoices"""

UNION_INVOICE_DELIVERIES_SQL = """SELECT 'raw_invoices' AS source_relation, *, CAST(NULL AS TIMESTAMP) AS SentAt FROM raw_invoices
UNION ALL SELECT 'raw_invoices_delta' AS source_relation, * FROM raw_invoices_delta"""

PRICE_HISTOGRAM_SQL = """SELECT (CASE WHEN UnitPrice < 0 THEN 0 WHEN UnitPrice >= 50 THEN 11
  ELSE floor(UnitPrice / 5) + 1 END)::BIGINT AS bucket, count(*)::BIGINT AS line_count
FROM raw_invoices WHERE UnitPrice IS NOT NULL GROUP BY 1"""
