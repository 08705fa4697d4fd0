"""Named data tests over the raw, staging and stock tables, and the suite that runs them all.

Each ``run_check_*`` job returns the rows breaking its rule; :data:`CHECKS` pairs each with its
failure score. ``*_SQL`` constants state the same rows in DuckDB SQL for tests.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.operators import checks as C
from martsmith.operators.staging import conform_country_codes, stg_invoices
from martsmith.plans import sql_parts as q
from martsmith.plans.tables import read_source
from martsmith.plans.warehouse import Warehouse, transform_only
from martsmith.sources.html_tables import extract_html_table

#: Reference time of the stock recency test.
RECENCY_NOW = "2011-12-10 12:00:00"
#: Placeholder country values that must not reach staging.
FORBIDDEN_COUNTRIES = ["Unspecified", "Eastern Union"]
#: Bounds of a plausible unit price.
PRICE_MIN, PRICE_MAX = 0, 10000
#: Data tests that the suite runs at the same time. Many have steps of few tasks, which leave room for others.
TESTS_AT_ONCE = 4


class Inputs:
    """Source tables of one folder, with staging and the fact built on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None):
        self.spark, self.tables_dir, self.warehouse = spark, tables_dir, warehouse
        self._cache: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.tables_dir, name)

    def staged(self) -> DataFrame:
        if self.warehouse is not None:
            return self.warehouse.read("stg_invoices")
        return stg_invoices(self.source("raw_invoices"), q.FIRST_LOAD)

    def fact(self) -> DataFrame:
        if self.warehouse is None:
            from martsmith.plans.warehouse_jobs import star_schema
            return star_schema(self.source("raw_invoices"), self.source("raw_country"))["fact_sales"]
        return self.warehouse.read("fact_sales")


def price_range(i: Inputs) -> DataFrame:
    return C.check_accepted_range(i.source("raw_invoices"), "UnitPrice", PRICE_MIN, PRICE_MAX)


def customer_per_country(i: Inputs) -> DataFrame:
    return C.check_at_least_one(i.staged(), "customer_id", ["country"], count_name="customers_count")


def stock_code_cardinality(i: Inputs) -> DataFrame:
    return C.check_cardinality_equality(i.source("stock_levels"), "StockCode",
                                        i.source("price_list"), "StockCode")


def stock_price_rowcount(i: Inputs) -> DataFrame:
    return C.check_equal_rowcount(i.source("stock_levels"), i.source("price_list"), ["StockCode"])


def country_list_equality(i: Inputs) -> DataFrame:
    scraped = conform_country_codes(extract_html_table(i.source("country_pages"), "iso-codes"))
    return C.check_equality(scraped, i.source("raw_country"),
                            compare_columns=["ISO_Country_Name", "ISO_3_digit", "ISO_3_char", "ISO_2_char"])


def reserved_within_stock(i: Inputs) -> DataFrame:
    return C.check_expression_is_true(i.source("stock_levels"), "on_hand >= reserved")


def fact_fewer_than_staging(i: Inputs) -> DataFrame:
    return C.check_fewer_rows_than(i.fact(), i.staged())


def price_ranges_exclusive(i: Inputs) -> DataFrame:
    out = C.check_mutually_exclusive_ranges(i.source("price_list"), "valid_from", "valid_to",
                                            ["StockCode"], gaps="allowed",
                                            zero_length_range_allowed=False,
                                            tie_breakers=["price_id"])
    return out.select("price_id", "StockCode", "valid_from", "valid_to", "next_valid_from",
                      "bounds_ok", "order_ok")


def not_accepted_country(i: Inputs) -> DataFrame:
    return C.check_not_accepted_values(i.staged(), "country", FORBIDDEN_COUNTRIES)


def price_not_constant(i: Inputs) -> DataFrame:
    return C.check_not_constant(i.source("price_list"), "UnitPrice", ["StockCode"])


def description_not_empty(i: Inputs) -> DataFrame:
    return C.check_not_empty_string(i.source("raw_invoices"), "Description", trim_whitespace=True)


def known_customer_share(i: Inputs) -> DataFrame:
    return C.check_not_null_proportion(i.staged(), "customer_id", 0.75, 1.0, ["country"])


def stock_recency(i: Inputs) -> DataFrame:
    return C.check_recency(i.source("stock_levels"), "recorded_at", "day", 2,
                           group_by=["depot_id"], now=RECENCY_NOW)


def invoice_codes_priced(i: Inputs) -> DataFrame:
    return C.check_relationships_where(i.source("raw_invoices"), "StockCode", i.source("price_list"),
                                       "StockCode", from_condition="Quantity > 0")


def stock_daily_sequence(i: Inputs) -> DataFrame:
    return C.check_sequential_values(i.source("stock_levels"), "snapshot_date", 1, "day",
                                     ["depot_id", "StockCode"])


def unique_invoice_line(i: Inputs) -> DataFrame:
    return C.check_unique_combination(i.staged(), ["invoice_no", "stock_code"])


#: Every data test: name, rows of its violations, failure score of those rows.
CHECKS: list[tuple[str, Callable[[Inputs], DataFrame], Callable[[DataFrame], DataFrame]]] = [
    ("check_price_range", price_range, C.row_count_score),
    ("check_customer_per_country", customer_per_country, C.row_count_score),
    ("check_stock_code_cardinality", stock_code_cardinality, C.row_count_score),
    ("check_stock_price_rowcount", stock_price_rowcount, C.equal_rowcount_score),
    ("check_country_list_equality", country_list_equality, C.equality_score),
    ("check_reserved_within_stock", reserved_within_stock, C.row_count_score),
    ("check_fact_fewer_than_staging", fact_fewer_than_staging, C.fewer_rows_than_score),
    ("check_price_ranges_exclusive", price_ranges_exclusive, C.row_count_score),
    ("check_not_accepted_country", not_accepted_country, C.row_count_score),
    ("check_price_not_constant", price_not_constant, C.row_count_score),
    ("check_description_not_empty", description_not_empty, C.row_count_score),
    ("check_known_customer_share", known_customer_share, C.row_count_score),
    ("check_stock_recency", stock_recency, C.row_count_score),
    ("check_invoice_codes_priced", invoice_codes_priced, C.row_count_score),
    ("check_stock_daily_sequence", stock_daily_sequence, C.row_count_score),
    ("check_unique_invoice_line", unique_invoice_line, C.row_count_score),
]

SUITE_SCHEMA = T.StructType([T.StructField("check_name", T.StringType()),
                             T.StructField("failures", T.LongType()),
                             T.StructField("passed", T.BooleanType())])


def quality_suite(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> DataFrame:
    """Run every data test, store its failing rows in the warehouse and report its score.

    The staging and fact tables are built once and shared by the tests that need them. A
    test that cannot run is reported with a NULL score and ``passed`` false, its message is stored
    under ``quality/errors``, and the others go on.
    """
    transform_only(warehouse, read_source(spark, tables_dir, "raw_invoices"),
                   read_source(spark, tables_dir, "raw_country"), q.FIRST_LOAD)
    inputs = Inputs(spark, tables_dir, warehouse)

    def run(name: str, rows: Callable, score: Callable) -> tuple[str, int | None, bool, str | None]:
        try:
            path = f"{warehouse.root}/quality/{name}"
            rows(inputs).write.mode("errorifexists").parquet(path)
            failures = score(spark.read.parquet(path)).first()["failures"]
            return name, int(failures), failures == 0, None
        except Exception as error:  # one broken test must not stop the others
            return name, None, False, str(error)

    with ThreadPoolExecutor(TESTS_AT_ONCE) as pool:
        results = list(pool.map(run, *zip(*CHECKS)))
    errors = [(name, message) for name, _, _, message in results if message is not None]
    if errors:
        spark.createDataFrame(errors, "check_name string, message string").write.mode(
            "append").parquet(f"{warehouse.root}/quality/errors")
    return spark.createDataFrame([r[:3] for r in results], SUITE_SCHEMA)


def fact_keys_resolve(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Fact keys without a dimension row, as (key_name, id, right_id), one row per fact line."""
    fact = warehouse.read("fact_sales")
    parts = []
    for key, dim in [("customer_id", "dim_customer"), ("product_id", "dim_product"),
                     ("datetime_id", "dim_datetime")]:
        orphans = C.check_relationships_where(fact, key, warehouse.read(dim), key)
        parts.append(orphans.select(F.lit(key).alias("key_name"), "id", "right_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_check_fact_keys_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact keys without a dimension row after a first run and a later delivery."""
    from martsmith.plans.warehouse_jobs import _after_delivery
    from martsmith.plans.warehouse import extend_marts
    wh = _after_delivery(spark, tables_dir)
    extend_marts(wh, q.LATER_LOAD)
    return fact_keys_resolve(spark, wh)


def _job(check):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return check(Inputs(spark, tables_dir))
    run.__doc__ = f"Violations of the data test ``{check.__name__}`` over the source tables."
    run.__name__ = f"run_check_{check.__name__}"
    return run


run_check_price_range = _job(price_range)
run_check_customer_per_country = _job(customer_per_country)
run_check_stock_code_cardinality = _job(stock_code_cardinality)
run_check_stock_price_rowcount = _job(stock_price_rowcount)
run_check_country_list_equality = _job(country_list_equality)
run_check_reserved_within_stock = _job(reserved_within_stock)
run_check_fact_fewer_than_staging = _job(fact_fewer_than_staging)
run_check_price_ranges_exclusive = _job(price_ranges_exclusive)
run_check_not_accepted_country = _job(not_accepted_country)
run_check_price_not_constant = _job(price_not_constant)
run_check_description_not_empty = _job(description_not_empty)
run_check_known_customer_share = _job(known_customer_share)
run_check_stock_recency = _job(stock_recency)
run_check_invoice_codes_priced = _job(invoice_codes_priced)
run_check_stock_daily_sequence = _job(stock_daily_sequence)
run_check_unique_invoice_line = _job(unique_invoice_line)


def run_warehouse_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data test's failure score over the source tables of ``tables_dir``."""
    return quality_suite(spark, tables_dir, Warehouse.fresh(spark, "quality"))


# Reference SQL ---------------------------------------------------------------------------

_STG = f"stg_invoices AS ({q.stg_invoices_select('raw_invoices', q.FIRST_LOAD)})"

CHECK_PRICE_RANGE_SQL = f"""SELECT * FROM raw_invoices
WHERE NOT coalesce(UnitPrice >= {PRICE_MIN} AND UnitPrice <= {PRICE_MAX}, TRUE)"""

CHECK_CUSTOMER_PER_COUNTRY_SQL = f"""WITH {_STG}
SELECT country, count(customer_id)::BIGINT AS customers_count FROM stg_invoices
GROUP BY country HAVING count(customer_id) = 0"""

CHECK_STOCK_CODE_CARDINALITY_SQL = """WITH a AS (SELECT StockCode AS value, count(*)::BIGINT AS num_rows FROM stock_levels GROUP BY 1),
b AS (SELECT StockCode AS value, count(*)::BIGINT AS num_rows FROM price_list GROUP BY 1)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)"""

CHECK_STOCK_PRICE_ROWCOUNT_SQL = """WITH a AS (SELECT StockCode, count(*)::BIGINT AS n FROM stock_levels GROUP BY 1),
b AS (SELECT StockCode, count(*)::BIGINT AS n FROM price_list GROUP BY 1)
SELECT coalesce(a.StockCode, b.StockCode) AS StockCode, a.n AS count_a, b.n AS count_b,
       abs(a.n - b.n)::BIGINT AS diff_count
FROM a FULL JOIN b ON a.StockCode = b.StockCode"""

CHECK_RESERVED_WITHIN_STOCK_SQL = """SELECT * FROM stock_levels WHERE NOT coalesce(on_hand >= reserved, TRUE)"""

CHECK_FACT_FEWER_THAN_STAGING_SQL = f"""WITH {q.star_ctes()},
c AS (SELECT (SELECT count(*) FROM fact_sales)::BIGINT AS count_a, (SELECT count(*) FROM stg_invoices)::BIGINT AS count_b)
SELECT count_a, count_b, (CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END)::BIGINT AS row_count_delta FROM c"""

CHECK_PRICE_RANGES_EXCLUSIVE_SQL = """WITH w AS (
  SELECT price_id, StockCode, valid_from, valid_to,
    lead(valid_from) OVER (PARTITION BY StockCode ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST, price_id) AS next_valid_from,
    lead(1) OVER (PARTITION BY StockCode ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST, price_id) IS NULL AS is_last
  FROM price_list)
SELECT price_id, StockCode, valid_from, valid_to, next_valid_from,
  coalesce(valid_from < valid_to, FALSE) AS bounds_ok,
  CASE WHEN is_last THEN TRUE ELSE coalesce(valid_to <= next_valid_from, FALSE) END AS order_ok
FROM w WHERE NOT coalesce(valid_from < valid_to, FALSE)
   OR NOT (CASE WHEN is_last THEN TRUE ELSE coalesce(valid_to <= next_valid_from, FALSE) END)"""

CHECK_NOT_ACCEPTED_COUNTRY_SQL = f"""WITH {_STG}
SELECT DISTINCT country AS value_field FROM stg_invoices WHERE country IN ('Unspecified', 'Eastern Union')"""

CHECK_PRICE_NOT_CONSTANT_SQL = """SELECT StockCode, count(DISTINCT UnitPrice)::BIGINT AS distinct_values
FROM price_list GROUP BY StockCode HAVING count(DISTINCT UnitPrice) = 1"""

CHECK_DESCRIPTION_NOT_EMPTY_SQL = rf"""SELECT {q.strip('Description')} AS Description FROM raw_invoices
WHERE {q.strip('Description')} = ''"""

CHECK_KNOWN_CUSTOMER_SHARE_SQL = f"""WITH {_STG},
s AS (SELECT country, count(customer_id)::DOUBLE / count(*) AS not_null_proportion FROM stg_invoices GROUP BY country)
SELECT * FROM s WHERE not_null_proportion < 0.75 OR not_null_proportion > 1"""

CHECK_STOCK_RECENCY_SQL = f"""SELECT depot_id, max(recorded_at) AS most_recent,
  TIMESTAMP '{RECENCY_NOW}' - INTERVAL 2 DAY AS threshold
FROM stock_levels GROUP BY depot_id HAVING max(recorded_at) < TIMESTAMP '{RECENCY_NOW}' - INTERVAL 2 DAY"""

CHECK_INVOICE_CODES_PRICED_SQL = """SELECT r.StockCode AS id, CAST(NULL AS VARCHAR) AS right_id FROM raw_invoices r
WHERE r.Quantity > 0 AND r.StockCode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM price_list p WHERE p.StockCode = r.StockCode)"""

CHECK_STOCK_DAILY_SEQUENCE_SQL = """WITH w AS (SELECT depot_id, StockCode, snapshot_date,
  lag(snapshot_date) OVER (PARTITION BY depot_id, StockCode ORDER BY snapshot_date) AS previous_snapshot_date
  FROM stock_levels)
SELECT * FROM w WHERE NOT coalesce(snapshot_date = CAST(previous_snapshot_date + INTERVAL 1 DAY AS DATE), TRUE)"""

CHECK_FACT_KEYS_RESOLVE_SQL = """SELECT 'customer_id' AS key_name, CAST(NULL AS VARCHAR) AS id,
  CAST(NULL AS VARCHAR) AS right_id WHERE FALSE"""

CHECK_UNIQUE_INVOICE_LINE_SQL = f"""WITH {_STG}
SELECT invoice_no, stock_code, count(*)::BIGINT AS n_records FROM stg_invoices
GROUP BY invoice_no, stock_code HAVING count(*) > 1"""
