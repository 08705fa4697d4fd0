"""DuckDB SQL that states what the warehouse jobs return, used to test them.

Each piece is a common table expression over the source tables registered as views under
their own names; the jobs' reference queries are built from them.
"""

#: Load stamps of the first and of a later run, used by the named jobs.
FIRST_LOAD = "2011-12-10 00:00:00"
LATER_LOAD = "2011-12-24 00:00:00"

#: Text standing for NULL inside surrogate keys.
NULL_KEY = "'_dbt_utils_surrogate_key_null_'"


def strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def price_text(col: str) -> str:
    return rf"regexp_replace(CAST({col} AS VARCHAR), '\.0$', '')"


def key(*cols: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce({c}, {NULL_KEY})" for c in cols) + "))"


def parse_date(col: str) -> str:
    return (f"CASE WHEN length({col}) = 16 THEN strptime({col}, '%m/%d/%Y %H:%M') "
            f"WHEN length({col}) <= 14 THEN strptime({strip(col)}, '%m/%d/%y %H:%M') END")


def stg_invoices_select(source: str, loaded_at: str) -> str:
    return f"""SELECT {strip('InvoiceNo')} AS invoice_no, {strip('StockCode')} AS stock_code,
       {strip('Description')} AS description, CAST(Quantity AS BIGINT) AS quantity,
       {parse_date('InvoiceDate')} AS invoice_datetime, CAST(UnitPrice AS DOUBLE) AS unit_price,
       nullif({strip('CustomerID')}, '') AS customer_id, {strip('Country')} AS country,
       TIMESTAMP '{loaded_at}' AS created_at
FROM {source} WHERE InvoiceNo IS NOT NULL AND InvoiceDate IS NOT NULL"""


def stg_country_select(source: str, loaded_at: str) -> str:
    return f"""SELECT country_name, iso, iso3, TIMESTAMP '{loaded_at}' AS created_at FROM (
  SELECT DISTINCT {strip('ISO_Country_Name')} AS country_name, {strip('ISO_2_char')} AS iso,
         {strip('ISO_3_char')} AS iso3
  FROM {source} WHERE ISO_Country_Name IS NOT NULL AND ISO_2_char IS NOT NULL)"""


DIM_CUSTOMER_SELECT = f"""SELECT {key('c.customer_id', 'c.country')} AS customer_id,
       c.customer_id AS customer_code, c.country, coalesce(n.iso, k.iso) AS iso
FROM (SELECT DISTINCT customer_id, country FROM stg_invoices WHERE customer_id IS NOT NULL) c
LEFT JOIN stg_country n ON c.country = n.country_name
LEFT JOIN stg_country k ON c.country = k.iso3 AND n.country_name IS NULL"""

DIM_PRODUCT_SELECT = f"""SELECT {key('stock_code', 'description', price_text('unit_price'))} AS product_id,
       stock_code, description, unit_price
FROM (SELECT DISTINCT stock_code, description, unit_price FROM stg_invoices
      WHERE stock_code IS NOT NULL AND unit_price > 0)"""


def datetime_select(source: str) -> str:
    return f"""SELECT strftime(invoice_datetime, '%Y%m%d%H%M') AS datetime_id, invoice_datetime,
       CAST(invoice_datetime AS DATE) AS date, year(invoice_datetime)::BIGINT AS year,
       month(invoice_datetime)::BIGINT AS month, day(invoice_datetime)::BIGINT AS day,
       hour(invoice_datetime)::BIGINT AS hour, dayname(invoice_datetime) AS day_name,
       monthname(invoice_datetime) AS month_name
FROM (SELECT DISTINCT invoice_datetime FROM {source} WHERE invoice_datetime IS NOT NULL)"""


def fact_select(stg: str, dim_datetime: str, dim_product: str, dim_customer: str) -> str:
    return f"""SELECT s.invoice_no AS invoice_id, strftime(s.invoice_datetime, '%Y%m%d%H%M') AS datetime_id,
       {key('s.stock_code', 's.description', price_text('s.unit_price'))} AS product_id,
       {key('s.customer_id', 's.country')} AS customer_id, s.quantity,
       s.quantity * s.unit_price AS total_amount
FROM {stg} s
WHERE s.quantity > 0
  AND s.invoice_datetime IN (SELECT invoice_datetime FROM {dim_datetime})
  AND {key('s.stock_code', 's.description', price_text('s.unit_price'))} IN (SELECT product_id FROM {dim_product})
  AND {key('s.customer_id', 's.country')} IN (SELECT customer_id FROM {dim_customer})"""


def star_ctes(raw_invoices: str = "raw_invoices", loaded_at: str = FIRST_LOAD) -> str:
    """CTEs stg_invoices, stg_country, dim_customer, dim_product, dim_datetime, fact_sales."""
    return f"""stg_invoices AS ({stg_invoices_select(raw_invoices, loaded_at)}),
stg_country AS ({stg_country_select('raw_country', loaded_at)}),
dim_customer AS ({DIM_CUSTOMER_SELECT}),
dim_product AS ({DIM_PRODUCT_SELECT}),
dim_datetime AS ({datetime_select('stg_invoices')}),
fact_sales AS ({fact_select('stg_invoices', 'dim_datetime', 'dim_product', 'dim_customer')})"""


MONEY = "DECIMAL(28,6)"

REPORT_CUSTOMER_SELECT = f"""SELECT d.country, d.iso, count(DISTINCT f.invoice_id)::BIGINT AS total_transactions,
       sum(f.total_amount::{MONEY})::DOUBLE AS total_revenue
FROM fact_sales f JOIN dim_customer d ON f.customer_id = d.customer_id
GROUP BY d.country, d.iso
ORDER BY total_revenue DESC, d.country ASC NULLS FIRST, d.iso ASC NULLS FIRST LIMIT 10"""

REPORT_PRODUCT_SELECT = """SELECT p.product_id, p.stock_code, p.description,
       sum(f.quantity)::BIGINT AS total_quantity_sold
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.stock_code, p.description
ORDER BY total_quantity_sold DESC, p.product_id ASC LIMIT 10"""

REPORT_SALES_YEAR_SELECT = f"""SELECT d.year, d.month, count(DISTINCT f.invoice_id)::BIGINT AS total_transactions,
       sum(f.total_amount::{MONEY})::DOUBLE AS total_revenue
FROM fact_sales f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
GROUP BY d.year, d.month ORDER BY d.year, d.month"""
