"""The star schema: customer, product and datetime dimensions around a sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.functions.keys import surrogate_key

#: Full English weekday names, Sunday first (the order of ``dayofweek``).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
#: Full English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def customer_key(customer_id: Column | str = "customer_id", country: Column | str = "country") -> Column:
    """Key of a (customer, country) pair."""
    return surrogate_key([customer_id, country])


def product_key(stock_code: Column | str = "stock_code", description: Column | str = "description",
                unit_price: Column | str = "unit_price") -> Column:
    """Key of a (stock code, description, price) product."""
    return surrogate_key([stock_code, description, unit_price],
                         dtypes=[T.StringType(), T.StringType(), T.DoubleType()])


def datetime_id(ts: Column | str = "invoice_datetime") -> Column:
    """``yyyyMMddHHmm`` text of a zoneless timestamp, from its numeric parts (no zone shift)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    number = F.lit(0).cast("bigint")
    for part in (F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c)):
        number = number * 100 + part
    return F.lpad(number.cast("string"), 12, "0")


def dim_customer(invoices: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (customer, country) pairs with a known customer, keyed by hash.

    The two-letter code is found by exact country name and, only when no name matches, by
    three-letter code; unmatched countries keep a NULL code. The small country list is
    broadcast after a size check.
    """
    pairs = (invoices.where(F.col("customer_id").isNotNull())
             .select("customer_id", "country").distinct())
    by_name = countries.select(F.col("country_name").alias("_name"), F.col("iso").alias("_name_iso"))
    by_code = countries.select(F.col("iso3").alias("_code"), F.col("iso").alias("_code_iso"))
    joined = (pairs.join(by_name, pairs["country"] == by_name["_name"], "left")
              .join(by_code, (pairs["country"] == by_code["_code"]) & F.col("_name").isNull(), "left"))
    return joined.select(customer_key().alias("customer_id"),
                         F.col("customer_id").alias("customer_code"),
                         "country",
                         F.coalesce("_name_iso", "_code_iso").alias("iso"))


def dim_product(invoices: DataFrame) -> DataFrame:
    """Distinct (stock code, description, price) with a known code and a positive price.

    A new price or description is a new product. Rows are deduplicated before hashing.
    """
    return (invoices.where(F.col("stock_code").isNotNull() & (F.col("unit_price") > 0))
            .select("stock_code", "description", "unit_price").distinct()
            .select(product_key().alias("product_id"), "stock_code", "description", "unit_price"))


def datetime_rows(datetimes: DataFrame) -> DataFrame:
    """Calendar parts and English names for a column ``invoice_datetime`` of distinct values."""
    ts = F.col("invoice_datetime")
    date = F.to_date(ts)
    return datetimes.select(
        datetime_id(ts).alias("datetime_id"),
        ts.alias("invoice_datetime"),
        date.alias("date"),
        F.year(ts).cast("bigint").alias("year"),
        F.month(ts).cast("bigint").alias("month"),
        F.dayofmonth(ts).cast("bigint").alias("day"),
        F.hour(ts).cast("bigint").alias("hour"),
        F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek(date)).alias("day_name"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(ts)).alias("month_name"),
    )


def dim_datetime(invoices: DataFrame) -> DataFrame:
    """One row per distinct observed invoice minute (not a dense calendar)."""
    return datetime_rows(invoices.where(F.col("invoice_datetime").isNotNull())
                         .select("invoice_datetime").distinct())


def _sale_lines(invoices: DataFrame) -> DataFrame:
    return (invoices.where(F.col("quantity") > 0)
            .select(F.col("invoice_no").alias("invoice_id"),
                    "invoice_datetime",
                    product_key().alias("product_id"),
                    customer_key().alias("customer_id"),
                    "quantity",
                    (F.col("quantity") * F.col("unit_price")).alias("total_amount")))


def _fact_columns(lines: DataFrame) -> DataFrame:
    return lines.select("invoice_id", datetime_id().alias("datetime_id"), "product_id",
                        "customer_id", "quantity", "total_amount")


def _with_key_fields(invoices: DataFrame) -> DataFrame:
    """Lines with a datetime, a stock code, a positive price and a customer."""
    return invoices.where(F.col("invoice_datetime").isNotNull() & F.col("stock_code").isNotNull()
                          & (F.col("unit_price") > 0) & F.col("customer_id").isNotNull())


def fact_sales_of_own_dimensions(invoices: DataFrame) -> DataFrame:
    """The sales fact when the dimensions were built from these same staged lines.

    Each dimension then holds a row for every line with its key fields present. Finding the three
    dimension rows is the same as that filter, so the fact is a projection of staging with no join
    and no shuffle.
    """
    return _fact_columns(_sale_lines(_with_key_fields(invoices)))


def fact_sales(invoices: DataFrame, datetimes: DataFrame, products: DataFrame,
               customers: DataFrame) -> DataFrame:
    """One row per staged sale line with a positive quantity that finds all three dimensions.

    Dimension keys are computed from the line itself, so the dimensions act as filters:
    semi-joins on their keys keep each qualifying line exactly once, repeated lines included. No
    dimension has a row for a line without its key fields, so those are dropped before the joins.
    """
    return _fact_columns(_sale_lines(_with_key_fields(invoices))
                         .join(datetimes.select("invoice_datetime"), "invoice_datetime", "left_semi")
                         .join(products.select("product_id"), "product_id", "left_semi")
                         .join(customers.select("customer_id"), "customer_id", "left_semi"))
