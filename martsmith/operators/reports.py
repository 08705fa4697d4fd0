"""Sales reports over the star schema.

Revenue is summed as ``decimal(28,6)`` and returned as a double, so totals do not depend on the
order in which partial sums meet. Lines are pre-aggregated per invoice before each join, which
shrinks the rows that cross a shuffle from sale lines to invoices.

The three main reports are SQL, since stored views need it. Their queries name the fact and one
dimension as parameters, which are DataFrames here and stored tables in a view.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.text import slugify

#: Exact decimal type used to add up money.
MONEY_SUM_TYPE = "decimal(28,6)"
#: Sale lines that one task repeats for all subtotals of the cube, in memory.
CUBE_LINES_PER_TASK = 150_000


def money_sum(col: Column | str) -> Column:
    """Order-independent sum of an amount column, as ``decimal(28,6)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_SUM_TYPE))


def _per_invoice(fact: DataFrame, dim_key: str) -> DataFrame:
    return fact.groupBy(dim_key, "invoice_id").agg(money_sum("total_amount").alias("_amount"))


#: Rows of the reports that list the best only.
TOP = 10

#: Countries by revenue. NULLs form groups of their own.
REPORT_CUSTOMER = """
WITH amounts AS (SELECT customer_id, invoice_id, sum(CAST(total_amount AS DECIMAL(28, 6))) AS amount
                 FROM {fact} GROUP BY customer_id, invoice_id),
     invoices AS (SELECT country, iso, invoice_id, sum(amount) AS amount
                  FROM amounts JOIN {dimension} USING (customer_id) GROUP BY country, iso, invoice_id)
SELECT country, iso, count(*) AS total_transactions, CAST(sum(amount) AS DOUBLE) AS total_revenue
FROM invoices GROUP BY country, iso
ORDER BY total_revenue DESC, country ASC NULLS FIRST, iso ASC NULLS FIRST LIMIT {n}"""

#: Products (dimension rows) by quantity sold.
REPORT_PRODUCT = """
WITH sold AS (SELECT product_id, sum(quantity) AS units FROM {fact} GROUP BY product_id)
SELECT product_id, stock_code, description, CAST(sum(units) AS BIGINT) AS total_quantity_sold
FROM sold JOIN {dimension} USING (product_id) GROUP BY product_id, stock_code, description
ORDER BY total_quantity_sold DESC, product_id ASC NULLS FIRST LIMIT {n}"""

#: Invoices and revenue of every month with sales.
REPORT_SALES_YEAR = """
WITH amounts AS (SELECT datetime_id, invoice_id, sum(CAST(total_amount AS DECIMAL(28, 6))) AS amount
                 FROM {fact} GROUP BY datetime_id, invoice_id),
     invoices AS (SELECT year, month, invoice_id, sum(amount) AS amount
                  FROM amounts JOIN {dimension} USING (datetime_id) GROUP BY year, month, invoice_id)
SELECT year, month, count(*) AS total_transactions, CAST(sum(amount) AS DOUBLE) AS total_revenue
FROM invoices GROUP BY year, month ORDER BY year, month"""

#: Each report's query and the dimension it joins.
REPORTS = {"report_customer": (REPORT_CUSTOMER, "dim_customer"),
           "report_product": (REPORT_PRODUCT, "dim_product"),
           "report_sales_year": (REPORT_SALES_YEAR, "dim_datetime")}


def report_customer(fact: DataFrame, customers: DataFrame, n: int = TOP) -> DataFrame:
    """Top ``n`` countries by revenue with their distinct invoice counts; ties by country, then iso."""
    return fact.sparkSession.sql(REPORT_CUSTOMER, fact=fact, dimension=customers, n=n)


def report_product(fact: DataFrame, products: DataFrame, n: int = TOP) -> DataFrame:
    """Top ``n`` products (dimension rows) by quantity sold; ties by product_id."""
    return fact.sparkSession.sql(REPORT_PRODUCT, fact=fact, dimension=products, n=n)


def report_sales_year(fact: DataFrame, datetimes: DataFrame) -> DataFrame:
    """Distinct invoices and revenue per (year, month) with sales, in calendar order."""
    return fact.sparkSession.sql(REPORT_SALES_YEAR, fact=fact, dimension=datetimes)


def country_year_revenue(fact: DataFrame, customers: DataFrame, datetimes: DataFrame,
                         years: list[int]) -> DataFrame:
    """Revenue per customer country with one column per listed year, 0.0 where none."""
    per_key = fact.groupBy("customer_id", "datetime_id").agg(money_sum("total_amount").alias("_amount"))
    joined = (per_key.join(customers.select("customer_id", "country").distinct(), "customer_id")
              .join(datetimes.select("datetime_id", "year"), "datetime_id"))
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    return joined.groupBy("country").agg(*[
        F.sum(F.when(F.col("year") == y, F.col("_amount")).otherwise(zero)).cast("double")
        .alias(slugify(str(y))) for y in years])


def revenue_cube(fact: DataFrame, customers: DataFrame, datetimes: DataFrame, products: DataFrame) -> DataFrame:
    """Invoices, units and revenue by country, year and product, with all subtotals.

    ``by_country``, ``by_year`` and ``by_product`` tell which of the fields a row is for; the others are NULL. Lines are
    added up per invoice before they are repeated for the subtotals, so invoices are counted exactly without
    gathering them.
    """
    fields = {"by_country": "country", "by_year": "year", "by_product": "stock_code"}
    tasks = fact.count() // CUBE_LINES_PER_TASK + 1
    lines = (fact.join(customers.select("customer_id", "country").distinct(), "customer_id")
             .join(datetimes.select("datetime_id", "year"), "datetime_id")
             .join(products.select("product_id", "stock_code"), "product_id")
             .select(*fields.values(), "invoice_id", "quantity", F.col("total_amount").cast(MONEY_SUM_TYPE).alias("amount"))
             .repartition(tasks, "invoice_id").groupBy(*fields.values(), "invoice_id")
             .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")))
    # All lines of an invoice are in one task by now, so the repeated lines are added up there without being moved.
    subtotals = F.array(*(F.struct(*(F.lit(on).alias(flag) for flag, on in zip(fields, chosen)))
                          for chosen in product([True, False], repeat=len(fields))))
    invoices = (lines.withColumn("by", F.explode(subtotals))
                .select("by.*", *(F.when(F.col("by")[flag], F.col(field)).alias(field) for flag, field in fields.items()),
                        "invoice_id", "quantity", "amount")
                .groupBy(*fields, *fields.values(), "invoice_id")
                .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")))
    return invoices.groupBy(*fields, *fields.values()).agg(
        F.count("*").alias("total_transactions"), F.sum("quantity").alias("total_quantity"),
        F.sum("amount").cast("double").alias("total_revenue"))


def daily_buyers(fact: DataFrame, customers: DataFrame, datetimes: DataFrame) -> DataFrame:
    """(day, buyers): a mergeable sketch of the distinct customers of every sale day."""
    return (fact.select("customer_id", "datetime_id").distinct()
            .join(customers.select("customer_id", "customer_code").distinct(), "customer_id")
            .join(datetimes.select("datetime_id", F.col("date").alias("day")), "datetime_id")
            .groupBy("day").agg(F.hll_sketch_agg("customer_code", 14).alias("buyers")))


def customer_reach(daily: DataFrame, spans: list[int]) -> DataFrame:
    """Distinct customers of the ``spans`` of days that end on each day, from the sketches of :func:`daily_buyers`."""
    days = (daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo is not null")
            .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("last_day")))
    # Each sketch goes to the spans that it lies in, and is merged with others before they are moved.
    asked = daily.crossJoin(F.broadcast(daily.agg(F.max("day").alias("hi")))).select(  # one row
        "buyers", F.explode(F.array(*map(F.lit, spans))).alias("span_days"), "day", "hi").select(
        "buyers", "span_days", F.explode(F.sequence("day", F.least(F.expr("date_add(day, span_days - 1)"), F.col("hi")))).alias("last_day"))
    found = asked.groupBy("last_day", "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"))
    return (days.select("last_day", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
            .join(found, ["last_day", "span_days"], "left")
            .select("last_day", F.col("span_days").cast("bigint"), F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


def daily_revenue_dense(fact: DataFrame, datetimes: DataFrame) -> DataFrame:
    """Revenue and distinct invoices for every day from the first to the last sales day.

    Days without sales are filled with zeros from a calendar spanning the fact's dates.
    """
    per_invoice = _per_invoice(fact, "datetime_id").join(
        datetimes.select("datetime_id", F.col("date").alias("day")), "datetime_id")
    daily = (per_invoice.groupBy("day", "invoice_id").agg(F.sum("_amount").alias("_amount"))
             .groupBy("day").agg(F.sum("_amount").alias("_revenue"),
                                 F.count("*").alias("_invoices")))
    calendar = (daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    return (calendar.join(daily, "day", "left")
            .select("day",
                    F.coalesce(F.col("_revenue"), F.lit(0)).cast("double").alias("revenue"),
                    F.coalesce(F.col("_invoices"), F.lit(0)).cast("bigint").alias("invoices"))
            .orderBy("day"))
