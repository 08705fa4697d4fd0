"""Analyses of sales: lines kept out of the fact, returns, cohorts, baskets and stock cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.dates import with_invoice_datetime
from martsmith.functions.text import strip_whitespace
from martsmith.operators.reports import money_sum
from martsmith.operators.reshape import deduplicate

#: Days of sales that the stock cover is based on.
COVER_DAYS = 28
#: A pair of products is listed if at least one in so many baskets holds it.
ONE_IN_BASKETS = 1000


def with_outcome(raw: DataFrame) -> DataFrame:
    """``raw`` with ``outcome``: ``loaded``, or the first reason that keeps the line out of the sales fact."""
    quantity, price = F.col("Quantity").try_cast("bigint"), F.col("UnitPrice").try_cast("double")
    outcome = (F.when(F.col("InvoiceNo").isNull(), "missing_invoice_no")
               .when(F.col("InvoiceDate").isNull(), "missing_date")
               .when(F.col("_staged_at").isNull(), "unreadable_date")
               .when(quantity.isNull() | (quantity <= 0), "not_a_sale")
               .when(F.col("StockCode").isNull(), "missing_stock_code")
               .when(price.isNull() | (price <= 0), "no_price")
               .when(F.coalesce(strip_whitespace("CustomerID"), F.lit("")) == "", "missing_customer")
               .otherwise("loaded"))
    return with_invoice_datetime(raw, "InvoiceDate", "_staged_at", True).select(*raw.columns, outcome.alias("outcome"))


def outcome_totals(lines: DataFrame) -> DataFrame:
    """Lines and amount per outcome; a line without a quantity or price adds nothing to the amount."""
    return lines.groupBy("outcome").agg(
        F.count("*").alias("line_count"),
        F.coalesce(money_sum(F.col("Quantity") * F.col("UnitPrice")).cast("double"), F.lit(0.0)).alias("total_amount"))


def match_returns_to_sales(staged: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest sale of that product up to then.

    Of several sales in the same minute, the smallest invoice number is taken. Returns without a
    customer, product or time match nothing and stay out of the ordered groups.
    """
    key, at = ["customer_id", "stock_code"], F.col("invoice_datetime")
    complete = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & at.isNotNull()
    returned = staged.where("quantity < 0")
    sales = (staged.where((F.col("quantity") > 0) & complete).groupBy(*key, "invoice_datetime")
             .agg(F.min("invoice_no").alias("number"))
             .select(*key, "invoice_datetime", F.struct("number", at.alias("at")).alias("sale")))
    events = sales.unionByName(returned.where(complete).select(
        *key, "invoice_datetime", "invoice_no", "quantity"), allowMissingColumns=True)
    # A sale in the minute of a return sorts before it.
    earlier = Window.partitionBy(*key).orderBy("invoice_datetime", F.col("sale").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("found", F.last("sale", ignorenulls=True).over(earlier)).where("sale IS NULL").drop("sale")
    alone = returned.where(~complete).select(*key, "invoice_datetime", "invoice_no", "quantity")
    return matched.unionByName(alone, allowMissingColumns=True).select(
        F.col("invoice_no").alias("return_invoice_no"), at.alias("return_datetime"), *key,
        (-F.col("quantity")).alias("returned_units"), F.col("found.number").alias("sale_invoice_no"),
        F.col("found.at").alias("sale_datetime"))


def with_list_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """``sales`` with ``price_id`` and ``list_price``: the price list's entry for the product on the day of sale.

    An entry holds from valid_from until the day before valid_to, or without end. Of several, the one that starts
    last counts, then that with the largest price_id. Each product and day is looked up once, however many lines
    it has. Entries are joined by the months that they touch, so that long histories don't meet as a whole.
    """
    day, month = F.to_date("invoice_datetime"), F.expr("interval 1 month")
    asked = sales.select("stock_code", day.alias("day")).dropna().distinct()
    span = asked.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    last = F.least(F.coalesce(F.date_sub("valid_to", 1), F.col("last_day")), F.col("last_day"))
    entries = (prices.join(F.broadcast(span))  # one row
               .withColumn("last", last).withColumn("first", F.greatest("valid_from", "first_day")).where("first <= last")
               .select("*", F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), month)).alias("month")))
    found = (asked.withColumn("month", F.trunc("day", "month"))
             .join(entries.withColumnRenamed("StockCode", "stock_code"), ["stock_code", "month"])
             .where(F.col("day").between(F.col("first"), F.col("last"))).groupBy("stock_code", "day")
             .agg(F.max_by(F.struct("price_id", F.col("UnitPrice").alias("list_price")), F.struct("valid_from", "price_id")).alias("entry")))
    return (sales.withColumn("day", day).join(found, ["stock_code", "day"], "left")
            .select(*(sales[c] for c in sales.columns), "entry.*"))


def price_at_sale(staged: DataFrame, prices: DataFrame) -> DataFrame:
    """Every sale line with its list price and what was charged beyond it."""
    lines = staged.where("quantity > 0").select("invoice_no", "stock_code", "invoice_datetime", "quantity", "unit_price")
    return with_list_price(lines, prices).withColumn(
        "overcharge", F.col("quantity") * (F.col("unit_price") - F.col("list_price")))


def cohort_retention(fact: DataFrame, customers: DataFrame, datetimes: DataFrame) -> DataFrame:
    """For the customers won in each month, the share that buys in that month and every later one."""
    active = (fact.select("customer_id", "datetime_id").distinct()
              .join(customers.select("customer_id", "customer_code").distinct(), "customer_id")
              .join(datetimes.select("datetime_id", F.trunc("date", "month").alias("month")), "datetime_id")
              .select("customer_code", "month").distinct())

    def months(until: Column) -> Column:
        return F.months_between(until, "cohort_month").cast("bigint")

    cohorts = (active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_code")))
               .groupBy("cohort_month", "month").agg(F.count("*").alias("n"))
               .groupBy("cohort_month").agg(
                   F.map_from_entries(F.collect_list(F.struct(months(F.col("month")), "n"))).alias("active"),
                   F.max("month").alias("last")))
    # One row per month of the shop's history from here on.
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))
    size = F.col("active")[F.lit(0).cast("bigint")]
    return (cohorts.withColumn("latest", latest)
            .select("cohort_month", "active", F.explode(F.sequence(F.lit(0).cast("bigint"), months(F.col("latest"))))
                    .alias("months_since"))
            .select("cohort_month", "months_since", size.alias("cohort_size"),
                    F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0)).alias("active_customers"))
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


def baskets(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct stock codes of every invoice."""
    return (fact.select("invoice_id", "product_id").distinct()
            .join(products.select("product_id", "stock_code"), "product_id")
            .select("invoice_id", "stock_code").distinct())


def products_bought_together(held: DataFrame) -> DataFrame:
    """Pairs of products that share at least a thousandth of all :func:`baskets`, in both directions.

    A pair is at most as frequent as its rarer product, so rare products are left out before pairing.
    """
    total = held.select("invoice_id").distinct().agg(F.count("*")).scalar()
    frequent = (held.groupBy("stock_code").agg(F.count("*").alias("n")).withColumn("baskets", total)
                .where(F.col("n") * ONE_IN_BASKETS >= F.col("baskets")))
    kept = held.join(frequent, "stock_code")
    other = kept.select("invoice_id", F.col("stock_code").alias("other_stock_code"), F.col("n").alias("other_n"))
    pairs = (kept.join(other, "invoice_id").where("stock_code < other_stock_code")
             .groupBy("stock_code", "other_stock_code")
             .agg(F.count("*").alias("basket_count"), *(F.any_value(c).alias(c) for c in ("n", "other_n", "baskets")))
             .where(F.col("basket_count") * ONE_IN_BASKETS >= F.col("baskets")))
    lift = F.col("basket_count") * F.col("baskets") / (F.col("n") * F.col("other_n"))
    directions = F.array(*(F.struct(F.col(a).alias("stock_code"), F.col(b).alias("other_stock_code"), F.col(n).alias("n"))
                           for a, b, n in [("stock_code", "other_stock_code", "n"), ("other_stock_code", "stock_code", "other_n")]))
    return (pairs.select("basket_count", lift.alias("lift"), F.explode(directions).alias("d"))
            .select("d.stock_code", "d.other_stock_code", "basket_count",
                    (F.col("basket_count") / F.col("d.n")).alias("confidence"), "lift"))


def stock_cover_days(stock: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Days that the available units of each product last at the rate of its last four weeks of sales."""
    current = deduplicate(stock, ["StockCode", "depot_id"],
                          [F.desc("snapshot_date"), F.desc("recorded_at"), F.desc("snapshot_id")])
    on_hand, reserved, damaged = (F.coalesce(F.col(c), F.lit(0)) for c in ("on_hand", "reserved", "damaged"))
    available = (current.groupBy(F.col("StockCode").alias("stock_code"))
                 .agg(F.sum(on_hand - reserved - damaged).alias("available_units")))
    # A datetime_id starts with its day, so recent lines are found without the calendar.
    last_day = F.to_date(F.substring(F.max("datetime_id"), 1, 8), "yyyyMMdd")
    first_day = fact.agg(F.date_format(F.date_sub(last_day, COVER_DAYS - 1), "yyyyMMdd")).scalar()
    sold = (fact.where(F.col("datetime_id") >= first_day).groupBy("product_id").agg(F.sum("quantity").alias("units"))
            .join(products.select("product_id", "stock_code"), "product_id")
            .groupBy("stock_code").agg(F.sum("units").alias("units")))
    return (available.join(sold, "stock_code", "left").withColumn("sold_units", F.coalesce("units", F.lit(0)))
            .select("stock_code", "available_units", "sold_units",
                    F.try_divide("available_units", F.col("sold_units") / COVER_DAYS).alias("cover_days")))
