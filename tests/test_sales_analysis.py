"""Sales analyses on small hand-worked cases. All rows are made up for the tests."""

import datetime as dt

import pytest

from martsmith.operators import sales_analysis as sales
from martsmith.sources.csv import RAW_INVOICES_SCHEMA


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_line_has_the_first_outcome_that_applies(spark):
    good = ("1", "A", "Mug", 2, "12/1/10 8:26", 2.5, "7", "UK")
    lines = [good, good, (None, *good[1:4], None, *good[5:]), (*good[:4], None, *good[5:]),
             (*good[:3], -2, *good[4:]), (*good[:3], None, *good[4:]), ("1", None, *good[2:]),
             (*good[:5], 0.0, *good[6:]), (*good[:6], " ", "UK")]
    got = rows(sales.outcome_totals(sales.with_outcome(spark.createDataFrame(lines, RAW_INVOICES_SCHEMA))))
    assert got == [("loaded", 2, 10.0), ("missing_customer", 1, 5.0), ("missing_date", 1, 5.0),
                   ("missing_invoice_no", 1, 5.0), ("missing_stock_code", 1, 5.0), ("no_price", 1, 0.0),
                   ("not_a_sale", 2, -5.0)]


def test_returns_find_the_latest_earlier_sale(spark):
    t = [dt.datetime(2011, 1, day) for day in range(1, 6)]
    lines = [("s1", "A", 1, t[0], "7"), ("s3", "A", 1, t[1], "7"), ("s2", "A", 1, t[1], "7"), ("s4", "A", 1, t[3], "7"),
             ("r1", "A", -1, t[1], "7"), ("r2", "A", -2, t[2], "7"), ("r2", "A", -2, t[2], "7"),
             ("r3", "B", -1, t[4], "7"), ("r4", "A", -1, t[4], None)]
    staged = spark.createDataFrame(lines, "invoice_no string, stock_code string, quantity long, "
                                          "invoice_datetime timestamp_ntz, customer_id string")
    got = [(r.return_invoice_no, r.returned_units, r.sale_invoice_no) for r in sales.match_returns_to_sales(staged).collect()]
    assert sorted(got) == [("r1", 1, "s2"), ("r2", 2, "s2"), ("r2", 2, "s2"), ("r3", 1, None), ("r4", 1, None)]


@pytest.fixture()
def star(spark):
    """Customers a (two countries), b and c; products X in two prices, Y and Z."""
    fact = [("1", "201101050900", "X1", "a1", 2), ("1", "201101050900", "Y", "a1", 1), ("2", "201103010900", "X2", "a2", 28),
            ("2", "201103010900", "Y", "a2", 1), ("3", "201101310900", "X1", "b", 5), ("4", "201102010900", "Z", "c", 1)]
    days = {f[1]: dt.date(int(f[1][:4]), int(f[1][4:6]), int(f[1][6:8])) for f in fact}
    return (spark.createDataFrame(fact, "invoice_id string, datetime_id string, product_id string, customer_id string, quantity long"),
            spark.createDataFrame([("a1", "a"), ("a2", "a"), ("b", "b"), ("c", "c"), ("c", "c")], "customer_id string, customer_code string"),
            spark.createDataFrame([("X1", "X"), ("X2", "X"), ("Y", "Y"), ("Z", "Z")], "product_id string, stock_code string"),
            spark.createDataFrame(list(days.items()), "datetime_id string, date date"))


def test_cohorts_have_every_month_up_to_the_latest(star):
    fact, customers, _, datetimes = star
    january, february = dt.date(2011, 1, 1), dt.date(2011, 2, 1)
    assert rows(sales.cohort_retention(fact, customers, datetimes)) == [
        (january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5),
        (february, 0, 1, 1, 1.0), (february, 1, 1, 0, 0.0)]


def test_pairs_of_products(star):
    fact, _, products, _ = star
    got = rows(sales.products_bought_together(sales.baskets(fact, products)))
    assert got == [("X", "Y", 2, 2 / 3, 4 / 3), ("Y", "X", 2, 1.0, 4 / 3)]


def test_stock_cover(spark, star):
    fact, _, products, _ = star
    day = [dt.date(2011, 2, 1), dt.date(2011, 2, 2)]
    stock = [(1, "X", 1, day[0], 900, 0, 0), (2, "X", 1, day[1], 20, 5, None), (3, "X", 2, day[0], 10, None, 1),
             (4, "Z", 1, day[0], 3, 4, 0), (5, "W", 1, day[0], None, None, None)]
    levels = spark.createDataFrame([(*s, dt.datetime(2011, 2, 3)) for s in stock],
                                   "snapshot_id long, StockCode string, depot_id long, snapshot_date date, on_hand long, "
                                   "reserved long, damaged long, recorded_at timestamp")
    # The last 28 days start on 2 February, after the only sale of Z.
    assert rows(sales.stock_cover_days(levels, fact, products)) == [("W", 0, 0, None), ("X", 24, 28, 24.0), ("Z", -1, 0, None)]
