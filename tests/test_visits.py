"""Visits, carts, campaign credit, list prices and cubes against plain Python over whole small tables."""

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from martsmith.operators import reports
from martsmith.operators.reshape import deduplicate
from martsmith.plans import sales_jobs
from martsmith.plans.tables import read_source
from tests.conftest import tables_dir

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def events(spark, folder):
    return deduplicate(read_source(spark, folder, "web_visits"), ["visit_id"], [F.asc("received_at")]).checkpoint()


def kind(e):
    return (e.event_type or "").strip().lower()


def parameter(url, name):
    parts = (url or "").split(f"{name}=", 2)
    return (parts[1].split("&")[0] or None) if len(parts) > 1 else None


def test_list_prices_equal_a_plain_search(spark, folder):
    entries = defaultdict(list)
    for p in read_source(spark, folder, "price_list").collect():
        entries[p.StockCode].append(p)
    got = sales_jobs.run_price_at_sale_audit(spark, folder).collect()
    for r in got:
        day = r.invoice_datetime and r.invoice_datetime.date()
        held = [(p.valid_from, p.price_id, p.UnitPrice) for p in entries.get(r.stock_code, [])
                if r.stock_code and day and p.valid_from <= day and (p.valid_to is None or day < p.valid_to)]
        entry = max(held, key=lambda p: p[:2])[1:] if held else (None, None)
        assert (r.price_id, r.list_price) == entry
        assert r.overcharge == (None if None in (entry[1], r.unit_price) else r.quantity * (r.unit_price - entry[1]))
    assert len(got) == sales_jobs.stg_invoices(read_source(spark, folder, "raw_invoices")).where("quantity > 0").count()


def test_the_cube_and_reach_on_hand_made_sales(spark):
    # Made-up sales: customer 1 has two dimension rows for one key, and one country is NULL.
    fact = spark.createDataFrame([("i1", "d1", "p1", "c1", 2, 4.0), ("i1", "d1", "p2", "c1", 1, 1.0), ("i2", "d2", "p1", "c2", 1, 2.0)],
                                 "invoice_id string, datetime_id string, product_id string, customer_id string, quantity long, total_amount double")
    customers = spark.createDataFrame([("c1", "1", "UK", "GB"), ("c1", "1", "UK", "UK"), ("c2", "2", None, None)],
                                      "customer_id string, customer_code string, country string, iso string")
    days = spark.createDataFrame([("d1", 2010, dt.date(2010, 12, 31)), ("d2", 2011, dt.date(2011, 1, 9))], "datetime_id string, year long, date date")
    products = spark.createDataFrame([("p1", "A"), ("p2", "B")], "product_id string, stock_code string")
    found = reports.revenue_cube(fact, customers, days, products)
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()  # repeated lines would be moved
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in found.collect()}
    lines = [("UK", 2010, "A", "i1", 2, 4.0), ("UK", 2010, "B", "i1", 1, 1.0), (None, 2011, "A", "i2", 1, 2.0)]
    expected = defaultdict(list)
    for flags, line in product(product([True, False], repeat=3), lines):
        expected[(*flags, *(v if f else None for f, v in zip(flags, line)))].append(line)
    assert cube == {k: (len({x[3] for x in v}), sum(x[4] for x in v), sum(x[5] for x in v)) for k, v in expected.items()}
    reach = reports.customer_reach(reports.daily_buyers(fact, customers, days), [7, 28]).collect()
    assert len(reach) == 20
    assert {(r.last_day.day, r.span_days): r.customers for r in reach if r.last_day.day in (31, 7, 9)} == {
        (31, 7): 1, (31, 28): 1, (7, 7): 0, (7, 28): 1, (9, 7): 1, (9, 28): 2}
