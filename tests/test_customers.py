"""Customer analyses on small hand-worked cases. All rows are made up for the tests."""

import datetime as dt

from martsmith.operators import customers as buyers


def test_an_invoice_counts_once_in_each_region_of_its_customer(spark):
    fact = spark.createDataFrame([("a1", "1", 2.0), ("a1", "1", 3.0), ("a2", "2", 1.0), ("b", "3", 4.0)],
                                 "customer_id string, invoice_id string, total_amount double")
    codes = spark.createDataFrame([("a1", "a"), ("a2", "a"), ("a2", "a"), ("b", "b")], "customer_id string, customer_code string")
    near = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("x", 3), (None, 1)], "CustomerID string, depot_id long")
    depots = spark.createDataFrame([(1, "North"), (2, "South"), (3, "East")], "depot_id long, depot_name string")
    got = spark.sql(buyers.REPORT_REGION, fact=fact, customers=codes, regions=buyers.customer_regions(near, depots))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, "North", 2, 6.0), (2, "South", 2, 6.0), (None, None, 1, 4.0)]


def test_habits_pool_the_countries_of_a_customer(spark):
    fact = spark.createDataFrame([("a1", "1", "t1", 2.0), ("a1", "1", "t1", 3.0), ("a2", "2", "t2", 1.0), ("b", "3", "t3", 4.0)],
                                 "customer_id string, invoice_id string, datetime_id string, total_amount double")
    codes = spark.createDataFrame([("a1", "a"), ("a2", "a"), ("b", "b")], "customer_id string, customer_code string")
    days = spark.createDataFrame([("t1", dt.date(2011, 1, 1)), ("t2", dt.date(2011, 1, 5)), ("t3", dt.date(2011, 1, 9)),
                                  ("t4", dt.date(2012, 1, 9))], "datetime_id string, date date")
    got = buyers.buying_habits(fact, codes, days).collect()
    assert sorted(map(tuple, got)) == [("a", 4, 2, 6.0), ("b", 0, 1, 4.0)]


def test_segments_are_clear_groups_by_revenue(spark):
    schema = "customer_code string, recency_days long, frequency long, monetary double"
    groups = [(0, 200, 90_000.0), (5, 20, 3_000.0), (300, 20, 900.0), (400, 1, 10.0)]
    habits = [(f"{g}-{i}", r, f, m + i / 10) for g, (r, f, m) in enumerate(groups, 1) for i in range(8)]
    got = buyers.customer_segments(spark.createDataFrame(habits, schema)).collect()
    assert len(got) == 32 and all(r.segment == int(r.customer_code[0]) for r in got)
    few = spark.createDataFrame([("a", 1, 1, 5.0), ("b", 1, 1, 5.0), ("c", 1, 1, 9.0)], schema)
    assert {r.customer_code: r.segment for r in buyers.customer_segments(few).collect()} == {"c": 1, "a": 2, "b": 2}
    assert buyers.customer_segments(few.limit(0)).count() == 0


def test_recommendations_leave_out_what_was_bought(spark):
    bought = spark.createDataFrame([("a", "X"), ("a", "Y"), ("b", "X"), ("c", "Q")], "customer_code string, stock_code string")
    pairs = spark.createDataFrame([("X", "Y", 0.5), ("X", "Z", 0.25), ("Y", "Z", 0.5), ("Y", "X", 0.9), ("Y", "W", 0.1)],
                                  "stock_code string, other_stock_code string, confidence double")
    got = buyers.recommend_products(bought, pairs, top=1).collect()
    assert sorted(map(tuple, got)) == [("a", "Z", 0.75, 1), ("b", "Y", 0.5, 1), ("c", "X", 0.0, 1)]
    filled = {(r.customer_code, r.stock_code, r.place) for r in buyers.recommend_products(bought, pairs).collect()}
    assert filled == {("a", "Z", 1), ("a", "W", 2), ("a", "Q", 3), ("b", "Y", 1), ("b", "Z", 2), ("b", "Q", 3),
                      ("c", "X", 1), ("c", "Y", 2)}


def test_recommendations_are_scored_once_in_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(buyers, "PURCHASES_PER_TASK", 10)
    bought = spark.createDataFrame([(f"c{i}", f"p{j}") for i in range(30) for j in (i % 5, 5 + i % 3)],
                                   "customer_code string, stock_code string")
    pairs = spark.createDataFrame([(f"p{a}", f"p{b}", (a + b) / 20) for a in range(8) for b in range(8) if a != b],
                                  "stock_code string, other_stock_code string, confidence double")
    got = buyers.recommend_products(bought, pairs, top=3)
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert len(got.inputFiles()) >= 5
    scores = {(r.customer_code, r.place): (r.stock_code, r.score) for r in got.collect()}
    assert len(scores) == 90
    # c0 bought p0 and p5: p7 scores 7/20 + 12/20, p6 6/20 + 11/20 and p4 4/20 + 9/20.
    assert [scores["c0", place] for place in (1, 2, 3)] == [("p7", 0.95), ("p6", 0.85), ("p4", 0.65)]
