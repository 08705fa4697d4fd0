"""Data tests: each on passing, failing, empty and all-NULL input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martsmith.operators import checks as C


def n(df):
    return df.count()


def score(df, fn=C.row_count_score):
    return fn(df).first()["failures"]


def test_accepted_range(spark):
    df = spark.createDataFrame([(-1,), (11,), (None,), (5,)], "id long")
    assert n(C.check_accepted_range(df, "id", -1, 11)) == 0
    assert n(C.check_accepted_range(df, "id", 0, 10)) == 2
    assert n(C.check_accepted_range(df, "id", -1, 11, inclusive=False)) == 2
    assert n(C.check_accepted_range(df, "id", max_value="id - 1")) == 3


def test_at_least_one(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("b", None)], "field string, value long")
    assert [r.field for r in C.check_at_least_one(df, "value", ["field"]).collect()] == ["b"]
    assert n(C.check_at_least_one(df, "value")) == 0
    assert n(C.check_at_least_one(df.limit(0), "value")) == 1
    assert n(C.check_at_least_one(df.where("field = 'b'"), "value")) == 1


def test_cardinality_equality(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x long")
    b = spark.createDataFrame([(2,), (1,), (2,), (None,)], "y long")
    assert n(C.check_cardinality_equality(a, "x", b, "y")) == 0
    c = spark.createDataFrame([(1,), (1,), (2,)], "y long")
    assert sorted(map(tuple, C.check_cardinality_equality(a, "x", c, "y").collect()), key=str) == sorted(
        [(1, 1), (2, 2), (None, 1), (1, 2), (2, 1)], key=str)


def test_equal_rowcount_and_fewer_rows(spark):
    a = spark.createDataFrame([("k", 1), ("k", 2), (None, 3), ("only_a", 1)], "g string, v long")
    b = spark.createDataFrame([("k", 1), (None, 3)], "g string, v long")
    out = C.check_equal_rowcount(a, b, ["g"])
    assert score(out, C.equal_rowcount_score) == 1
    rows = {r.g: (r.count_a, r.count_b, r.diff_count) for r in out.where("g is not null").collect()}
    assert rows == {"k": (2, 1, 1), "only_a": (1, None, None)}
    assert score(C.check_equal_rowcount(a, b, ["g"], strict=True), C.equal_rowcount_score) == 2
    assert score(C.check_equal_rowcount(a, a), C.equal_rowcount_score) == 0
    assert score(C.check_fewer_rows_than(b, a), C.fewer_rows_than_score) == 0
    assert score(C.check_fewer_rows_than(a, b), C.fewer_rows_than_score) == 2
    assert score(C.check_fewer_rows_than(a, a), C.fewer_rows_than_score) == 1


def test_equality_with_and_without_columns_and_precision(spark):
    a = spark.createDataFrame([(1, 2, 3), (1, 2, 3), (4, 5, 6)], "col_a long, col_b long, col_c long")
    b = spark.createDataFrame([(1, 2, 9), (4, 5, 6)], "col_a long, col_b long, col_c long")
    out = C.check_equality(a, b)
    assert sorted(r.which_diff for r in out.collect()) == ["a_minus_b", "b_minus_a"]
    assert score(out, C.equality_score) == 2
    assert n(C.check_equality(a, b, compare_columns=["col_a", "col_b"])) == 0
    assert n(C.check_equality(a, b, exclude_columns=["col_c"])) == 0
    with pytest.raises(ValueError):
        C.check_equality(a, b.drop("col_c"))
    f1 = spark.createDataFrame([("a", 1.123456789)], "id string, x double")
    f2 = spark.createDataFrame([("a", 1.123456)], "id string, x double")
    assert n(C.check_equality(f1, f2, precision=4)) == 0
    assert n(C.check_equality(f1, f2, precision=8)) == 2


def test_expression_is_true(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.2, 0.8), (None, 1.0), (0.3, 0.3)], "col_a double, col_b double")
    assert n(C.check_expression_is_true(df, "col_a + col_b = 1")) == 1
    assert n(C.check_expression_is_true(df, ">= 0.3", column="col_a")) == 1


def test_mutually_exclusive_ranges(spark):
    rows = [(1, dt.date(2020, 1, 1), dt.date(2020, 2, 1)), (1, dt.date(2020, 2, 1), dt.date(2020, 3, 1)),
            (2, dt.date(2020, 1, 1), dt.date(2020, 1, 1)), (2, dt.date(2020, 1, 5), dt.date(2020, 2, 1)),
            (3, dt.date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "sub long, valid_from date, valid_to date")
    bad = C.check_mutually_exclusive_ranges(df, "valid_from", "valid_to", ["sub"])
    assert sorted((r.sub, r.bounds_ok, r.order_ok) for r in bad.collect()) == [(2, False, True), (3, False, True)]
    ok = C.check_mutually_exclusive_ranges(df.where("sub < 3"), "valid_from", "valid_to", ["sub"],
                                           zero_length_range_allowed=True)
    assert n(ok) == 0
    required = C.check_mutually_exclusive_ranges(df.where("sub = 1"), "valid_from", "valid_to", ["sub"], gaps="required")
    assert n(required) == 1
    overlap = spark.createDataFrame([(1, 1, 5), (1, 3, 7)], "sub long, lo long, hi long")
    assert [r.order_ok for r in C.check_mutually_exclusive_ranges(overlap, "lo", "hi", ["sub"]).collect()] == [False]


def test_not_accepted_values_and_not_constant(spark):
    df = spark.createDataFrame([(1, "Madrid"), (2, "Paris"), (3, None), (4, "Madrid")], "id long, city string")
    assert [r.value_field for r in C.check_not_accepted_values(df, "city", ["Madrid", "Berlin"]).collect()] == ["Madrid"]
    g = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None)], "k string, v long")
    assert [r.k for r in C.check_not_constant(g, "v", ["k"]).collect()] == ["a"]
    assert n(C.check_not_constant(g, "v")) == 0


def test_not_empty_string(spark):
    # Made-up text values: blank, empty, tab-only and NULL.
    df = spark.createDataFrame([(1, ""), (2, "  "), (3, "\t"), (4, None), (5, "x")], "id long, s string")
    assert n(C.check_not_empty_string(df, "s")) == 3
    assert n(C.check_not_empty_string(df, "s", trim_whitespace=False)) == 1


def test_not_null_proportion(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("b", None)], "g string, v long")
    assert [r.g for r in C.check_not_null_proportion(df, "v", 0.5, group_by=["g"]).collect()] == ["b"]
    assert n(C.check_not_null_proportion(df, "v", 0.25)) == 0
    assert n(C.check_not_null_proportion(df.limit(0), "v", 0.5)) == 0


def test_recency(spark):
    now = "2020-01-02 00:00:00"
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1, 1)), (2, dt.datetime(2019, 12, 20)), (3, None)],
                               "g long, ts timestamp_ntz")
    out = C.check_recency(df, "ts", "day", 1, group_by=["g"], now=now)
    assert [r.g for r in out.collect()] == [2]
    assert n(C.check_recency(df.where("g = 1"), "ts", "day", 1, now=now)) == 0
    assert n(C.check_recency(df.where("g = 3"), "ts", "day", 1, now=now)) == 0
    assert n(C.check_recency(df, "ts", "day", 1, ignore_time_component=True, group_by=["g"], now=now)) == 1


def test_relationships_where(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (4,), (None,)], "id long")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "pid long")
    out = C.check_relationships_where(child, "id", parent, "pid")
    assert sorted(tuple(r) for r in out.collect()) == [(4, None), (4, None)]
    assert n(C.check_relationships_where(child, "id", parent, "pid", from_condition="id <> 4")) == 0
    assert n(C.check_relationships_where(child, "id", parent, "pid", to_condition="pid > 1")) == 3


def test_relationships_look_up_distinct_values(spark):
    child, parent = spark.range(1000).selectExpr("id % 3 as id"), spark.range(2)
    out = C.check_relationships_where(child, "id", parent, "id")
    assert [r.id for r in out.collect()] == [2] * 333
    looked_up = out._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1].splitlines()[1]
    assert "Aggregate" in looked_up


def test_sequential_values(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (1, 6), (2, 1), (2, 1), (2, 3)], "g long, v long")
    assert n(C.check_sequential_values(df, "v", 2, group_by=["g"])) == 1
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 1, h),) for h in (0, 1, 2, 4)], "t timestamp_ntz")
    out = C.check_sequential_values(ts, "t", 1, "hour")
    assert [(r.t.hour, r.previous_t.hour) for r in out.collect()] == [(4, 2)]
    days = spark.createDataFrame([(dt.date(2020, 1, d),) for d in (1, 2, 2, 5)], "d date")
    assert n(C.check_sequential_values(days, "d", 1, "day")) == 2


def test_unique_combination(spark):
    df = spark.createDataFrame([("m1", "p", 1), ("m1", "q", 1), ("m1", "p", 2), (None, None, 1), (None, None, 1)],
                               "month string, product string, revenue long")
    out = C.check_unique_combination(df, ["month", "product"])
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([("m1", "p", 2), (None, None, 2)], key=str)
    assert n(C.check_unique_combination(df, ["month", "product", "revenue"])) == 1
