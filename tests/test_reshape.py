"""Table utilities: selection, NULL cleanup, pivots, unions, deduplication, lookups, generators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martsmith.operators import reshape as R
from martsmith.operators.generators import date_spine, generate_series, parts_between
from martsmith.sources.catalog import union_by_pattern


def test_star_excludes_ignoring_case_and_renames(spark):
    df = spark.createDataFrame([("a", "b", "c")], "field_1 string, field_2 string, field_3 string")
    out = R.star(df, ["FIELD_3"], prefix="p_", suffix="_s")
    assert out.columns == ["p_field_1_s", "p_field_2_s"]
    assert R.star(df, ["field_1", "FIELD_2", "field_3"]).columns == []


def test_nullcheck_table_only_empty_strings(spark):
    df = spark.createDataFrame([("", " ", 1), ("\t", "x", None)], "a string, b string, n long")
    assert [tuple(r) for r in R.nullcheck_table(df).collect()] == [(None, " ", 1), ("\t", "x", None)]


def test_pivot_counts_with_zero_and_slug_names(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue's"), ("M", "red"), ("M", None)], "size string, color string")
    out = R.pivot(df, ["size"], "color", ["red", "blue's"], slug_names=True)
    assert out.columns == ["size", "red", "blues"]
    assert sorted(map(tuple, out.collect())) == [("M", 1, 0), ("S", 1, 1)]
    quoted = R.pivot(df, ["size"], "color", ["blue's"])
    assert quoted.columns == ["size", "blue's"]


def test_unpivot_keeps_nulls_and_casts_booleans(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), "open", None, True)],
                               "customer_id long, created_at date, status string, segment string, is_updated boolean")
    out = R.unpivot(df, exclude=["CUSTOMER_ID", "created_at"])
    assert out.columns == ["customer_id", "created_at", "field_name", "value"]
    assert {(r.field_name, r.value) for r in out.collect()} == {("status", "open"), ("segment", None),
                                                               ("is_updated", "true")}
    assert R.unpivot(df, exclude=["customer_id"], remove=["created_at", "status"]).count() == 2


def test_union_relations_first_seen_order_and_types(spark):
    a = spark.createDataFrame([(1, "x", "7")], "id long, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 8)], "id long, favorite_color string, FAVORITE_NUMBER long")
    out = R.union_relations([("a", a), ("b", b)])
    assert out.columns == ["_dbt_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", 1, "x", "7", None), ("b", 2, None, "8", "red")], key=str)
    assert R.union_relations([("a", a), ("b", b)], source_column_name=None, exclude=["name"]).columns == [
        "id", "favorite_number", "favorite_color"]
    with pytest.raises(ValueError):
        R.union_relations([("a", a)], include=["id"], exclude=["name"])


def test_union_by_pattern_reads_matching_tables(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS pattern_test LOCATION '{scratch}/db'")
    for name in ["events_20180101", "events_20180102", "other"]:
        spark.createDataFrame([(1, name)], "user_id long, event string").write.saveAsTable(f"pattern_test.{name}")
    out = union_by_pattern(spark, "pattern_test", "EVENTS%")
    assert sorted(r._dbt_source_relation for r in out.collect()) == ["events_20180101", "events_20180102"]


def test_deduplicate_keeps_latest(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1), (2, "c", 1)], "user_id long, event string, version long")
    out = R.deduplicate(df, ["user_id"], [F.desc("version")])
    assert sorted(map(tuple, out.collect())) == [(1, "b", 2), (2, "c", 1)]


def test_column_values_order_filter_and_limit(spark):
    df = spark.createDataFrame([(v, "left") for v in "abcdefgaaa"] + [(None, "right")] * 3,
                               "field string, condition string")
    assert [r.field for r in R.column_values(df, "field", max_records=2).collect()] == ["a", None]
    assert R.column_values(df, "field", where="condition = 'left'").count() == 7


def test_with_single_value_and_default(spark):
    df = spark.createDataFrame([(1,), (2,)], "id long")
    q = spark.createDataFrame([(dt.date(2020, 5, 1),)], "d date")
    assert {r.v for r in R.with_single_value(df, q, "v").collect()} == {dt.date(2020, 5, 1)}
    empty = q.limit(0)
    assert {r.v for r in R.with_single_value(df, empty, "v", default="1999-01-01").collect()} == {dt.date(1999, 1, 1)}
    nulls = spark.createDataFrame([(None,)], "d date")
    assert {r.v for r in R.with_single_value(df, nulls, "v", default="1999-01-01").collect()} == {None}


def test_group_by_leading(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 6), ("b", 2, 1)], "k string, j long, v long")
    out = R.group_by_leading(df, 2, F.sum("v").alias("s"))
    assert sorted(map(tuple, out.collect())) == [("a", 1, 11), ("b", 2, 1)]


def test_generators(spark):
    assert [r[0] for r in generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        generate_series(spark, 0)
    days = [r.date_day for r in date_spine(spark, "day", "2018-01-01", "2018-01-10").collect()]
    assert len(days) == 9 and days[0] == dt.date(2018, 1, 1) and days[-1] == dt.date(2018, 1, 9)
    assert parts_between("2018-01-31", "2018-02-01", "month") == 1
    months = [r.date_month for r in date_spine(spark, "month", "2018-01-31", "2018-04-01").collect()]
    assert len(months) == 3
    with pytest.raises(ValueError):
        date_spine(spark, "day", "2018-01-02", "2018-01-02")
