"""Column functions: keys, date parsing, trimming, arithmetic, geography and URL rules."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.functions import (haversine_distance, key_text, parse_invoice_datetime, safe_add,
                                 safe_divide, safe_subtract, slugify, strip_whitespace,
                                 surrogate_key, width_bucket)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_surrogate_key_matches_md5_of_dashed_text(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c"), (None, None, None)], "c1 string, c2 string, c3 string")
    keys = [r[0] for r in df.select(surrogate_key(["c1", "c2", "c3"], df)).collect()]
    assert keys[0] == "7b193b3d33184464106f41ddf733783b"
    import hashlib
    nk = "_dbt_utils_surrogate_key_null_"
    assert keys[1] == hashlib.md5(f"a-{nk}-c".encode()).hexdigest()
    assert keys[2] == hashlib.md5(f"{nk}-{nk}-{nk}".encode()).hexdigest()


def test_surrogate_key_dashes_collide(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c")], "x string, y string")
    keys = {r[0] for r in df.select(surrogate_key(["x", "y"], df)).collect()}
    assert len(keys) == 1


def test_key_text_of_doubles_is_plain_decimal(spark):
    got = one_col(spark, [2.5, 3.0, 0.85, 1e-4, 1.5e7, 0.32, None], T.DoubleType(),
                  lambda c: key_text(c, T.DoubleType()))
    assert got == ["2.5", "3", "0.85", "0.0001", "15000000", "0.32", None]


def test_key_text_agrees_with_shortest_repr_on_real_prices(spark):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "raw_invoices.parquet")
    prices = spark.read.parquet(path).select("UnitPrice").where("UnitPrice is not null").distinct()
    for price, text in prices.select("UnitPrice", key_text(F.col("UnitPrice"), T.DoubleType())).collect():
        expected = repr(price)
        expected = expected[:-2] if expected.endswith(".0") else expected
        assert text == expected


def test_parse_invoice_datetime_by_length(spark):
    values = ["12/1/10 8:26", " 1/25/11 10:08", "12/01/2010 08:26", "12/1/2010 08:26",
              "01/02/2011 11:47:00", "1/1/69 0:00", "1/1/68 0:00", None]
    got = one_col(spark, values, T.StringType(), parse_invoice_datetime)
    assert got == [dt.datetime(2010, 12, 1, 8, 26), dt.datetime(2011, 1, 25, 10, 8),
                   dt.datetime(2010, 12, 1, 8, 26), None, None, dt.datetime(1969, 1, 1),
                   dt.datetime(2068, 1, 1), None]


def test_parse_invoice_datetime_strict_and_lenient(spark):
    # Made-up malformed date texts of handled lengths.
    bad = ["13/45/10 8:26", "ab/cd/ef gh:ij"]
    assert one_col(spark, bad, T.StringType(), lambda c: parse_invoice_datetime(c, strict=False)) == [None, None]
    with pytest.raises(Exception):
        one_col(spark, bad[:1], T.StringType(), parse_invoice_datetime)


def test_strip_whitespace_removes_tabs_and_no_break_spaces(spark):
    got = one_col(spark, ["\t Mug \t", " x　", " in ner ", "", None], T.StringType(), strip_whitespace)
    assert got == ["Mug", "x", "in ner", "", None]


def test_strip_whitespace_looks_at_both_ends(spark):
    texts = ["Mug\u00a0", "\tMug", "Mug\u2003", "\u3000Mug", "é", "é ", " é", "M", "~", "\x7f", "\x01M "]
    got = one_col(spark, texts, T.StringType(), strip_whitespace)
    assert got == ["Mug", "Mug", "Mug", "Mug", "é", "é", "é", "M", "~", "\x7f", "\x01M"]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (None, None, 2)], "a long, b long, c long")
    assert [r[0] for r in df.select(safe_add(["a", "b", "c"])).collect()] == [4, 0, 2]
    assert [r[0] for r in df.select(safe_subtract(["a", "b", "c"])).collect()] == [-2, 0, -2]
    d = spark.createDataFrame([(6, 0), (0, 5), (None, 1)], "n long, d long")
    assert [r[0] for r in d.select(safe_divide("n", "d")).collect()] == [None, 0.0, None]


def test_width_bucket_under_and_overflow(spark):
    got = one_col(spark, [190000.0, 400000.0, 610000.0], T.DoubleType(),
                  lambda c: width_bucket(c, 200000.0, 600000.0, 4))
    assert got == [0, 3, 5]


def test_haversine_distance(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km, mi = df.select(haversine_distance("a", "b", "c", "d", "km"), haversine_distance("a", "b", "c", "d")).first()
    assert round(km) == 430 and round(mi) == 267
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", "ft")


def test_slugify():
    assert slugify("blue's") == "blues"
    assert slugify("2009") == "_2009"
    assert slugify("Add To-Cart") == "add_to_cart"
