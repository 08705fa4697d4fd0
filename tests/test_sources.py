"""CSV exports, versioned tables, partitioned layout and HTML table extraction."""

import os

import pytest
from pyspark.sql import functions as F

from martsmith.operators.staging import conform_country_codes
from martsmith.plans.stored_tables import StoredTable
from martsmith.sources.csv import RAW_COUNTRY_SCHEMA, RAW_INVOICES_SCHEMA, export_csv, load_raw_country, load_raw_invoices
from martsmith.sources.html_tables import extract_html_table, long_rows
from martsmith.sources.tables import DAY_COLUMN, read_day, write_partitioned

# Made-up country rows with the awkward cases: leading zeros, the code NA, a comma, a quote,
# padding, non-ASCII letters, NULL and the empty string.
ODD_COUNTRIES = [("Namibia", "516", "NAM", "NA"), ("Korea, Republic of", "410", "KOR", "KR"),
                 ("  Padded ", "004", "PAD", "PD"), ("Séyoovo Îles", "648", "YOO", "YO"),
                 ('Say "hi"', "001", None, ""), ("\tTabbed", "", "TAB", None),
                 ("Two\nlines", "002", "a\r\nb", "c\rd")]


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(ODD_COUNTRIES, RAW_COUNTRY_SCHEMA)
    export_csv(df, scratch + "/c")
    back = load_raw_country(spark, scratch + "/c")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_COUNTRIES, key=str)
    text = "".join(open(os.path.join(scratch, "c", f), newline="").read() for f in os.listdir(scratch + "/c") if f.endswith(".csv"))
    assert text.startswith("ISO_Country_Name,ISO_3_digit,ISO_3_char,ISO_2_char")


@pytest.mark.parametrize("text, shared", [('A "large", red\tcup ', True), ("Two\nlines", False), ("a\rb", False)])
def test_tasks_share_a_large_invoice_file_without_line_breaks(spark, scratch, text, shared):
    lines = [(f"5{i:05}", "10001", text, i, "12/1/10 8:26", 2.5, None, "") for i in range(2000)]
    export_csv(spark.createDataFrame(lines, RAW_INVOICES_SCHEMA).coalesce(1), scratch + "/i")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        back = load_raw_invoices(spark, scratch + "/i")
        assert (back.rdd.getNumPartitions() > 1) == shared
        assert sorted(map(tuple, back.collect())) == lines
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_malformed_row_fails_the_load(spark, scratch):
    os.makedirs(scratch + "/bad")
    with open(scratch + "/bad/part.csv", "w") as f:
        f.write('ISO_Country_Name,ISO_3_digit,ISO_3_char,ISO_2_char\nA,1,AAA,AA\n"B,2,BBB\n')
    with pytest.raises(Exception):
        load_raw_country(spark, scratch + "/bad").collect()
    with open(scratch + "/bad/part.csv", "w") as f:
        f.write("Name,ISO_3_digit,ISO_3_char,ISO_2_char\nA,1,AAA,AA\n")
    with pytest.raises(Exception):
        load_raw_country(spark, scratch + "/bad").collect()


def test_a_delivery_is_stored_as_a_whole_and_once(spark, scratch):
    spark.sql(f"CREATE DATABASE deliveries LOCATION '{scratch}/catalog'")
    table = StoredTable(spark, "deliveries", "t", scratch + "/t", key="id")
    assert not table.exists() and table.deliveries() == []
    table.create("a", spark.range(3))
    table.put("b", spark.range(5, 7))
    table.put("b", spark.range(5, 7))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 5, 6]
    stopped = spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        table.put("b", stopped)
    assert table.read().count() == 5
    table.put("c", spark.range(8, 9), spark.range(1, 2).union(spark.range(1, 2)))  # two rows in the place of row 1
    again = StoredTable(spark, "deliveries", "t", scratch + "/t", key="id")
    assert sorted(r.id for r in again.read().collect()) == [0, 1, 1, 2, 5, 6, 8]
    assert again.read(before="c").count() == 5 and again.read(after="b").count() == 3
    assert again.deliveries() == ["a", "b", "c"]
    again.create("d", spark.range(1))
    assert table.read().count() == 1 and table.deliveries() == ["d"]


def test_day_layout_prunes_to_one_day(spark, scratch):
    import datetime as dt
    rows = [(i, dt.datetime(2011, 1, 1 + i % 3, 8), f"c{i % 2}") for i in range(30)] + [(99, None, "c0")]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, country string")
    write_partitioned(df, scratch + "/p", "ts", ["country"])
    days = sorted(d for d in os.listdir(scratch + "/p") if d.startswith(DAY_COLUMN))
    assert len(days) == 4 and any("__HIVE_DEFAULT_PARTITION__" in d for d in days)
    one = read_day(spark, scratch + "/p", "2011-01-02", ["id", "ts", "country"])
    assert sorted(r.id for r in one.collect()) == [i for i in range(30) if i % 3 == 1]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and DAY_COLUMN in plan


# Made-up page with the awkward cases: a table in a script, one in a comment, a menu table
# first, padded header cells, entities, inline tags, a ragged row and a second code table.
PAGE = """<html><head><script>var t = '<table class="iso-codes"><tr><td>x</td></tr></table>';</script></head>
<body><!-- <table class="iso-codes"><tr><td>old</td></tr></table> -->
<table class="menu"><tr><td>Home</td></tr></table>
<table class="data iso-codes"><tr><th> ISO Country
   Name </th><th>ISO  2 char</th></tr>
<tr><td> <span>Vamark</span>&nbsp;</td><td> VA </td></tr>
<tr><td>Ragged</td></tr>
<tr><td>Fish &amp; Chips</td><td>NA</td></tr></table>
<table class="iso-codes"><tr><th>Second</th></tr><tr><td>ignored</td></tr></table></body></html>"""


def test_long_rows_parse_rules():
    assert list(long_rows(7, PAGE, "iso-codes")) == [
        (7, 1, "ISO Country Name", "Vamark"), (7, 1, "ISO 2 char", "VA"),
        (7, 3, "ISO Country Name", "Fish & Chips"), (7, 3, "ISO 2 char", "NA")]
    assert list(long_rows(8, "<html><table class='menu'><tr><td>x</td></tr></table></html>", "iso-codes")) == []


def test_extract_html_table_on_executors(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no table</p>"), (3, None)], "page_id long, html string")
    out = extract_html_table(pages, "iso-codes")
    assert out.count() == 4 and {r.page_id for r in out.collect()} == {1}


def test_country_codes_of_a_page_by_hand(spark):
    # A made-up page: a column that isn't wanted, a repeated row, a row that lacks a cell, and an empty code.
    rows = [["Notes", "ISO Country Name", "ISO 2 char", "ISO 3 char", "ISO 3 digit"],
            ["x", "Namibia", "NA", "NAM", "516"], ["y", "Namibia", "NA", "NAM", "516"],
            ["z", "Ragged", "RG"], ["", "Peru &amp; Sons", "PE", "", "004"]]
    html = "<table class='codes'>" + "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows) + "</table>"
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    found = conform_country_codes(extract_html_table(pages, "codes"))
    assert found.columns == ["ISO_Country_Name", "ISO_3_digit", "ISO_3_char", "ISO_2_char"]
    assert sorted(map(tuple, found.collect())) == [("Namibia", "516", "NAM", "NA"), ("Peru & Sons", "004", "", "PE")]
