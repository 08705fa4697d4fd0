"""The warehouse pipeline on a small hand-worked case: a first run, then a later delivery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martsmith.operators.incremental import merge_upsert
from martsmith.plans import warehouse as W
from martsmith.plans.warehouse import Warehouse
from martsmith.sources.csv import RAW_COUNTRY_SCHEMA, RAW_INVOICES_SCHEMA

# Made-up country codes and invoice lines, two deliveries, each line testing one rule.
COUNTRIES = [("United Kingdom", "826", "GBR", "GB"), ("United States", "840", "USA", "US"),
             ("Namibia", "516", "NAM", "NA"), ("  Namibia ", "516", "NAM", "NA"),
             ("Korea, Republic of", "410", "KOR", "KR"), ("Nowhere", "000", "NWH", None)]

FIRST = [
    ("1001", "A", " Mug ", 2, "12/1/10 8:26", 2.5, "1", "United Kingdom"),
    ("1001", "A", "Mug", 2, "12/1/10 8:26", 2.5, "1", "United Kingdom"),
    ("1001", "B", None, 1, "12/01/2010 08:26", 3.0, "1", "United Kingdom"),
    ("1002", "A", "Mug", 5, "1/4/11 10:00", 4.0, "2", "USA"),
    ("1003", "A", "Mug", 3, "1/5/11 9:05", 2.5, "3", "EIRE"),
    ("C1004", "A", "Mug", -1, "1/6/11 9:00", 2.5, "1", "United Kingdom"),
    ("1005", "A", "Mug", 1, "1/6/11 9:00", 2.5, " ", "United Kingdom"),
    ("1006", "C", "Gift", 1, "1/6/11 9:00", 0.0, "1", "United Kingdom"),
    ("1007", "A", "Mug", 1, "12/1/2010 08:26", 2.5, "1", "Namibia"),
    (None, "A", "Mug", 1, "1/6/11 9:00", 2.5, "1", "United Kingdom"),
]
SECOND = [
    ("1008", "A", "Mug", 1, "1/7/11 9:00", 2.5, "1", "United Kingdom"),
    ("1008", "B", None, 2, "1/7/11 9:00", 3.0, "1", "United Kingdom"),
    ("1009", "A", "Mug", 1, "1/6/11 9:00", 2.5, "1", "United Kingdom"),
    ("1002", "A", "Mug", 9, "1/8/11 9:00", 4.0, "2", "USA"),
]
L1, L2 = "2011-01-10 00:00:00", "2011-01-20 00:00:00"


def test_stored_tables_are_compressed_well(spark, scratch):
    Warehouse(spark, scratch).replace("raw_country", spark.createDataFrame(COUNTRIES, RAW_COUNTRY_SCHEMA), L1)
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression
              for f in Path(scratch, "bronze").rglob("*.parquet") if pq.ParquetFile(f).metadata.num_rows}
    assert codecs == {"ZSTD"}


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture()
def built(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    raw = spark.createDataFrame(FIRST, RAW_INVOICES_SCHEMA)
    countries = spark.createDataFrame(COUNTRIES, RAW_COUNTRY_SCHEMA)
    return wh, W.full_build(wh, raw, countries, L1)


def test_first_run(built):
    wh, result = built
    c = counts(result)
    assert [c[t] for t in ["stg_country", "stg_invoices", "dim_customer", "dim_product",
                           "dim_datetime", "fact_sales"]] == [4, 9, 4, 3, 4, 5]
    assert [tuple(r) for r in wh.spark.table("report_customer").collect()] == [
        ("USA", "US", 1, 20.0), ("United Kingdom", "GB", 1, 13.0), ("EIRE", None, 1, 7.5)]
    qty = {(r.stock_code, r.total_quantity_sold) for r in wh.spark.table("report_product").collect()}
    assert qty == {("A", 7), ("A", 5), ("B", 1)}
    assert [tuple(r) for r in wh.spark.table("report_sales_year").collect()] == [
        (2010, 12, 1, 13.0), (2011, 1, 2, 27.5)]


def test_second_run_and_rerun(built):
    wh, _ = built
    batch = wh.spark.createDataFrame(SECOND, RAW_INVOICES_SCHEMA)
    c = counts(W.incremental_run(wh, batch, L2))
    assert [c[t] for t in ["stg_country", "stg_invoices", "dim_customer", "dim_product",
                           "dim_datetime", "fact_sales"]] == [4, 11, 4, 3, 6, 7]
    spark = wh.spark
    assert [tuple(r) for r in spark.table("report_customer").collect()] == [
        ("United Kingdom", "GB", 2, 21.5), ("USA", "US", 1, 20.0), ("EIRE", None, 1, 7.5)]
    assert [tuple(r) for r in spark.table("report_sales_year").collect()] == [
        (2010, 12, 1, 13.0), (2011, 1, 3, 36.0)]
    # The re-sent line of invoice 1002 replaced both stored lines' values in staging.
    updated = wh.read("stg_invoices").where("invoice_no = '1002'").collect()
    assert [r.quantity for r in updated] == [9]
    before = {n: sorted(map(tuple, wh.read(n).collect()), key=str) for n in
              ["stg_invoices", "dim_customer", "dim_product", "dim_datetime", "fact_sales"]}
    W.incremental_run(wh, batch, L2)
    after = {n: sorted(map(tuple, wh.read(n).collect()), key=str) for n in before}
    assert before == after


def files(df):
    return {r[0] for r in df.select(F.input_file_name()).collect()}


def test_a_merge_leaves_stored_files_as_they_are(built):
    wh, _ = built
    before = files(wh.read("stg_invoices"))
    W.merge_staging(wh, wh.spark.createDataFrame(SECOND, RAW_INVOICES_SCHEMA), L2)
    first = wh.tables["stg_invoices"].read(before=W.delivery_name(L2))
    assert files(first) == before and first.where("invoice_no = '1002'").first().quantity == 5
    assert [r.quantity for r in wh.read("stg_invoices").where("invoice_no = '1002'").collect()] == [9]


def test_increments_read_new_deliveries_only(built):
    wh, _ = built
    W.merge_staging(wh, wh.spark.createDataFrame(SECOND, RAW_INVOICES_SCHEMA), L2)
    new = wh.tables["stg_invoices"].read(after=max(wh.tables["fact_sales"].deliveries()))
    assert {r.invoice_no for r in new.collect()} == {"1002", "1008"}


def test_of_several_new_lines_the_greatest_replaces_each_stored_one(built):
    wh, _ = built
    again = [("1001", "A", "Mug", 1, "1/9/11 9:00", 2.0, "1", "United Kingdom"),
             ("1001", "B", None, 7, "1/9/11 9:00", 2.0, "1", "United Kingdom"),
             ("1001", "B", "Cup", 3, "1/9/11 9:00", 2.0, "1", "United Kingdom"),
             ("1001", "Z", "Pot", 3, "1/8/11 9:00", 2.0, "1", "United Kingdom")]
    stored = wh.read("stg_invoices").where("invoice_no = '1001'").count()
    W.merge_staging(wh, wh.spark.createDataFrame(again, RAW_INVOICES_SCHEMA), L2)
    lines = wh.read("stg_invoices").where("invoice_no = '1001'").collect()
    assert {(r.stock_code, r.description, r.quantity) for r in lines} == {("B", "Cup", 3)} and len(lines) == stored == 3


def test_a_stop_while_staging_is_written_changes_nothing(built, monkeypatch):
    wh, _ = built
    batch = wh.spark.createDataFrame(SECOND, RAW_INVOICES_SCHEMA)
    before = wh.read("stg_invoices").count()

    def stop(rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(W, "by_day", stop)
        with pytest.raises(RuntimeError):
            W.incremental_run(wh, batch, L2)
    assert wh.read("stg_invoices").count() == before
    again = Warehouse(wh.spark, wh.root)
    c = counts(W.incremental_run(again, batch, L2))
    assert [c[t] for t in ["stg_invoices", "dim_datetime", "fact_sales"]] == [11, 6, 7]


def test_empty_first_delivery(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    countries = spark.createDataFrame(COUNTRIES, RAW_COUNTRY_SCHEMA)
    c = counts(W.retail_pipeline(wh, spark.createDataFrame([], RAW_INVOICES_SCHEMA), countries, L1))
    assert len(c) == 9 and sum(c.values()) == c["stg_country"] == 4
    c = counts(W.retail_pipeline(wh, spark.createDataFrame(FIRST, RAW_INVOICES_SCHEMA), countries, L2))
    # A later delivery's line without a readable date is skipped.
    assert (c["stg_invoices"], c["dim_customer"], c["fact_sales"]) == (8, 3, 5)


def test_stored_views_show_later_changes_to_other_sessions(built):
    wh, _ = built
    reader = wh.spark.newSession()
    assert reader.table("report_sales_year").count() == 2
    wh.tables["fact_sales"].put("later", wh.read("fact_sales"))
    assert [r.total_revenue for r in reader.table("report_sales_year").collect()] == [26.0, 55.0]
    wh.replace("fact_sales", wh.read("fact_sales").limit(0))
    assert reader.table("report_sales_year").count() == 0


def test_rerun_after_a_stop_midway(built):
    wh, _ = built
    batch = wh.spark.createDataFrame(SECOND, RAW_INVOICES_SCHEMA)
    W.merge_staging(wh, batch, L2)  # the run stops after staging
    W.incremental_run(wh, batch, L2)
    assert wh.read("fact_sales").count() == 7
    assert wh.read("dim_datetime").count() == 6


def test_full_refresh_recovers_late_lines(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    W.full_build(wh, spark.createDataFrame(FIRST[:3], RAW_INVOICES_SCHEMA),
                 spark.createDataFrame(COUNTRIES[:1], RAW_COUNTRY_SCHEMA), L1)
    deliveries = [spark.createDataFrame(FIRST, RAW_INVOICES_SCHEMA),
                  spark.createDataFrame(SECOND, RAW_INVOICES_SCHEMA)]
    c = counts(W.full_refresh(wh, deliveries, spark.createDataFrame(COUNTRIES, RAW_COUNTRY_SCHEMA), L2))
    assert c["stg_invoices"] == 13
    assert wh.read("fact_sales").where("invoice_id = '1009'").count() == 1


def test_dimension_keys_unique_and_fact_keys_resolve(built):
    wh, _ = built
    for name, key in [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                      ("dim_datetime", "datetime_id")]:
        d = wh.read(name)
        assert d.count() == d.select(key).distinct().count()
    fact = wh.read("fact_sales")
    for name, key in [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                      ("dim_datetime", "datetime_id")]:
        assert fact.join(wh.read(name), key, "left_anti").count() == 0
    months = wh.spark.table("report_sales_year").agg(F.sum("total_revenue")).first()[0]
    assert abs(months - fact.agg(F.sum("total_amount")).first()[0]) < 1e-9


def test_merge_upsert_moves_no_stored_rows_for_a_small_batch(spark, scratch):
    spark.range(1000).selectExpr("cast(id as string) as k", "id as v").write.parquet(scratch + "/stored")
    spark.createDataFrame([("7", 70), ("x", 1)], "k string, v long").write.parquet(scratch + "/batch")
    merged = merge_upsert(spark.read.parquet(scratch + "/stored"), spark.read.parquet(scratch + "/batch"), "k")
    assert merged.count() == 1001
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_merge_upsert_sorts_no_unshuffled_batch_rows(spark):
    stored = spark.createDataFrame([("k1", 1)], "k string, v long")
    batch = spark.createDataFrame([("k1", 10), ("k2", 20)], "k string, v long")
    assert "SortAggregate" not in merge_upsert(stored, batch, "k")._jdf.queryExecution().sparkPlan().toString()


def test_merge_upsert_rules(spark):
    stored = spark.createDataFrame([("k1", 1), ("k1", 2), ("k2", 3), (None, 4)], "k string, v long")
    batch = spark.createDataFrame([("k1", 10), ("k3", 30), ("k3", 31), (None, 40)], "k string, v long")
    got = sorted(map(tuple, merge_upsert(stored, batch, "k").collect()), key=str)
    assert got == sorted([("k1", 10), ("k1", 10), ("k2", 3), (None, 4), ("k3", 30), ("k3", 31), (None, 40)], key=str)
    twice = spark.createDataFrame([("k2", 5), ("k2", 6)], "k string, v long")
    with pytest.raises(Exception, match="several batch rows"):
        merge_upsert(stored, twice, "k").collect()


def test_fact_without_joins_equals_fact_with_joins(spark):
    from martsmith.operators import marts
    from martsmith.operators.staging import stg_country, stg_invoices
    staged = stg_invoices(spark.createDataFrame(FIRST + SECOND, RAW_INVOICES_SCHEMA), L1)
    countries = stg_country(spark.createDataFrame(COUNTRIES, RAW_COUNTRY_SCHEMA), L1)
    joined = marts.fact_sales(staged, marts.dim_datetime(staged), marts.dim_product(staged),
                              marts.dim_customer(staged, countries))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, marts.fact_sales_of_own_dimensions(staged).collect()))


def test_retail_pipeline_builds_then_merges(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    countries = spark.createDataFrame(COUNTRIES, RAW_COUNTRY_SCHEMA)
    first = counts(W.retail_pipeline(wh, spark.createDataFrame(FIRST, RAW_INVOICES_SCHEMA), countries, L1))
    later = Warehouse(spark, scratch + "/wh")  # a new process sees the stored tables
    second = counts(W.retail_pipeline(later, spark.createDataFrame(SECOND, RAW_INVOICES_SCHEMA), countries, L2))
    assert (first["fact_sales"], second["fact_sales"]) == (5, 7)


def _tables(wh, names):
    return {n: sorted(map(tuple, wh.read(n).collect()), key=str) for n in names}


STAR = ["stg_invoices", "stg_country", "dim_customer", "dim_product", "dim_datetime", "fact_sales"]


def test_transform_only_equals_full_build_and_builds_repeat(spark, scratch):
    raw = spark.createDataFrame(FIRST + SECOND, RAW_INVOICES_SCHEMA)
    countries = spark.createDataFrame(COUNTRIES, RAW_COUNTRY_SCHEMA)
    full, again, transform = (Warehouse(spark, f"{scratch}/{n}") for n in ("full", "again", "transform"))
    W.full_build(full, raw, countries, L1)
    W.full_build(again, raw, countries, L1)
    W.transform_only(transform, raw, countries, L1)
    assert _tables(full, STAR) == _tables(again, STAR) == _tables(transform, STAR)


def test_a_planted_orphan_of_the_fact_is_found(built):
    from martsmith.plans.quality_jobs import fact_keys_resolve
    wh, _ = built
    assert fact_keys_resolve(wh.spark, wh).count() == 0
    orphan = wh.read("fact_sales").limit(1).withColumn("product_id", F.lit("no such product"))
    wh.tables["fact_sales"].put("planted", orphan)
    assert [(r.key_name, r.id) for r in fact_keys_resolve(wh.spark, wh).collect()] == [("product_id", "no such product")]
