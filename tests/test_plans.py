"""Physical plans keep the properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from martsmith.operators import marts
from martsmith.operators.reshape import deduplicate
from martsmith.operators.staging import stg_invoices
from martsmith.plans.tables import read_source
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_of_own_dimensions_needs_no_join(spark):
    staged = stg_invoices(read_source(spark, tables_dir(), "raw_invoices"), "2011-12-10 00:00:00")
    plan = plan_of(marts.fact_sales_of_own_dimensions(staged))
    assert "Join" not in plan


def test_latest_row_per_key_is_limited_before_the_shuffle(spark):
    visits = read_source(spark, tables_dir(), "web_visits")
    plan = plan_of(deduplicate(visits, ["visit_id"], [F.desc("received_at")]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staging_scan_reads_only_needed_columns(spark):
    staged = stg_invoices(read_source(spark, tables_dir(), "raw_invoices"), "2011-12-10 00:00:00")
    plan = plan_of(staged.select("stock_code", "unit_price"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Description" not in scan and "Country" not in scan
