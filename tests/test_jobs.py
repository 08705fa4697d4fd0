"""Named jobs compared with their reference SQL over the source tables, as multisets.

Runs at the smallest scale and on the odd copy, which holds NULLs, repeated rows and keys.
"""

from threading import Barrier

import pytest

from martsmith.operators.checks import row_count_score
from martsmith.plans import country_jobs, quality_jobs, utility_jobs, warehouse_jobs
from martsmith.plans.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck, tables_dir

MODULES = [warehouse_jobs, quality_jobs, utility_jobs, country_jobs]
#: Jobs that merge the later delivery.
MERGING = {"stg_invoices_incremental", "dim_datetime_incremental", "dim_customer_incremental",
           "dim_product_incremental", "fact_sales_incremental", "retail_incremental_run",
           "check_fact_keys_resolve"}


def jobs_with_sql():
    for module in MODULES:
        for name in sorted(dir(module)):
            if name.startswith("run_") and hasattr(module, name[4:].upper() + "_SQL"):
                yield name[4:], getattr(module, name), getattr(module, name[4:].upper() + "_SQL")


CASES = list(jobs_with_sql())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(rows_of(job(spark, folder)), duck(folder).sql(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(MERGING - {"check_fact_keys_resolve"}))
def test_merging_jobs_run(spark, scale, name):
    assert getattr(warehouse_jobs, f"run_{name}")(spark, tables_dir(scale)).count() > 0


def test_quality_suite_runs_tests_side_by_side(spark, scratch, monkeypatch):
    both_running = Barrier(2, timeout=60)

    def waits_for_the_other(_):
        both_running.wait()
        return spark.range(2)

    def fails(_):
        raise ValueError("no such column")

    monkeypatch.setattr(quality_jobs, "read_source", lambda *_: None)
    monkeypatch.setattr(quality_jobs, "transform_only", lambda *_: None)
    monkeypatch.setattr(quality_jobs, "CHECKS", [("a", waits_for_the_other, row_count_score), ("b", fails, row_count_score),
                                                 ("c", waits_for_the_other, row_count_score)])
    out = quality_jobs.quality_suite(spark, scratch, Warehouse(spark, scratch)).collect()
    assert [tuple(r) for r in out] == [("a", 2, False), ("b", None, False), ("c", 2, False)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/quality/errors").collect()] == [("b", "no such column")]


def test_quality_suite_reports_every_check(spark):
    out = quality_jobs.run_warehouse_quality_suite(spark, tables_dir("sf0.001")).collect()
    assert [r.check_name for r in out] == [c[0] for c in quality_jobs.CHECKS]
    by_name = {r.check_name: r for r in out}
    for name, rows, score in quality_jobs.CHECKS:
        alone = score(rows(quality_jobs.Inputs(spark, tables_dir("sf0.001")))).first()["failures"]
        assert by_name[name].failures == alone and by_name[name].passed == (alone == 0)


def test_country_codes_from_pages_round_trip(spark):
    folder = tables_dir("sf0.001")
    loaded = country_jobs.run_country_codes_from_pages(spark, folder)
    conformed = country_jobs.run_conform_country_codes(spark, folder)
    assert set(map(tuple, loaded.collect())) == set(map(tuple, conformed.collect()))
    assert all(len(r.ISO_3_digit) == 3 for r in loaded.collect() if r.ISO_3_digit)


def test_approximate_queries_within_bounds(spark):
    import math
    folder = tables_dir("sf0.001")
    con = duck(folder)
    exact = dict(con.sql(f"""WITH s AS ({warehouse_jobs.STG_INVOICES_SQL})
        SELECT country, count(DISTINCT customer_id) FROM s GROUP BY country""").fetchall())
    got = {r.country: r.customers for r in warehouse_jobs.run_approx_customers_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    sessions = dict(con.sql("SELECT CAST(event_time AS DATE), count(DISTINCT session_id) FROM web_visits GROUP BY 1").fetchall())
    got = {r.day: r.sessions for r in utility_jobs.run_approx_daily_sessions(spark, folder).collect()}
    assert set(got) == set(sessions)
    assert all(abs(got[k] - sessions[k]) <= max(1, 0.05 * sessions[k]) for k in sessions)
    prices = {}
    for code, price in con.sql("SELECT StockCode, UnitPrice FROM raw_invoices WHERE StockCode IS NOT NULL AND UnitPrice > 0").fetchall():
        prices.setdefault(code, []).append(price)
    for r in warehouse_jobs.run_approx_price_quantiles(spark, folder).collect():
        values = sorted(prices[r.StockCode])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
