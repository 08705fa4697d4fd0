"""Shared fixtures: a local Spark session and DuckDB views over the source tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["raw_invoices", "raw_invoices_delta", "raw_country", "country_pages", "web_visits",
          "price_list", "stock_levels", "depots", "customer_sites"]


def tables_dir(scale: str = "sf0.001") -> str:
    """Folder of source tables: a scale (sf0.001, sf0.01, sf0.1) or ``odd``, the small copy
    with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martsmith-tests-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]").appName("martsmith-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
