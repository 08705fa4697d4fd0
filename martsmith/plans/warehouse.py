"""The retail warehouse pipeline: bronze → staging → star schema → reports.

A :class:`Warehouse` owns a root folder with ``bronze``, ``silver`` and ``gold`` tables. Every
step writes its table and the later steps read it back, so each stage starts from storage and
staging is finished before any mart starts. A first run (:func:`full_build`) builds all tables;
later runs (:func:`incremental_run`) merge a new delivery into staging and append to the marts;
:func:`full_refresh` rebuilds everything from all deliveries. Reports are stored views, recomputed
on each read from the tables as they then are.

Every run has a load time, which names its delivery in all tables. A run that is repeated with the same load
time, also after a stop midway, takes the place of what it had stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators import incremental as inc
from martsmith.operators import marts, reports
from martsmith.operators.staging import stg_country, stg_invoices
from martsmith.plans.stored_tables import StoredTable
from martsmith.session import new_run_dir
from martsmith.sources.tables import day_of, materialize_shared, materialize_view

#: Order of the staged invoice lines of one day.
STAGING_CLUSTER_BY = ["country", "customer_id", "stock_code"]
#: Order of the columns while lines are moved to their day: what the lines of an invoice share comes first, and the
#: texts that differ most come last, so that neighbouring lines compress well.
MOVED_COLUMNS = ["created_at", "invoice_datetime", "invoice_no", "customer_id", "country", "quantity", "unit_price",
                 "stock_code", "description"]
#: Tables in the order a run writes them.
TABLE_ORDER = ["stg_invoices", "stg_country", "dim_customer", "dim_product", "dim_datetime",
               "fact_sales", "report_customer", "report_product", "report_sales_year"]
_LAYER = {"raw_invoices": "bronze", "raw_country": "bronze", "stg_invoices": "silver",
          "stg_country": "silver", "dim_customer": "gold", "dim_product": "gold",
          "dim_datetime": "gold", "fact_sales": "gold"}


def delivery_name(loaded_at=None) -> str:
    """The name of the delivery loaded at this time, now if None; names sort by time."""
    at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (at if isinstance(at, dt.datetime) else dt.datetime.fromisoformat(str(at))).strftime("%Y%m%dT%H%M%S%f")


def by_day(staged: DataFrame) -> DataFrame:
    """Staged lines in files that hold few days each and are sorted, so that filters on a day skip the others.

    Adaptive execution splits busy days and joins quiet ones, with no sampling pass over the input.
    """
    day = day_of("invoice_datetime")
    return (staged.select(day.alias("_day"), *MOVED_COLUMNS).hint("rebalance", "_day")
            .sortWithinPartitions("_day", *STAGING_CLUSTER_BY).select(*staged.columns))


class Warehouse:
    """Tables of one warehouse under ``root``, in a database of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"warehouse_{md5(self.root.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/catalog'")
        self.tables = {name: StoredTable(spark, self.database, name, f"{self.root}/{layer}/{name}",
                                         key="invoice_no" if name == "stg_invoices" else None)
                       for name, layer in _LAYER.items()}

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A warehouse in a new folder under the cluster's shared folder."""
        return cls(spark, new_run_dir(spark, purpose))

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def replace(self, name: str, df: DataFrame, loaded_at=None) -> DataFrame:
        """Build a table anew from ``df``."""
        return self.tables[name].create(delivery_name(loaded_at), by_day(df) if name == "stg_invoices" else df)

    def publish_reports(self) -> dict[str, DataFrame]:
        """Publish the three reports as stored views; later changes of the tables show by themselves."""
        return {name: materialize_view(self.spark, name, query.format(
                    fact=self.tables["fact_sales"].name, dimension=self.tables[dimension].name, n=reports.TOP))
                for name, (query, dimension) in reports.REPORTS.items()}

    def row_counts(self, names: list[str], views: dict[str, DataFrame] | None = None) -> DataFrame:
        """(table_name, row_count) for the named tables and views, in the given order."""
        views = views or {}
        parts = [(views[n] if n in views else self.read(n))
                 .agg(F.count("*").cast("bigint").alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count") for n in names]
        return reduce(DataFrame.union, parts)


def load_bronze(wh: Warehouse, raw_invoices: DataFrame, raw_country: DataFrame, loaded_at=None) -> None:
    """Store the two raw sources as the bronze tables."""
    wh.replace("raw_invoices", raw_invoices, loaded_at)
    wh.replace("raw_country", raw_country, loaded_at)


def build_star(wh: Warehouse, raw_invoices: DataFrame, raw_country: DataFrame,
               loaded_at=None) -> None:
    """Staging, then the three dimensions, then the fact, each written and read back."""
    staged = wh.replace("stg_invoices", stg_invoices(raw_invoices, loaded_at), loaded_at)
    countries = wh.replace("stg_country", stg_country(raw_country, loaded_at), loaded_at)
    wh.replace("dim_customer", marts.dim_customer(staged, countries), loaded_at)
    wh.replace("dim_product", marts.dim_product(staged), loaded_at)
    wh.replace("dim_datetime", marts.dim_datetime(staged), loaded_at)
    # The dimensions were just built from this staging table, so every line whose key fields
    # are present finds its three dimension rows; the fact needs no join.
    wh.replace("fact_sales", marts.fact_sales_of_own_dimensions(staged), loaded_at)


def full_build(wh: Warehouse, raw_invoices: DataFrame, raw_country: DataFrame,
               loaded_at=None) -> DataFrame:
    """First run: load bronze, build staging, dimensions and fact, publish the reports.

    Returns (table_name, row_count) for the nine tables and views.
    """
    load_bronze(wh, raw_invoices, raw_country, loaded_at)
    build_star(wh, wh.read("raw_invoices"), wh.read("raw_country"), loaded_at)
    return wh.row_counts(TABLE_ORDER, wh.publish_reports())


def transform_only(wh: Warehouse, raw_invoices: DataFrame, raw_country: DataFrame,
                   loaded_at=None) -> DataFrame:
    """Rebuild staging and the star schema from bronze tables that are already stored.

    Loads no files and publishes no reports; returns row counts of the six tables.
    """
    build_star(wh, raw_invoices, raw_country, loaded_at)
    return wh.row_counts(TABLE_ORDER[:6])


def full_refresh(wh: Warehouse, deliveries: list[DataFrame], raw_country: DataFrame,
                 loaded_at=None) -> DataFrame:
    """Rebuild every table from the bag union of all invoice deliveries, ignoring stored state.

    Late lines that incremental runs skipped are included.
    """
    columns = deliveries[0].columns
    union = reduce(DataFrame.unionByName, [d.select(*columns) for d in deliveries])
    return full_build(wh, union, raw_country, loaded_at)


def merge_staging(wh: Warehouse, raw_batch: DataFrame, loaded_at=None) -> DataFrame:
    """Merge a delivery into the stored staging table on invoice_no.

    Only the delivery's own rows are written. Those that replace stored lines of an invoice sent again are kept
    apart from those of new invoices, and readers leave the replaced lines out.
    """
    table, delivery = wh.tables["stg_invoices"], delivery_name(loaded_at)
    stored = table.read(before=delivery)
    new = materialize_shared(inc.new_staging_rows(raw_batch, stored, loaded_at), "delivery")
    added, replacing = inc.staging_changes(new, stored)
    return table.put(delivery, by_day(added), by_day(replacing))


def extend_mart(wh: Warehouse, name: str, loaded_at=None) -> DataFrame:
    """Add to a dimension or the fact what the staging deliveries bring that it hasn't taken in yet."""
    staging, mart, delivery = wh.tables["stg_invoices"], wh.tables[name], delivery_name(loaded_at)
    taken = max((d for d in mart.deliveries() if d < delivery), default="")
    new, stored = staging.read(after=taken), mart.read(before=delivery)
    if name == "dim_customer":
        rows = inc.dim_customer_increment(new, wh.read("stg_country"), stored)
    elif name == "dim_product":
        rows = inc.dim_product_increment(new, stored)
    elif name == "dim_datetime":
        rows = inc.dim_datetime_increment(new, stored)
    else:
        rows = inc.fact_sales_increment(new, wh.read("dim_datetime"), wh.read("dim_product"),
                                        wh.read("dim_customer"), stored)
    return mart.put(delivery, rows)


def extend_marts(wh: Warehouse, loaded_at=None) -> None:
    """Add unseen keys to the dimensions, then unseen invoices to the fact."""
    for name in ("dim_customer", "dim_product", "dim_datetime", "fact_sales"):
        extend_mart(wh, name, loaded_at)


def incremental_run(wh: Warehouse, raw_batch: DataFrame, loaded_at=None) -> DataFrame:
    """Later run: merge a delivery into staging, extend the marts and refresh the reports.

    Running the same delivery again, also after a stop midway, leaves every table as after one run: with the same
    load time its rows take their own place, and with a later one the staging cutoff has moved past it.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    merge_staging(wh, raw_batch, loaded_at)
    extend_marts(wh, loaded_at)
    return wh.row_counts(TABLE_ORDER, wh.publish_reports())


def load_bronze_csv(wh: Warehouse, invoices_csv: str | None = None,
                    country_csv: str | None = None) -> dict[str, DataFrame]:
    """Replace the bronze tables from the shop's CSV exports, declared types, header skipped."""
    from martsmith.sources.csv import load_raw_country, load_raw_invoices
    out = {}
    if invoices_csv is not None:
        out["raw_invoices"] = wh.replace("raw_invoices", load_raw_invoices(wh.spark, invoices_csv))
    if country_csv is not None:
        out["raw_country"] = wh.replace("raw_country", load_raw_country(wh.spark, country_csv))
    return out


def upsert_table(wh: Warehouse, name: str, batch: DataFrame, unique_key: str) -> DataFrame:
    """Merge ``batch`` into stored table ``name`` on ``unique_key`` and store the result.

    The merged rows become a new version of the table; the query fails when two batch rows
    match one stored key.
    """
    return wh.replace(name, inc.merge_upsert(wh.read(name), batch, unique_key))


def retail_pipeline(wh: Warehouse, raw_invoices: DataFrame, raw_country: DataFrame,
                    loaded_at=None, full_refresh: bool = False) -> DataFrame:
    """One run of the warehouse: a first build, or a later run over a new invoice delivery.

    With nothing stored yet, or with ``full_refresh``, every table is (re)built from
    ``raw_invoices``; otherwise ``raw_invoices`` is merged as a new delivery.
    """
    if full_refresh or not wh.tables["stg_invoices"].exists():
        return full_build(wh, raw_invoices, raw_country, loaded_at)
    return incremental_run(wh, raw_invoices, loaded_at)
