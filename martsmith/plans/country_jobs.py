"""Country code setup: fetched directory pages to a code table, a CSV file and the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.staging import conform_country_codes
from martsmith.plans.tables import read_source
from martsmith.plans.warehouse import Warehouse
from martsmith.session import new_run_dir
from martsmith.sources.csv import export_csv, load_raw_country
from martsmith.sources.html_tables import extract_html_table

#: Class of the code table on the directory pages.
CODE_TABLE_CLASS = "iso-codes"


def run_extract_country_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of each page's code table as (page_id, row_no, column_name, value)."""
    return extract_html_table(read_source(spark, tables_dir, "country_pages"), CODE_TABLE_CLASS)


def run_conform_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ISO code rows of all pages, registry and comment columns dropped."""
    return conform_country_codes(run_extract_country_tables(spark, tables_dir))


def country_codes_from_pages(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Pages → code table → CSV with a header → bronze country table loaded from that CSV."""
    codes = conform_country_codes(extract_html_table(pages, CODE_TABLE_CLASS))
    csv_dir = f"{root}/export/country_codes_csv"
    export_csv(codes, csv_dir, mode="errorifexists")
    return Warehouse(spark, root).replace("raw_country", load_raw_country(spark, csv_dir))


def run_country_codes_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze country table as rebuilt from the fetched pages."""
    return country_codes_from_pages(spark, read_source(spark, tables_dir, "country_pages"),
                                    new_run_dir(spark, "country-setup"))


def run_export_country_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country table written as CSV and read back."""
    path = new_run_dir(spark, "country-csv")
    export_csv(read_source(spark, tables_dir, "raw_country"), path, mode="errorifexists")
    return load_raw_country(spark, path)


EXPORT_COUNTRY_CSV_SQL = "SELECT * FROM raw_country"
