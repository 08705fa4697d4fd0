"""CSV exports in and out of the warehouse.

Types are always declared, never inferred, so codes such as ``004`` and ``NA`` stay text. A
field left empty without quotes is NULL, while a quoted empty field is the empty string.
White space inside fields is kept on both read and write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bronze invoice table, as exported by the shop.
RAW_INVOICES_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
])

#: Bronze country code table.
RAW_COUNTRY_SCHEMA = T.StructType([
    T.StructField("ISO_Country_Name", T.StringType()),
    T.StructField("ISO_3_digit", T.StringType()),
    T.StructField("ISO_3_char", T.StringType()),
    T.StructField("ISO_2_char", T.StringType()),
])

# A NULL marker that never occurs in text: unquoted empty fields are NULL already, and with the
# default marker ("") a quoted empty field would be read as NULL too.
_NEVER_NULL_TEXT = "\u0000"

_COMMON = dict(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
               ignoreTrailingWhiteSpace=False)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV files with one header row under a declared schema.

    The header must name the schema's columns in order, and a malformed row fails the read. Quoted
    fields may hold line breaks, for which one task reads each file. Without ``multi_line`` tasks
    share large files, whose fields then must not hold line breaks.
    """
    return (spark.read.schema(schema)
            .options(**_COMMON)
            .option("nullValue", _NEVER_NULL_TEXT)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("multiLine", multi_line)
            .csv(path))


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of these CSV files holds a line break: then a quote is left open at the end of some line."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n")
    return not lines.where((quotes % 2 == 1) | F.rtrim(line, F.lit("\r")).contains("\r")).isEmpty()


def load_raw_invoices(spark: SparkSession, path: str) -> DataFrame:
    """The shop's invoice CSV export as the eight-column bronze invoice table.

    Tasks share large files, unless some field holds a line break.
    """
    return read_csv_table(spark, path, RAW_INVOICES_SCHEMA, multi_line=has_line_breaks(spark, path))


def load_raw_country(spark: SparkSession, path: str) -> DataFrame:
    """The country code CSV as the four-column bronze country table."""
    return read_csv_table(spark, path, RAW_COUNTRY_SCHEMA)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header row and no index column.

    Fields are quoted where needed, quotes are doubled, white space is kept, NULL is written as
    an empty field and the empty string as ``""``. An existing target is left alone unless
    ``mode`` says otherwise.
    """
    df.write.mode(mode).options(**_COMMON).csv(path)
