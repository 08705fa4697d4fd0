"""Parsing of the invoice export's mixed-format date text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.text import strip_whitespace

#: Two-digit years below this pivot are in the 2000s, the others in the 1900s.
CENTURY_PIVOT = 69
#: Separators between the month, day, year, hour and minute fields.
_FIELD_SEPARATORS = "[/ :]"


def date_fields(col: Column | str) -> Column:
    """The trimmed date text split into its month, day, year, hour and minute texts."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(strip_whitespace(c), _FIELD_SEPARATORS)


def datetime_from_fields(raw: Column, fields: Column, strict: bool = True) -> Column:
    """The invoice datetime from the raw text (for its length) and its split fields.

    Exactly 16 characters read as ``MM/DD/YYYY HH:MM``; at most 14 read the trimmed text as
    ``M/D/YY H:MM``, two-digit years 00-68 meaning 2000-2068 and 69-99 meaning 1969-1999; any
    other length gives NULL even when the text would parse.
    """
    n = F.length(raw)
    part = [fields.getItem(i) for i in range(5)]
    num = [p.try_cast("int") for p in part]
    width = [F.length(p) for p in part]
    common = ((F.size(fields) == 5) & (width[0] <= 2) & (width[1] <= 2) & (width[3] <= 2)
              & (width[4] == 2) & num[0].isNotNull() & num[1].isNotNull() & num[2].isNotNull()
              & num[3].isNotNull() & num[4].isNotNull())
    two_digit = F.when(num[2] < CENTURY_PIVOT, num[2] + 2000).otherwise(num[2] + 1900)
    year = F.when(n == 16, num[2]).otherwise(two_digit)
    shape = common & F.when(n == 16, width[2] == 4).otherwise(width[2] == 2)
    ts = F.when(shape, F.try_make_timestamp_ntz(year, num[0], num[1], num[3], num[4], F.lit(0)))
    if strict:
        # coalesce evaluates the error only when the parse gave NULL.
        ts = F.coalesce(ts, F.raise_error(F.concat(F.lit("unparseable invoice date: "), raw))
                        .cast("timestamp_ntz"))
    return F.when((n == 16) | (n <= 14), ts).otherwise(F.lit(None).cast("timestamp_ntz"))


def parse_invoice_datetime(col: Column | str, strict: bool = True) -> Column:
    """Normalise invoice date text to a zoneless timestamp by its untrimmed length.

    Exactly 16 characters read as ``MM/DD/YYYY HH:MM``; at most 14 read the trimmed text as
    ``M/D/YY H:MM``, two-digit years 00-68 meaning 2000-2068 and 69-99 meaning 1969-1999; any
    other length gives NULL even when the text would parse. With ``strict`` a value of a
    handled length that does not parse fails the query; otherwise it gives NULL.

    The strict form uses Spark's own datetime parser once per value, which stays cheap when
    the optimizer copies the expression into pushed-down filters.
    """
    raw = F.col(col) if isinstance(col, str) else col
    if not strict:
        return datetime_from_fields(raw, date_fields(raw), strict=False)
    text = strip_whitespace(raw)
    n = F.length(raw)
    # Spark reads yy as 20yy; years 69-99 move back a century.
    two_digit_year = F.right(F.substring_index(text, " ", 1), F.lit(2))
    parsed_short = F.to_timestamp_ntz(text, F.lit("M/d/yy H:mm"))
    short = F.when(two_digit_year >= F.lit(str(CENTURY_PIVOT)), F.timestamp_add("YEAR", F.lit(-100), parsed_short)
                   ).otherwise(parsed_short)
    long = F.to_timestamp_ntz(raw, F.lit("MM/dd/yyyy HH:mm"))
    parsed = F.when(n == 16, long).otherwise(short)
    failed = F.raise_error(F.concat(F.lit("unparseable invoice date: "), raw)).cast("timestamp_ntz")
    return F.when((n == 16) | (n <= 14), F.coalesce(parsed, failed))


def with_invoice_datetime(df: DataFrame, col: str, name: str, strict: bool = True) -> DataFrame:
    """``df`` with the parsed datetime of ``col`` added as ``name``.

    Strict parsing is one expression (see :func:`parse_invoice_datetime`). Lenient parsing
    trims and splits the text once in its own projection and reads the fields from there.
    """
    if strict:
        return df.withColumn(name, parse_invoice_datetime(col, strict=True))
    fields = f"_{name}_fields"
    return (df.withColumn(fields, date_fields(col))
            .withColumn(name, datetime_from_fields(F.col(col), F.col(fields), strict))
            .drop(fields))
