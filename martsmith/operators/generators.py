"""Row generators: number series and calendars."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UNITS = ("day", "week", "month", "quarter", "year", "hour", "minute", "second")


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive; a bound below 1 is an error."""
    n = int(upper_bound)
    if n <= 0:
        raise ValueError(f"upper_bound must be positive, not {upper_bound}")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def _truncate(value: _dt.datetime, datepart: str) -> _dt.datetime:
    if datepart == "week":
        # Weeks start on Sunday.
        d = value - _dt.timedelta(days=(value.weekday() + 1) % 7)
        return _dt.datetime(d.year, d.month, d.day)
    if datepart == "day":
        return _dt.datetime(value.year, value.month, value.day)
    if datepart == "month":
        return _dt.datetime(value.year, value.month, 1)
    if datepart == "quarter":
        return _dt.datetime(value.year, 3 * ((value.month - 1) // 3) + 1, 1)
    if datepart == "year":
        return _dt.datetime(value.year, 1, 1)
    if datepart == "hour":
        return value.replace(minute=0, second=0, microsecond=0)
    if datepart == "minute":
        return value.replace(second=0, microsecond=0)
    return value.replace(microsecond=0)


def parts_between(start, end, datepart: str) -> int:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end``."""
    a, b = _truncate(_as_datetime(start), datepart), _truncate(_as_datetime(end), datepart)
    if datepart in ("month", "quarter", "year"):
        months = (b.year - a.year) * 12 + (b.month - a.month)
        return {"month": months, "quarter": months // 3, "year": b.year - a.year}[datepart]
    seconds = {"week": 7 * 86400, "day": 86400, "hour": 3600, "minute": 60, "second": 1}[datepart]
    return int((b - a).total_seconds() // seconds)


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """Column ``date_<datepart>`` holding start + i parts for i in [0, parts between).

    The end is excluded. Day and coarser parts give dates; finer parts give timestamps. An
    empty span is an error.
    """
    if datepart not in _UNITS:
        raise ValueError(f"unknown datepart {datepart!r}")
    n = parts_between(start_date, end_date, datepart)
    if n <= 0:
        raise ValueError(f"empty date span from {start_date} to {end_date}")
    start = F.lit(_as_datetime(start_date).isoformat(sep=" ")).cast("timestamp_ntz")
    unit = "week" if datepart == "week" else datepart
    value = F.timestamp_add(unit.upper(), F.col("id"), start)
    if datepart in ("day", "week", "month", "quarter", "year"):
        value = value.cast("date")
    return spark.range(n).select(value.alias(f"date_{datepart}"))
