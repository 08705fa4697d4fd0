"""NULL-tolerant arithmetic over measure columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_add(cols: list[Column | str]) -> Column:
    """Sum of the columns with NULL counted as 0; all NULL gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_c(c), F.lit(0)) for c in cols])


def safe_subtract(cols: list[Column | str]) -> Column:
    """The first column minus the others, each NULL counted as 0."""
    parts = [F.coalesce(_c(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, parts)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio that is NULL for a zero denominator or a NULL input."""
    return F.try_divide(_c(numerator), _c(denominator))


def width_bucket(col: Column | str, min_value, max_value, num_buckets: int) -> Column:
    """Equal-width bucket 1..n over [min, max), 0 below the range and n + 1 at or above it."""
    lit = lambda v: v if isinstance(v, Column) else F.lit(v)
    return F.width_bucket(_c(col), lit(min_value), lit(max_value), lit(num_buckets))
