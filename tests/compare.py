"""Comparing Spark results with reference rows as multisets, NULL-safe, floats with tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = normalized(actual), normalized(expected)
    if ordered:
        assert a == e, f"first differences: {[(x, y) for x, y in zip(a, e) if x != y][:5]}"
        return
    ca, ce = Counter(a), Counter(e)
    missing, extra = ce - ca, ca - ce
    assert not missing and not extra, (
        f"{len(a)} vs {len(e)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
