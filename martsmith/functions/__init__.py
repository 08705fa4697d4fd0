"""Column expressions used by the jobs: keys, dates, arithmetic, geography and URLs."""

from martsmith.functions.arithmetic import safe_add, safe_divide, safe_subtract, width_bucket
from martsmith.functions.dates import parse_invoice_datetime
from martsmith.functions.geo import haversine_distance
from martsmith.functions.keys import key_text, surrogate_key
from martsmith.functions.text import blank_to_null, slugify, strip_whitespace

__all__ = [
    "blank_to_null", "haversine_distance", "key_text", "parse_invoice_datetime", "safe_add",
    "safe_divide", "safe_subtract", "slugify", "strip_whitespace", "surrogate_key",
     "width_bucket",
]
