"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Earth radius in miles and the mile-to-kilometre factor used for distances.
EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Haversine distance between two points given in degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    c = lambda x: F.col(x) if isinstance(x, str) else x
    la1, lo1, la2, lo2 = (F.radians(c(x)) for x in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    return miles * KM_PER_MILE if unit == "km" else miles
