"""Nearest-place lookup between two tables of points of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.geo import EARTH_RADIUS_MILES, KM_PER_MILE, haversine_distance


#: Places in the fullest cell that is searched first, and the size of a cell (about 6 m) that isn't halved again.
CROWDED, SMALLEST_CELL = 16, 1e-6


def _cell(lat: Column, lon: Column, size: float) -> list[Column]:
    """The cube of edge ``size`` that holds the point on a sphere of radius 1."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.floor(x / size) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def first_cell_size(located: DataFrame) -> float:
    """The largest cell size, in halves from 1 on, at which no cell holds over :data:`CROWDED` of the places."""
    size = 1.0
    while size > SMALLEST_CELL:
        cell = F.struct(*(x.alias(a) for x, a in zip(_cell(F.col("_lat"), F.col("_lon"), size), "xyz")))
        if located.groupBy(cell).count().agg(F.max("count")).first()[0] <= CROWDED:
            break
        size /= 2
    return size


def nearest_place(points: DataFrame, places: DataFrame, point_lat: str, point_lon: str,
                  place_id: str, place_lat: str, place_lon: str, unit: str = "km",
                  distance_name: str = "distance") -> DataFrame:
    """Each point with the id of its nearest place and the distance to it.

    Ties go to the smallest place id. Points are joined to the places in their own and the adjoining
    cells of space, which start so small that the fullest one holds few places. A place found within one cell's size
    is the nearest; points without one look again in cells twice as large. Points without coordinates get NULL.
    """
    located = (places.select(F.col(place_id).alias("_id"), F.col(place_lat).cast("double").alias("_lat"),
                             F.col(place_lon).cast("double").alias("_lon")).dropna(subset=["_lat", "_lon"])
               .groupBy("_lat", "_lon").agg(F.min("_id").alias("_id")).checkpoint())
    if located.isEmpty():
        raise ValueError("no places to measure against")
    radius = EARTH_RADIUS_MILES * (KM_PER_MILE if unit == "km" else 1)
    left = (points.select(F.col(point_lat).cast("double").alias("_a"), F.col(point_lon).cast("double").alias("_b"))
            .dropna().distinct())
    size, found = first_cell_size(located), None
    steps = F.array(*(F.struct(*(F.lit(d).alias(a) for d, a in zip((x, y, z), "xyz")))
                      for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
    while True:
        x, y, z = _cell(F.col("_a"), F.col("_b"), size)
        asked = left.withColumn("_step", F.explode(steps)).select(
            "_a", "_b", (x + F.col("_step.x")).alias("_x"), (y + F.col("_step.y")).alias("_y"), (z + F.col("_step.z")).alias("_z"))
        x, y, z = _cell(F.col("_lat"), F.col("_lon"), size)
        best = F.min(F.struct(haversine_distance("_a", "_b", "_lat", "_lon", unit).alias("d"), F.col("_id").alias("id")))
        near = (asked.join(located.select("*", x.alias("_x"), y.alias("_y"), z.alias("_z")), ["_x", "_y", "_z"])
                .groupBy("_a", "_b").agg(best.alias("_best")))
        # The straight line to a place at this distance must be within the size of a cell.
        sure = F.lit(True) if size > 2 else 2 * F.sin(F.col("_best.d") / radius / 2) < size * (1 - 1e-9)
        near = near.where(sure).checkpoint()
        found = near if found is None else found.unionByName(near)
        left = left.join(near, ["_a", "_b"], "left_anti").checkpoint()
        if size > 2 or left.isEmpty():
            break
        size *= 2
    return (points.join(found, (F.col(point_lat).cast("double") == F.col("_a"))
                        & (F.col(point_lon).cast("double") == F.col("_b")), "left")
            .select(*(points[c] for c in points.columns), F.col("_best.id").alias(place_id),
                    F.col("_best.d").alias(distance_name)))
