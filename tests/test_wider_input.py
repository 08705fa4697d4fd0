"""Operators outside the sizes and values of the shop's own tables. All rows are made up for the tests."""

import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.functions.keys import key_text
from martsmith.operators.checks import check_equality
from martsmith.operators.geo import nearest_place
from martsmith.operators.ordered import neighbour_values
from martsmith.operators.reshape import pivot


def kilometres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 3961 * math.asin(math.sqrt(h)) * 1.60934


def test_nearest_of_many_places(spark):
    rnd = random.Random(3)
    places = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(6000)]
    places += [(i + 6000, lat, lon) for i, lat, lon in places[:50]]  # ties: the same place twice
    points = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(60)]
    points += [(60, 90.0, 0.0), (61, 0.0, 180.0), *((62 + i, lat, lon) for i, lat, lon in places[:20])]
    got = nearest_place(spark.createDataFrame([*points, (99, None, 1.0)], "site long, lat double, lon double"),
                        spark.createDataFrame(places, "place long, lat double, lon double"),
                        "lat", "lon", "place", "lat", "lon")
    got = {r.site: (r.place, r.distance) for r in got.collect()}
    assert got.pop(99) == (None, None)
    for i, lat, lon in points:
        distance, place = min((kilometres(lat, lon, a, b), p) for p, a, b in places)
        assert got[i][0] == place and abs(got[i][1] - distance) < 1e-6


def test_neighbours_of_repeated_rows(spark):
    df = spark.createDataFrame([(v,) for v in range(1000) for _ in range(2)], "v long")
    for direction, step in ((-1, -1), (1, 1)):
        got = neighbour_values(df, [], ["v"], {"n": "v"}, direction, slices=7).select("v", "n").collect()
        ends = [r for r in got if r.n is None]
        assert len(ends) == 1
        assert sum(r.n == r.v + step for r in got if r.n is not None) == 999


def test_key_text_keeps_large_prices_apart(spark):
    df = spark.createDataFrame([(12345678.12345,), (12345678.12346,), (20000000.0,)], "p double")
    got = [r[0] for r in df.select(key_text("p", T.DoubleType())).collect()]
    assert got == ["12345678.12345", "12345678.12346", "20000000"]


def test_distinct_sum_in_a_pivot(spark):
    df = spark.createDataFrame([("a", "x", 5), ("a", "x", 5)], "k string, c string, v long")
    row = pivot(df, ["k"], "c", ["x"], then_value=F.col("v"), distinct=True).first()
    assert row.x == 5


def test_equality_ignores_a_column_that_one_side_lacks(spark):
    a = spark.createDataFrame([(1, "x")], "id long, note string")
    assert check_equality(a, a.drop("note"), exclude_columns=["note"]).count() == 0


def test_places_crowded_in_one_city_are_searched_in_small_cells(spark):
    import math

    from pyspark.sql import functions as F

    from martsmith.operators import geo
    places = [(i, 50 + (i % 60) / 600, 8 + (i // 60) / 600) for i in range(3000)] + [(9000, -33.0, 151.0)]
    sites = [(1, 50.0301, 8.0302), (2, -30.0, 150.0), (3, None, 1.0)]
    located = spark.createDataFrame(places, "_id long, _lat double, _lon double")
    size = geo.first_cell_size(located)
    cells = located.groupBy(*geo._cell(F.col("_lat"), F.col("_lon"), size)).count()
    assert cells.agg(F.max("count")).first()[0] <= geo.CROWDED
    found = geo.nearest_place(spark.createDataFrame(sites, "site long, a double, b double"), located, "a", "b", "_id", "_lat", "_lon")
    got = {r.site: r["_id"] for r in found.collect()}
    nearest = min(places, key=lambda p: math.dist((p[1], p[2] * math.cos(math.radians(50))), (50.0301, 8.0302 * math.cos(math.radians(50)))))
    assert got == {1: nearest[0], 2: 9000, 3: None}
