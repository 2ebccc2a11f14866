"""Points near places, against all points of the globe. Places are made up."""

import math

import pytest

from starloom.operators.geo import degree_points_within
from starloom.plans.maps import DATE_SHARES, placed_readings, temperature_map


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("km", [30, 500, 2000])
def test_points_within_reach(spark, km):
    places = [(0, 0.0, 0.0), (1, 51.4, 179.7), (2, -51.5, -179.9), (3, 89.2, 33.3), (4, 90.0, 12.0), (5, -88.0, -120.5), (6, 86.1, 0.4)]
    df = spark.createDataFrame([*places, (7, None, 3.0)], "id int, lat double, lon double")
    got = sorted((r.id, r.latitude, r.longitude) for r in degree_points_within(df, "lat", "lon", km).collect())
    assert got == sorted((i, y, x) for i, lat, lon in places for y in range(-90, 91) for x in range(-180, 180) if _km(lat, lon, y, x) <= km)


def test_nearer_readings_weigh_more(spark):
    registry = spark.createDataFrame([("a", 10.0, 20.0), ("b", 10.0, 22.0)], "station_code string, latitude double, longitude double")
    readings = spark.createDataFrame([("a", 1, 50.0), ("b", 1, 80.0), ("b", 2, None), ("x", 1, 0.0)],
                                     "station_code string, date int, avg_temp double")
    got = {(r.latitude, r.longitude, r.date): (r.avg_temp, r.stations) for r in temperature_map(readings, registry).collect()}
    weight = 1 / _km(10, 22, 10, 20) ** 2
    assert got[10, 20, 1] == (pytest.approx((50 + 80 * weight) / (1 + weight)), 2)
    assert got[10, 21, 1] == (pytest.approx(65.0), 2) and {date for _, _, date in got} == {1}


def test_points_travel_once_for_many_readings(spark):
    registry = spark.createDataFrame([("a", 10.0, 20.0)], "station_code string, latitude double, longitude double")
    readings = spark.range(400).selectExpr("'a' AS station_code", "id AS date", "50D AS avg_temp")
    sizes = [len(r.readings) for r in placed_readings(readings, registry, 500).select("readings").collect()]
    assert sum(sizes) == 400 and len(sizes) <= DATE_SHARES
