"""Even maps from scattered station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.geo import degree_points_within
from starloom.plans.analytics import STATION_DAYS_CTE
from starloom.plans.inputs import station_days
from starloom.session import shuffle_partitions
from starloom.sources import tables

MAP_RADIUS_KM = 500.0
# Stations whose nearest points lie in the same square of this side are added up together.
AREA_DEGREES = 5
# The days are dealt into so many shares, so that a busy area keeps several tasks at work.
DATE_SHARES = 4

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every station against every point.

DAILY_TEMPERATURE_MAP_SQL = f"""WITH {STATION_DAYS_CTE},
g AS (SELECT CAST(la.range AS INTEGER) AS latitude, CAST(lo.range AS INTEGER) AS longitude
      FROM range(-90, 91) la, range(-180, 180) lo),
near AS (SELECT s.station_code, g.latitude, g.longitude, greatest(1.0, 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(g.latitude - s.latitude) / 2), 2) + cos(radians(s.latitude)) * cos(radians(g.latitude))
           * pow(sin(radians(g.longitude - s.longitude) / 2), 2))))) AS km
         FROM stations s, g)
SELECT latitude, longitude, date, sum(avg_temp / (km * km)) / sum(1 / (km * km)) AS avg_temp, count(*) AS stations
FROM station_days JOIN near USING (station_code) WHERE avg_temp IS NOT NULL AND km <= {MAP_RADIUS_KM}
GROUP BY latitude, longitude, date"""


def placed_readings(readings: DataFrame, registry: DataFrame, radius_km: float) -> DataFrame:
    """A few rows per station: ``readings`` of a share of its days, the ``points`` near it with their weights, and its ``area``."""
    near = degree_points_within(registry.select("station_code", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")),
                                "lat", "lon", radius_km)
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    area = F.struct(*[F.floor(F.col(c) / AREA_DEGREES).alias(c) for c in ("latitude", "longitude")])
    points = near.groupBy("station_code").agg(
        F.collect_list(F.struct("latitude", "longitude", weight.alias("weight"))).alias("points"), F.min(area).alias("area"))
    series = (readings.where("avg_temp IS NOT NULL").groupBy("station_code", F.pmod(F.xxhash64("date"), F.lit(DATE_SHARES)).alias("share"))
              .agg(F.collect_list(F.struct("date", "avg_temp")).alias("readings")))
    return series.join(points, "station_code")


def temperature_map(readings: DataFrame, registry: DataFrame, radius_km: float = MAP_RADIUS_KM) -> DataFrame:
    """Per whole-degree point and date, the mean ``avg_temp`` within ``radius_km``, nearer readings weighing more.

    ``readings`` has ``station_code, date, avg_temp``. A reading only meets the
    points near its station. A station's points travel once for many of its
    readings, not once for each, and stations of one area go to one task: the many
    rows per point and date are added up where they arise.
    """
    placed = (placed_readings(readings, registry, radius_km)
              .repartition(shuffle_partitions(readings.sparkSession), "area", "share")
              .select("points", F.inline("readings")).select("date", "avg_temp", F.inline("points")))
    return placed.groupBy("latitude", "longitude", "date").agg(
        (F.sum(F.col("avg_temp") * F.col("weight")) / F.sum("weight")).alias("avg_temp"), F.count(F.lit(1)).alias("stations"))


def daily_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature around every whole degree of latitude and longitude, per day."""
    return temperature_map(station_days(spark, data_dir), tables.stations(spark, data_dir))
