"""Great-circle distances and spatial candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The place on a sphere of radius 1."""
    p, lam = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)


def pairs_within(points: DataFrame, id_col: str, lat: str, lon: str, max_km: float,
                 block: Sequence[str] = (), radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pairs (``left``, ``right``, ``km``; left < right) of points at most ``max_km`` apart.

    Points are placed on a grid of cubes over the unit sphere whose side is
    the chord of ``max_km``. Two points within ``max_km`` have a chord no
    longer than that, so they sit in the same or adjacent cubes: each point
    is matched only against its 27 neighbouring cubes (and the same
    ``block`` values), never against every other point.
    """
    side = 2 * math.sin(max_km / (2 * radius_km))
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    cells = points.select(
        *block, F.col(id_col).alias("__id"), F.col(lat).alias("__lat"), F.col(lon).alias("__lon"),
        F.floor(x / side).alias("__cx"), F.floor(y / side).alias("__cy"), F.floor(z / side).alias("__cz"))
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    probes = (cells
              .withColumn("__dx", F.explode(offsets)).withColumn("__dy", F.explode(offsets))
              .withColumn("__dz", F.explode(offsets))
              .select(*block, "__id", "__lat", "__lon",
                      (F.col("__cx") + F.col("__dx")).alias("__cx"),
                      (F.col("__cy") + F.col("__dy")).alias("__cy"),
                      (F.col("__cz") + F.col("__dz")).alias("__cz")))
    a, b = probes.alias("a"), cells.alias("b")
    keys = [*block, "__cx", "__cy", "__cz"]
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.__id") < F.col("b.__id")]
    joined = a.join(b, cond)
    dist = haversine_km(F.col("a.__lat"), F.col("a.__lon"), F.col("b.__lat"), F.col("b.__lon"), radius_km)
    # A pair meets in exactly one of the 27 probed cubes, so it appears once.
    return (joined.where(dist <= max_km)
            .select(F.col("a.__id").alias("left"), F.col("b.__id").alias("right"), dist.alias("km")))


def degree_points_within(places: DataFrame, lat: str, lon: str, max_km: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """``places`` with every whole-degree point (``latitude``, ``longitude``) at most ``max_km`` away, and ``km``.

    Longitudes run from -180 to 179. On each parallel within reach only the
    longitudes in reach are looked at, across the date line too; close to a pole
    that may be all of them.
    """
    reach = math.degrees(max_km / radius_km)
    rows = F.sequence(F.greatest(F.ceil(F.col(lat) - reach), F.lit(-90)).cast("int"),
                      F.least(F.floor(F.col(lat) + reach), F.lit(90)).cast("int"))
    on_rows = places.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).withColumn("__row", F.explode(rows))
    # The haversine formula solved for the difference in longitude, a little wider against rounding.
    rest = math.sin(max_km / radius_km / 2) ** 2 - F.pow(F.sin(F.radians(F.col("__row") - F.col(lat)) / 2), 2)
    share = F.greatest(rest, F.lit(0.0)) / F.greatest(F.cos(F.radians("__row")) * F.cos(F.radians(lat)), F.lit(1e-12))
    half = F.when(share < 0.999, F.degrees(2 * F.asin(F.sqrt(share))) + 1e-6)
    columns = F.coalesce(F.sequence(F.ceil(F.col(lon) - half).cast("int"), F.floor(F.col(lon) + half).cast("int")),
                         F.sequence(F.lit(-180), F.lit(179)))
    km = haversine_km(F.col(lat), F.col(lon), F.col("__row"), F.col("__column"), radius_km)
    # Where no longitude is in reach, the sequence runs backwards over two that the distance rules out.
    return (on_rows.withColumn("__at", F.explode(columns))
            .withColumn("__column", F.pmod(F.col("__at") + 180, F.lit(360)) - 180).withColumn("km", km)
            .where(F.col("km") <= max_km)
            .select(*[places[c] for c in places.columns if c not in ("latitude", "longitude")],
                    F.col("__row").alias("latitude"), F.col("__column").alias("longitude"), "km"))
