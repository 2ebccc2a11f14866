"""Regional heat waves: the heat waves of single stations joined in space and time."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from starloom.operators.keys import freeze, unique_key
from starloom.plans.analytics import HEAT_WAVE_RUNS_SQL, heat_wave_runs
from starloom.sources import tables

# Heat waves that overlap in time belong together up to this distance.
REGION_KM = 500.0
# Places lie in cubes over the unit sphere; so many of their sides make up that distance. Two or more keep a cube's diagonal in reach.
CELLS_PER_REACH = 4
CELL = ("x", "y", "z")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): all pairs of runs, closed with a recursive query.

REGIONAL_HEAT_WAVES_SQL = f"""WITH RECURSIVE
r AS (SELECT h.*, radians(s.latitude) AS la, radians(s.longitude) AS lo, row_number() OVER (ORDER BY h.station_code, start_date) AS id
      FROM ({HEAT_WAVE_RUNS_SQL}) h JOIN stations s ON h.station_code = s.station_code),
e AS (SELECT a.id AS u, b.id AS v FROM r a JOIN r b
      ON a.id <> b.id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
      WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
            + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) <= {REGION_KM}),
c(id, reach) AS (SELECT id, id FROM r UNION SELECT c.id, e.v FROM c JOIN e ON c.reach = e.u),
g AS (SELECT id, min(reach) AS event FROM c GROUP BY id)
SELECT min(start_date) AS start_date, arg_min(station_code, {{'d': start_date, 's': station_code}}) AS first_station,
       max(end_date) AS end_date, count(DISTINCT station_code) AS stations, CAST(sum(days) AS BIGINT) AS station_days,
       max(peak_max_temp) AS peak_max_temp
FROM r JOIN g USING (id) GROUP BY event"""


def _cell_offsets(spark: SparkSession) -> DataFrame:
    """Steps ``dx, dy, dz`` to every other cell that may be in reach, one direction per pair.

    ``sure`` marks those where any two places of both cells are in reach.
    """
    steps = range(-CELLS_PER_REACH - 1, CELLS_PER_REACH + 2)
    offsets = [(step, math.hypot(*[abs(d) + 1 for d in step]) < CELLS_PER_REACH) for step in itertools.product(steps, repeat=3)
               if step > (0, 0, 0) and math.hypot(*[max(abs(d) - 1, 0) for d in step]) <= CELLS_PER_REACH]
    return spark.createDataFrame([(*step, sure) for step, sure in offsets], "dx long, dy long, dz long, sure boolean")


def _shares_a_day(one: str, two: str) -> Column:
    return (F.col(f"{one}_start") <= F.col(f"{two}_end")) & (F.col(f"{two}_start") <= F.col(f"{one}_end"))


def join_heat_waves(runs: DataFrame, registry: DataFrame, max_km: float = REGION_KM) -> DataFrame:
    """One row per regional event made of ``runs`` (``station_code, start_date, end_date, days, peak_max_temp``).

    Two runs are linked if they share a day and their stations lie within
    ``max_km``; an event is what links connect. Runs of stations that the registry
    does not know, or does not place, are left out.

    Links are not listed run by run, as their number grows with the square of the
    stations. All stations of a cell are in reach of each other, so its runs form
    spells without a free day, and spells of cells that are surely in reach are
    linked if they share a day. Only spells that stay apart, in cells that may be
    in reach, are compared by the distance of their stations.
    """
    spark = runs.sparkSession
    side = 2 * math.sin(max_km / (2 * EARTH_RADIUS_KM)) / CELLS_PER_REACH
    cell = [F.floor(c / side).alias(name) for c, name in zip(unit_vector(F.col("latitude"), F.col("longitude")), CELL)]
    places = registry.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("station_code", "latitude", "longitude", *cell)
    placed = freeze(runs.join(places, "station_code"), "heat-waves")

    # One row per cell and first day, so a cell's window is bounded by the days, however many stations it has.
    days = Window.partitionBy(*CELL).orderBy("start_date")
    reached = F.max("end_date").over(days.rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy(*CELL, "start_date").agg(F.max("end_date").alias("end_date"))
              .withColumn("opens", F.when(F.col("start_date") <= reached, 0).otherwise(1))
              .withColumn("number", F.sum("opens").over(days)))
    spells = unique_key(starts.groupBy(*CELL, "number").agg(F.min("start_date").alias("start"), F.max("end_date").alias("end")), "spell")
    members = freeze(placed.join(spells, [*CELL]).where("start_date BETWEEN start AND end").drop(*CELL, "number", "start", "end"), "spells")

    one, two = (spells.select(*CELL, F.col("spell").alias(name), F.col("start").alias(f"{name}_start"), F.col("end").alias(f"{name}_end"))
                for name in ("left", "right"))
    moved = one.crossJoin(F.broadcast(_cell_offsets(spark))).withColumns({c: F.col(c) + F.col(f"d{c}") for c in CELL})
    near = freeze(moved.join(two, [*CELL]).where(_shares_a_day("left", "right")).select("left", "right", "sure"), "near-spells")
    joined = freeze(connected_components(spells.select("spell"), near.where("sure"), node="spell"), "joined-spells")

    apart = (near.where("NOT sure").join(joined.select(F.col("spell").alias("left"), F.col("label").alias("left_label")), "left")
             .join(joined.select(F.col("spell").alias("right"), F.col("label").alias("right_label")), "right")
             .where("left_label <> right_label"))
    one, two = (members.select(F.col("spell").alias(name), F.col("latitude").alias(f"{name}_lat"), F.col("longitude").alias(f"{name}_lon"),
                               F.col("start_date").alias(f"{name}_start"), F.col("end_date").alias(f"{name}_end")).distinct()
                for name in ("left", "right"))
    km = haversine_km(F.col("left_lat"), F.col("left_lon"), F.col("right_lat"), F.col("right_lon"))
    links = (apart.join(one, "left").join(two, "right").where(_shares_a_day("left", "right") & (km <= max_km))
             .select(F.col("left_label").alias("left"), F.col("right_label").alias("right")).distinct())
    events = connected_components(joined.select("label").distinct(), links, node="label").toDF("joined", "event")
    labels = joined.join(events, F.col("label") == F.col("joined")).select("spell", "event")
    return members.join(labels, "spell").groupBy("event").agg(
        F.min(F.struct("start_date", "station_code")).alias("first"), F.max("end_date").alias("end_date"),
        F.count_distinct("station_code").alias("stations"), F.sum("days").alias("station_days"),
        F.max("peak_max_temp").alias("peak_max_temp"),
    ).select("first.start_date", F.col("first.station_code").alias("first_station"), "end_date", "stations", "station_days",
             "peak_max_temp")


def regional_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each regional heat wave began and ended, how many stations it reached and how hot it got."""
    return join_heat_waves(heat_wave_runs(spark, data_dir), tables.stations(spark, data_dir))
