"""One location per registered station in the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import star
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import freeze
from starloom.plans.inputs import clean_rows
from starloom.plans.star import STAR_CTE
from starloom.schemas import DIM_STATION_COLUMNS
from starloom.session import scratch_path
from starloom.sinks.warehouse import ParquetWarehouse
from starloom.sources import tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

MERGE_DUPLICATE_LOCATIONS_SQL = f"""WITH {STAR_CTE},
s AS (SELECT station_code, lower(trim(city)) AS c, lower(trim(state)) AS s, lower(trim(station_location)) AS l FROM stations),
named AS (SELECT c, s, l, min(station_code) AS station_code FROM s GROUP BY c, s, l HAVING count(*) = 1),
m AS (SELECT d.location_id, coalesce(a.station_code, n.station_code) AS station_code,
             CASE WHEN a.station_code IS NOT NULL THEN 'code' WHEN n.station_code IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by
      FROM dim_location d LEFT JOIN stations a ON d.station_code = a.station_code
      LEFT JOIN named n ON d.station_code IS NULL AND lower(trim(d.city)) = n.c AND lower(trim(d.region)) = n.s
                           AND lower(trim(d.station_location)) = n.l),
f AS (SELECT location_id, count(*) AS facts FROM fact GROUP BY location_id)
SELECT m.location_id, CASE WHEN station_code IS NULL THEN m.location_id
                           ELSE min(m.location_id) OVER (PARTITION BY station_code) END AS kept_id,
       station_code, matched_by, coalesce(facts, 0) AS facts
FROM m LEFT JOIN f ON m.location_id = f.location_id"""


def _plain(name: str) -> Column:
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def match_stations(dim_location: DataFrame, registry: DataFrame) -> DataFrame:
    """``location_id, kept_id, station_code, matched_by``: the registered station that each location stands for.

    A location with a code stands for the station of that code. One without
    stands for the only station whose names all equal its own, ignoring case and
    surrounding white space; with no such station, or several, it stays alone.
    ``kept_id`` is the least id among the locations of a station.
    """
    names = ["__city", "__state", "__location"]
    codes = registry.select(F.col("station_code").alias("by_code"))
    named = (registry.select("station_code", *[_plain(c).alias(n) for c, n in zip(("city", "state", "station_location"), names)])
             .groupBy(*names).agg(F.min("station_code").alias("by_name"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n"))
    plain = dim_location.select("location_id", "station_code", *[
        F.when(F.col("station_code").isNull(), _plain(c)).alias(n) for c, n in zip(("city", "region", "station_location"), names)])
    found = (plain.join(codes, plain["station_code"] == codes["by_code"], "left").join(named, names, "left")
             .select("location_id", F.coalesce("by_code", "by_name").alias("station_code"),
                     F.when(F.col("by_code").isNotNull(), "code").when(F.col("by_name").isNotNull(), "name")
                     .otherwise("none").alias("matched_by")))
    kept = found.where("station_code IS NOT NULL").groupBy("station_code").agg(F.min("location_id").alias("kept_id"))
    return found.join(kept, "station_code", "left").select(
        "location_id", F.coalesce("kept_id", "location_id").alias("kept_id"), "station_code", "matched_by")


def merge_locations(dim_location: DataFrame, fact: DataFrame, registry: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension with one row per kept location, fact that refers to it); no fact row is lost or added.

    A location that stands for a station takes the registry's names.
    """
    official = registry.select("station_code", *[F.col(c).alias(f"__{c}") for c in ("city", "state", "station_location")])
    kept = matches.where("location_id = kept_id").select("location_id", F.col("station_code").alias("__code"))
    merged = dim_location.join(kept, "location_id").join(official, F.col("__code") == official["station_code"], "left").select(
        F.coalesce("__city", dim_location["city"]).alias("city"), "location_id", "country",
        F.coalesce("__state", "region").alias("region"), F.coalesce("__code", dim_location["station_code"]).alias("station_code"),
        F.coalesce("__station_location", dim_location["station_location"]).alias("station_location"))
    moved = fact.join(broadcast_if_small(matches.select("location_id", "kept_id")), "location_id", "left")
    return merged.select(*DIM_STATION_COLUMNS), moved.withColumn("location_id", F.col("kept_id")).select(fact.columns)


def merge_duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the star so that each registered station has one location; what became of every location."""
    _, dim_location, fact = star.star_from_observations(clean_rows(spark, data_dir).drop("source_file", "line_no"))
    registry = tables.stations(spark, data_dir)
    matches = freeze(match_stations(dim_location, registry), "location-matches")
    warehouse = ParquetWarehouse(scratch_path(spark, "warehouse"))
    for df, table in zip(merge_locations(dim_location, fact, registry, matches), ("dim_location", "fact_weather")):
        warehouse(df, table)
    facts = fact.groupBy("location_id").agg(F.count(F.lit(1)).alias("facts"))
    return matches.join(facts, "location_id", "left").select(
        "location_id", "kept_id", "station_code", "matched_by", F.coalesce("facts", F.lit(0)).alias("facts"))
