"""Star-schema jobs: dimensions, lookups, keys and the fact, computed without writing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import parse_iso_date
from starloom.operators import star
from starloom.operators.keys import dense_index, freeze, unique_key as add_unique_key
from starloom.plans.cleaning import CLEAN_ROWS_CTE
from starloom.plans.inputs import clean_rows, tolerant_lake
from starloom.schemas import OBSERVATION_COLUMNS, STATION_KEY

# Observation columns plus the line's place, used to make the fact order total.
LINE = ("source_file", "line_no")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

STAR_CTE = CLEAN_ROWS_CTE + """,
dim_date AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date NULLS FIRST) - 1 AS BIGINT) AS date_id
  FROM (SELECT DISTINCT date FROM clean_rows)),
dim_location AS (
  SELECT city, state AS region, station_code, station_location,
         CAST(row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST,
              station_code NULLS FIRST, station_location NULLS FIRST) - 1 AS BIGINT) AS location_id
  FROM (SELECT DISTINCT city, state, station_code, station_location FROM clean_rows)),
fact_keys AS (
  SELECT l.location_id, d.date_id, o.avg_temp, o.max_temp, o.min_temp, o.precipitation, o.wind_speed
  FROM clean_rows o
  LEFT JOIN dim_location l ON o.city = l.city AND o.state IS NOT DISTINCT FROM l.region
       AND o.station_code IS NOT DISTINCT FROM l.station_code
       AND o.station_location IS NOT DISTINCT FROM l.station_location
  LEFT JOIN dim_date d ON o.date = d.date),
fact AS (
  SELECT *, CAST(row_number() OVER (ORDER BY location_id NULLS FIRST, date_id NULLS FIRST,
         avg_temp NULLS FIRST, max_temp NULLS FIRST, min_temp NULLS FIRST,
         precipitation NULLS FIRST, wind_speed NULLS FIRST) - 1 AS BIGINT) AS weather_id
  FROM fact_keys)"""

BUILD_DIM_DATE_SQL = f"""WITH {STAR_CTE}
SELECT date, date_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, strftime(date, '%a') AS weekday
FROM dim_date"""

SORT_DIM_DATE_SQL = f"""WITH {STAR_CTE}
SELECT date, date_id FROM dim_date ORDER BY date NULLS FIRST"""

BUILD_DIM_STATION_SQL = f"""WITH {STAR_CTE}
SELECT city, location_id, 'USA' AS country, region, station_code, station_location FROM dim_location"""

DENSE_KEY_SQL = f"""WITH {STAR_CTE}
SELECT city, region AS state, station_code, station_location, location_id FROM dim_location"""

LOOKUP_LOCATION_SQL = f"""WITH {STAR_CTE}
SELECT o.city, o.date, o.station_code, l.location_id
FROM clean_rows o
LEFT JOIN dim_location l ON o.city = l.city AND o.state IS NOT DISTINCT FROM l.region
     AND o.station_code IS NOT DISTINCT FROM l.station_code
     AND o.station_location IS NOT DISTINCT FROM l.station_location"""

BUILD_FACT_SQL = f"""WITH {STAR_CTE}
SELECT location_id, date_id, avg_temp, max_temp, min_temp, precipitation, wind_speed, weather_id
FROM fact"""

DENSE_FACT_KEY_SQL = BUILD_FACT_SQL


# ---------------------------------------------------------------------------
# Jobs


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the clean observations: dense keys by date, calendar parts."""
    return star.build_dim_date(clean_rows(spark, data_dir))


def sort_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension in ascending date order, as it is written."""
    dim = star.build_dim_date(clean_rows(spark, data_dir))
    return star.sort_dimension(dim.select("date", "date_id"))


def build_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station dimension: one row per station tuple, dense keys, state as region."""
    return star.build_dim_station(clean_rows(spark, data_dir))


def dense_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station tuples numbered 0..n-1 by city, state, code, location (nulls first)."""
    tuples = star.distinct_tuples(clean_rows(spark, data_dir), STATION_KEY)
    return dense_index(tuples, STATION_KEY, "location_id")


def lookup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean observation with the location_id of its station tuple."""
    obs = clean_rows(spark, data_dir).select(*OBSERVATION_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dim = star.build_dim_station(obs)
        out = star.lookup_location(obs, dim).select("city", "date", "station_code", "location_id")
        return freeze(out, "lookup-location")
    finally:
        obs.unpersist()


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact = star.star_from_observations(clean_rows(spark, data_dir), tiebreak=LINE)
    return fact


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated fact: surrogate keys, measures, dense weather_id; nothing written."""
    return _fact(spark, data_dir)


def dense_fact_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact numbered 0..n-1 by its keys and measures, at fact scale."""
    return _fact(spark, data_dir)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities of the tolerant lake scan (null is one value)."""
    return star.distinct_values(tolerant_lake(spark, data_dir), "city")


def unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lake cities with unique, unordered 64-bit keys, frozen once given."""
    return add_unique_key(star.distinct_values(tolerant_lake(spark, data_dir), "city"), "location_id")


def build_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City dimension of the daily refresh over the tolerant lake scan."""
    return star.build_dim_city(tolerant_lake(spark, data_dir))


def lookup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant lake records with their ISO date and its date_id."""
    recs = tolerant_lake(spark, data_dir).withColumn("date", parse_iso_date(F.col("date_text")))
    dim = star.build_dim_date(recs)
    return star.lookup_date(recs, dim).select("object_key", "date", "date_id")

