"""Streaming jobs over the landed tables of a data folder.

Each job streams a landed table as its file source (every Parquet file under
the table's path is an arriving file), runs until all available input is
processed, and returns the resulting state. Scratch output and streaming
checkpoints go to fresh folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.cleaning import lake_key_sql
from starloom.plans.incremental import LISTED_ROWS_CTE
from starloom.session import scratch_path
from starloom.sources import tables
from starloom.streaming import jobs

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

STREAM_CSV_TO_LAKE_SQL = f"""WITH {LISTED_ROWS_CTE},
w AS (SELECT *, row_number() OVER (PARTITION BY city, date
                                   ORDER BY delivered_at DESC, source_file DESC, line_no DESC) AS rn
      FROM listed_rows)
SELECT {lake_key_sql('city', 'date')} AS object_key, city, date,
       avg_temp, max_temp, min_temp, precipitation, wind_speed
FROM w WHERE rn = 1"""

STREAM_DAILY_CITY_WINDOWS_SQL = f"""WITH {LISTED_ROWS_CTE},
files AS (SELECT source_file, delivered_at, max(date) AS file_max FROM listed_rows
          GROUP BY source_file, delivered_at),
limits AS (SELECT source_file, max(file_max) OVER (ORDER BY delivered_at, source_file
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS lim
           FROM files),
accepted AS (SELECT r.* FROM listed_rows r JOIN limits l ON r.source_file = l.source_file
             WHERE l.lim IS NULL OR r.date >= l.lim)
SELECT city, date, CAST(count(*) AS BIGINT) AS stations, avg(avg_temp) AS avg_temp,
       max(max_temp) AS max_temp, min(min_temp) AS min_temp, sum(precipitation) AS precipitation
FROM accepted GROUP BY city, date"""

STREAM_FACT_APPEND_SQL = f"""WITH {LISTED_ROWS_CTE}
SELECT source_file, line_no, station_code, date, avg_temp, max_temp, min_temp, precipitation, wind_speed
FROM listed_rows"""


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream (schema taken from the table).

    The table may be one file or a folder of files; files added to the folder
    later are picked up as they land.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only through a pattern; this one matches just the table's own name.
    return reader.parquet(f"{path[:-1]}[t]")


def stream_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest of delivered lines into the lake; the lake once the stream is drained."""
    root = scratch_path(spark, "stream-lake")
    query = jobs.start_csv_to_lake(stream_table(spark, data_dir, "weather_rows"),
                                   lambda: tables.csv_deliveries(spark, data_dir), f"{root}/lake",
                                   f"{root}/checkpoint")
    query.awaitTermination()
    return jobs.StreamLake(f"{root}/lake").current(spark).select(
        "object_key", "city", "date", "avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed")


def stream_daily_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily city aggregates with a seven-day arrival watermark; final windows."""
    root = scratch_path(spark, "stream-windows")
    query = jobs.start_daily_city_windows(stream_table(spark, data_dir, "weather_rows"),
                                          lambda: tables.csv_deliveries(spark, data_dir), f"{root}/state",
                                          f"{root}/checkpoint")
    query.awaitTermination()
    return jobs.daily_windows(spark, f"{root}/state")


def stream_lake_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake versions applied as a change stream; the current-state table."""
    root = scratch_path(spark, "stream-changes")
    query = jobs.start_lake_changes(stream_table(spark, data_dir, "lake_objects"), f"{root}/state",
                                    f"{root}/checkpoint")
    query.awaitTermination()
    return jobs.lake_state(spark, f"{root}/state")


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts appended per arriving file, once each; every appended row."""
    root = scratch_path(spark, "stream-facts")
    registry = tables.stations(spark, data_dir).select(
        "station_code", F.col("city").alias("registry_city"), F.col("state").alias("registry_state"))
    query = jobs.start_fact_append(stream_table(spark, data_dir, "weather_rows"),
                                   lambda: tables.csv_deliveries(spark, data_dir), f"{root}/facts",
                                   f"{root}/checkpoint", registry=registry)
    query.awaitTermination()
    return jobs.appended_facts(spark, f"{root}/facts").select(
        "source_file", "line_no", "station_code", "date", "avg_temp", "max_temp", "min_temp",
        "precipitation", "wind_speed")


