"""Fill days that the warehouse lacks with readings from archived CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_parts, weekday_name
from starloom.operators import star
from starloom.operators.clean import drop_incomplete
from starloom.operators.dedup import last_per_key, latest_per_station_day
from starloom.operators.keys import dense_index, freeze
from starloom.plans.archive import RECORD, typed_records
from starloom.plans.incremental import VersionedTable, new_members
from starloom.plans.inputs import clean_rows
from starloom.plans.pipelines import LINE, VALIDATED_COUNTRY, validated_load
from starloom.schemas import MEASURES, STATION_KEY
from starloom.session import scratch_path
from starloom.sources import tables

FIRST_LOAD, BACKFILL = 1, 2


def compare_archive(files: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per archived station-day with ``outcome``: 'added', 'same' or 'differs'.

    The latest record by file and position counts. ``delivered`` holds one
    observation per station and day; a measure that both lack is equal. Archived
    records without a station code are left out.
    """
    archived = last_per_key(drop_incomplete(typed_records(files)).where("station_code IS NOT NULL"), ["station_code", "date"],
                            list(RECORD), cols=["file_path", "city", "state", "station_location", *MEASURES], superseded=None)
    known = delivered.select("station_code", "date", F.struct(*MEASURES).alias("delivered"))
    same = F.struct(*MEASURES).eqNullSafe(F.col("delivered"))
    outcome = F.when(F.col("delivered").isNull(), "added").when(same, "same").otherwise("differs")
    return archived.join(known, ["station_code", "date"], "left").withColumn("outcome", outcome).drop("delivered")


def append_to_star(obs: DataFrame, root: str, batch: int, country: str = VALIDATED_COUNTRY) -> None:
    """Add observations to the star under ``root`` as batch number ``batch``; earlier batches stay as they are.

    New dates and station tuples get the ids after the largest existing one. A
    batch that stopped midway, or is run again, replaces only what it wrote itself.
    """
    spark = obs.sparkSession
    dates, places, facts = (VersionedTable(f"{root}/{name}") for name in ("dim_date", "dim_location", "fact_weather"))
    placed = obs.withColumns({"delivered_at": F.lit(None).cast("timestamp"), "source_file": F.col("file_path")})
    year, month, day = calendar_parts(F.col("date"))
    new_dates = new_members(placed, dates.before(spark, batch).select("date", "date_id"), ["date"], "date_id")
    dates.write(new_dates.select("date", "date_id", year.alias("year"), month.alias("month"), day.alias("day"),
                                 weekday_name(F.col("date")).alias("weekday")), batch)
    old = places.before(spark, batch)
    known = old.select("city", F.col("region").alias("state"), "station_code", "station_location", "location_id")
    new_places = new_members(placed, known, list(STATION_KEY), "location_id")
    places.write(new_places.withColumns({"country": F.lit(country), "region": F.col("state")}).select(old.columns), batch)

    before = facts.before(spark, batch)
    top = before.agg(F.max("weather_id")).first()[0]
    keyed = star.lookup_date(star.lookup_location(obs, places.before(spark, batch + 1)), dates.before(spark, batch + 1))
    numbered = dense_index(keyed, ["location_id", "date_id"], "weather_id")
    first = 0 if top is None else top + 1
    facts.write(numbered.withColumn("weather_id", F.col("weather_id") + F.lit(first)).select(before.columns), batch)


def backfill(files: DataFrame, delivered: DataFrame, root: str) -> DataFrame:
    """Add the station-days that only the archive has to the star under ``root``; returns every comparison."""
    compared = freeze(compare_archive(files, delivered), "archive-comparison")
    append_to_star(compared.where("outcome = 'added'"), root, BACKFILL)
    return compared


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered readings, fill their gaps from the archive, and show where the two agree."""
    root = scratch_path(spark, "backfilled-star")
    delivered = freeze(clean_rows(spark, data_dir), "delivered-observations")  # read for the star and for the comparison
    validated_load(delivered, lambda df, table: VersionedTable(f"{root}/{table}").write(df, FIRST_LOAD), tiebreak=LINE)
    compared = backfill(tables.csv_files(spark, data_dir), latest_per_station_day(delivered), root)
    return compared.select("station_code", "date", "outcome", "city", *MEASURES)
