"""Derived inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.clean import clean_csv_observations, typed_csv_observations
from starloom.operators.dedup import latest_per_station_day
from starloom.sources import lake, tables


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line typed, with ``source_file`` and ``line_no``; nothing dropped."""
    return typed_csv_observations(tables.weather_rows(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations with ``source_file`` and ``line_no`` kept for ordering."""
    return clean_csv_observations(tables.weather_rows(spark, data_dir))


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per (station_code, date), the latest delivered line winning."""
    return latest_per_station_day(clean_rows(spark, data_dir))


def current_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake resolved to its newest version per key."""
    return lake.current_objects(tables.lake_objects(spark, data_dir))


def tolerant_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed current lake records."""
    return lake.scan_tolerant(current_lake(spark, data_dir))
