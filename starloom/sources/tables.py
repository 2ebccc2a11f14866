"""Landed input tables, one Parquet dataset per table in a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


# A table read in fewer splits than this (and than the task slots) is spread
# over that many partitions before parsing; anything bigger is read as is.
SPREAD_PARTITIONS = 64


def read_table(spark: SparkSession, data_dir: str, name: str,
               spread_by: Sequence[str] = ()) -> DataFrame:
    """``<data_dir>/<name>.parquet``; column pruning and filters reach the scan.

    ``spread_by`` names columns to hash-distribute on when the table is tiny
    in splits (a few large row groups): the CPU-heavy parsing that follows
    then runs in up to ``SPREAD_PARTITIONS`` tasks instead of one or two.
    Inputs with more splits are already parallel and are read as is, so
    large inputs never pay an extra shuffle of raw text.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spread_by:
        target = min(spark.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target, *spread_by)
    return df


def weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_rows", spread_by=("source_file", "line_no"))


def csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_deliveries")


def lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_objects", spread_by=("object_key",))


def clean_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clean_lake_objects", spread_by=("object_key",))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provinces")


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files")
