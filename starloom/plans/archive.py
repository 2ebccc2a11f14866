"""Whole CSV files from the archive, read as delivered."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.clean import drop_incomplete, typed_csv_observations
from starloom.schemas import RAW_DATE, RAW_TO_CANONICAL
from starloom.session import scratch_path
from starloom.sinks.warehouse import ParquetWarehouse
from starloom.sources import tables
from starloom.sources.csv_records import contents_records, field

RECORD = ("file_path", "record_no")


@dataclass
class ImportReport:
    files_read: int
    records_read: int
    records_dropped: int


def _raw_name(header):
    return F.lower(F.translate(header, " .", "__"))


def typed_records(files: DataFrame) -> DataFrame:
    """Every data record of whole files (``file_path``, ``content``) with typed fields, none dropped.

    Columns are found by header, in any order. ``record_no`` counts a file's data
    records from 1.
    """
    raw = contents_records(files).select(
        F.col("source_file").alias("file_path"), F.col("record_no").cast("long"),
        *[field(name, _raw_name).alias(name) for name in (*RAW_TO_CANONICAL, RAW_DATE)])
    return typed_csv_observations(raw, keep=RECORD)


def import_files(files: DataFrame, warehouse: ParquetWarehouse) -> ImportReport:
    """Write the clean observations of whole CSV files, and how much was read and dropped."""
    spark = files.sparkSession
    records = typed_records(files)
    observations = drop_incomplete(records)
    warehouse(observations, "archive_observations")
    read, written = records.count(), warehouse.read(spark, "archive_observations").count()
    report = ImportReport(files.count(), read, read - written)
    warehouse(spark.createDataFrame([report]), "import_report")
    return report


def import_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations of every archived CSV file, placed by file and record number."""
    warehouse = ParquetWarehouse(scratch_path(spark, "archive"))
    print(import_files(tables.csv_files(spark, data_dir), warehouse))
    return warehouse.read(spark, "archive_observations")
