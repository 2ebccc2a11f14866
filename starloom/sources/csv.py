"""Delivered CSV observations.

Deliveries arrive either as CSV files under a landing folder or as a landed
table with one row per data line (``source_file``, ``line_no`` and the raw
columns as text). Both shapes end up as the same all-text DataFrame, so the
cleaning operators do not care where rows came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import DECIMAL_PATTERN, blank_to_null
from starloom.sources.csv_records import field, stored_records

# Columns that locate a line; never treated as data.
LINE_COLUMNS = ("source_file", "line_no")


def sanitize_name(name: str) -> str:
    """Strip, then turn every space and dot into '_'; case and other characters kept."""
    return name.strip().replace(" ", "_").replace(".", "_")


def scan_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with every column as text (no type inference), empty text as null.

    Files may order their columns differently, lack some or have more: columns
    are matched by header, and a file's missing ones are null. Only the distinct
    header names reach the driver.

    Adds ``source_file`` (the file's path) and ``file_order``, a struct that
    sorts records in file order.
    """
    records = stored_records(spark, path)
    names: dict[str, str] = {}
    for row in records.select(F.explode("header").alias("name")).distinct().orderBy("name").collect():
        names.setdefault(row.name.lower(), row.name)
    return records.select(
        "source_file", F.struct(F.col("source_file").alias("path"), "record_no").alias("file_order"),
        *[field(name, F.lower).alias(raw) for name, raw in names.items() if name])


def number_lines(scanned: DataFrame) -> DataFrame:
    """Add ``line_no`` to rows of ``scan_csv_files``: the header is line 1, data from 2.

    A record that spans several lines counts as one; blank lines don't count.
    """
    return scanned.withColumn("line_no", F.col("file_order.record_no") + 1)


def csv_text(rows: DataFrame) -> DataFrame:
    """Give landed lines CSV-reader semantics: every data column text, empty text null."""
    cols = []
    for field in rows.schema.fields:
        if field.name in LINE_COLUMNS or not isinstance(field.dataType, T.StringType):
            cols.append(F.col(f"`{field.name}`"))
        else:
            cols.append(blank_to_null(F.col(f"`{field.name}`")).alias(field.name))
    return rows.select(*cols)


_NUMBER = f"({DECIMAL_PATTERN[1:-1]}|NaN)"


def infer_numeric(rows: DataFrame, keep_text=("date_full",), keep_text_prefixes=("station_",)) -> DataFrame:
    """Turn a text column into double when every non-null value, trimmed, is a number.

    ``NaN`` counts as a number and stays NaN. Date and station columns (matched
    on their sanitised, lower-cased header) always stay text. The decision is
    one distributed aggregate (a boolean per column) followed by a projection.
    """
    def stays_text(name: str) -> bool:
        key = sanitize_name(name).lower()
        return key in LINE_COLUMNS or key in keep_text or key.startswith(tuple(keep_text_prefixes))

    candidates = [f.name for f in rows.schema.fields
                  if isinstance(f.dataType, T.StringType) and not stays_text(f.name)]
    if not candidates:
        return rows
    pattern = "^" + _NUMBER + "$"
    checks = [F.coalesce(F.bool_and(F.col(f"`{c}`").isNull() | F.trim(F.col(f"`{c}`")).rlike(pattern)),
                         F.lit(True)).alias(c)
              for c in candidates]
    verdict = rows.agg(*checks).first().asDict()
    numeric = {c for c, ok in verdict.items() if ok}
    return rows.select(*[
        F.trim(F.col(f"`{c}`")).cast("double").alias(c) if c in numeric else F.col(f"`{c}`")
        for c in rows.columns])
