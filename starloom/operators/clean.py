"""Cleaning: raw delivered text to typed observations.

Every operator adapts to the columns that are present, so a delivery with
fewer or extra columns still cleans. Renames and casts are applied in bulk
(one projection each) to keep analysis cheap on wide inputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import parse_date_multi
from starloom.functions.text import decimal_or_null
from starloom.schemas import (
    BODY_ALIASES, MEASURES, OBSERVATION_SCHEMA, RAW_DATE, RAW_MEASURES, RAW_TO_CANONICAL,
    STATION_FIELDS)
from starloom.sources.csv import csv_text, sanitize_name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns with ``sanitize_name`` in one projection."""
    return df.toDF(*[sanitize_name(c) for c in df.columns])


def find_column(df: DataFrame, name: str) -> str | None:
    """The column matching ``name`` ignoring case (as Spark resolves names), or None."""
    by_lower = {c.lower(): c for c in df.columns}
    return by_lower.get(name.lower())


def rename_present(df: DataFrame, mapping: Mapping[str, str] = RAW_TO_CANONICAL) -> DataFrame:
    """Rename the mapped columns that exist (matched ignoring case); absent ones are no error."""
    present = {}
    for old, new in mapping.items():
        actual = find_column(df, old)
        if actual is not None and actual != new:
            present[actual] = new
    return df.withColumnsRenamed(present) if present else df


def resolve_aliases(df: DataFrame, aliases: Mapping[str, str] = BODY_ALIASES) -> DataFrame:
    """Adopt an alternative column only when the canonical one is absent from the schema.

    A schema decision, never a per-row fallback: if the canonical column
    exists, the alternative is left alone even where the canonical is null.
    """
    renames = {alt: canon for canon, alt in aliases.items()
               if canon not in df.columns and alt in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def to_double(c: Column, source_type: T.DataType) -> Column:
    """Text through the strict decimal reader, numbers widened; NaN becomes null."""
    if isinstance(source_type, T.StringType):
        return decimal_or_null(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def cast_measures(df: DataFrame, cols: Iterable[str] = MEASURES) -> DataFrame:
    """Cast the listed columns that exist to double; junk and NaN become null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    casts = {c: to_double(F.col(c), types[c]) for c in cols if c in types}
    return df.withColumns(casts) if casts else df


def drop_incomplete(df: DataFrame, cols: Iterable[str] = ("city", "date")) -> DataFrame:
    """Keep rows where every listed column is non-null."""
    return df.dropna(subset=list(cols))


def conform_observations(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Project onto the observation schema (plus ``keep`` columns, first).

    Optional station fields that are absent become null strings; every other
    observation column is required; extra columns are dropped.
    """
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    for field in OBSERVATION_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in STATION_FIELDS:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"required observation column missing: {field.name}")
    return df.select(*cols)


def add_attributes(df: DataFrame, **attrs: Column | str) -> DataFrame:
    """Add attributes, each a constant (any non-column value) or a copy of a column.

    ``add_attributes(dim, country=F.lit("USA"), region=F.col("state"))``.
    """
    return df.withColumns({name: value if isinstance(value, Column) else F.lit(value)
                           for name, value in attrs.items()})


def typed_csv_observations(rows: DataFrame, keep: Iterable[str] = ("source_file", "line_no")) -> DataFrame:
    """Delivered CSV lines to typed observations, before dropping incomplete rows.

    Headers sanitised, columns renamed, the date read as the first matching
    layout of the original text, measures read as strict decimals.
    """
    df = rename_present(sanitize_columns(csv_text(rows)))
    raw_date = find_column(df, RAW_DATE)
    date = parse_date_multi(F.col(raw_date)) if raw_date else F.lit(None).cast("date")
    df = cast_measures(df.withColumn("date", date))
    return conform_observations(df, keep=[k for k in keep if k in df.columns])


def clean_csv_observations(rows: DataFrame, keep: Iterable[str] = ("source_file", "line_no")) -> DataFrame:
    """Typed observations with a city and a date; duplicates kept."""
    return drop_incomplete(typed_csv_observations(rows, keep))


def project_payload(rows: DataFrame, keep: Iterable[str] = ("source_file", "line_no")) -> DataFrame:
    """From raw CSV lines, headers sanitised or not: city, the date text and the five measures as doubles."""
    df = sanitize_columns(csv_text(rows))
    return df.select(
        *[F.col(k) for k in keep if k in df.columns],
        F.col("station_city").alias("city"), F.col(RAW_DATE).alias("date_text"),
        *[decimal_or_null(F.col(RAW_MEASURES[m])).alias(m) for m in MEASURES])
