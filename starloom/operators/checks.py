"""Row-level checks on delivered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date_multi
from starloom.functions.text import decimal_or_null
from starloom.schemas import RAW_DATE, RAW_MEASURES

# Text a measure may hold without being a number: a trace of precipitation.
ALLOWED_NON_NUMBERS = {"precipitation": ("T",)}

# Reasons in the order they are checked; a line gets the first that applies.
REASONS = ("no_city", "bad_date", "no_date", "bad_measure", "min_above_max")


def _bad_measure(rows: DataFrame) -> Column:
    out = F.lit(False)
    for canon, raw in RAW_MEASURES.items():
        if raw not in rows.columns:
            continue
        text = F.col(raw)
        bad = text.isNotNull() & decimal_or_null(text).isNull()
        for allowed in ALLOWED_NON_NUMBERS.get(canon, ()):
            bad = bad & (text != F.lit(allowed))
        out = out | bad
    return out


def reject_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reason``: why a delivered line (CSV text, empty as null) is rejected, or null.

    no_city: no city; bad_date: a date text that no layout reads; no_date:
    no date text; bad_measure: a measure text that is not a number (a
    precipitation trace 'T' is allowed); min_above_max: min_temp > max_temp.
    """
    date = parse_date_multi(F.col(RAW_DATE))
    lo = decimal_or_null(F.col(RAW_MEASURES["min_temp"]))
    hi = decimal_or_null(F.col(RAW_MEASURES["max_temp"]))
    reason = (F.when(F.col("station_city").isNull(), "no_city")
              .when(F.col(RAW_DATE).isNotNull() & date.isNull(), "bad_date")
              .when(F.col(RAW_DATE).isNull(), "no_date")
              .when(_bad_measure(rows), "bad_measure")
              .when(lo > hi, "min_above_max"))
    return rows.withColumn("reason", reason)


def split_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted lines, rejected lines with reason): together every line exactly once."""
    tagged = reject_reasons(rows)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))
