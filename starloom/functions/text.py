"""Text to value conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. Java suffixes such as '1d', 'NaN',
# 'Infinity', thousands separators and inner spaces do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def blank_to_null(c: Column) -> Column:
    """Empty text becomes null, as a CSV reader with default settings gives it."""
    return F.when(c != F.lit(""), c)


def decimal_or_null(c: Column) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null.

    Stays JVM-side and never raises, whatever the ANSI setting.
    """
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
