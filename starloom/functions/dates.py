"""Date parsing and calendar attributes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import CSV_DATE_LAYOUTS

# How many digits each layout letter run accepts.
_FIELD_DIGITS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "M": "[0-9]{1,2}",
                 "dd": "[0-9]{2}", "d": "[0-9]{1,2}"}


def layout_pattern(layout: str) -> str:
    """Anchored regex that a text must match in full to be read with ``layout``."""
    parts = []
    for token in re.findall(r"y+|M+|d+|[^yMd]+", layout):
        parts.append(_FIELD_DIGITS.get(token) or re.escape(token))
    return "^" + "".join(parts) + "$"


def parse_iso_date(text: Column) -> Column:
    """Trim, then read exactly ``yyyy-MM-dd`` naming a real day; else null."""
    return parse_date_multi(text, ("yyyy-MM-dd",))


def parse_date_multi(text: Column, layouts=CSV_DATE_LAYOUTS) -> Column:
    """Trim, then take the first layout that matches the whole text and names a real day.

    Every layout is tried on the original trimmed text. The regex guard pins the
    field widths; ``try_to_date`` rejects impossible days such as 2/30.
    """
    t = F.trim(text)
    return F.coalesce(*[F.when(t.rlike(layout_pattern(layout)), F.try_to_date(t, layout))
                        for layout in layouts])


_LENIENT_DATE = (r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}"
                 r"([ T][0-9]{1,2}(:[0-9]{1,2}){0,2}([.][0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?)?)?$")


def cast_date(text: Column) -> Column:
    """Lenient cast: ``yyyy-M-d``, ``yyyy-MM``, ``yyyy`` and a trailing time are accepted, nothing else."""
    t = F.trim(text)
    return F.when(t.rlike(_LENIENT_DATE), t.try_cast("date"))


def calendar_parts(date: Column) -> tuple[Column, Column, Column]:
    """Integer year, month and day of month of a calendar date."""
    return F.year(date), F.month(date), F.dayofmonth(date)


def weekday_name(date: Column) -> Column:
    """Three-letter English weekday name (Mon ... Sun), locale independent."""
    return F.dayname(date)
