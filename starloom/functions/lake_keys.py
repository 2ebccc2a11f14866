"""Lake object keys: ``raw-weather/<city>/<yyyy-MM-dd>.json``.

City and date live only in the key, so the key format is the agreement
between the writer and the readers. Characters that would break the
segment structure or hide the object from file listings are
percent-escaped with upper-case hex; everything else is kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import LAKE_PREFIX

# Escapes applied anywhere in the city, in this order ('%' first so that the
# escapes themselves are not escaped again).
_ANYWHERE = (("%", "%25"), ("/", "%2F"), (":", "%3A"))
# Escapes applied only to a leading character (names starting with these are
# hidden from Spark's file listings).
_LEADING = (("_", "%5F"), (".", "%2E"))


def escape_city(city: Column) -> Column:
    out = city
    for raw, esc in _ANYWHERE:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    for raw, esc in _LEADING:
        out = F.when(F.startswith(out, F.lit(raw)),
                     F.concat(F.lit(esc), F.substring(out, 2, 1 << 30))).otherwise(out)
    return out


def unescape_city(text: Column) -> Column:
    out = text
    for raw, esc in (("/", "%2F"), (":", "%3A"), ("_", "%5F"), (".", "%2E"), ("%", "%25")):
        out = F.replace(out, F.lit(esc), F.lit(raw))
    return out


def format_lake_key(city: Column, date: Column, prefix: str = LAKE_PREFIX) -> Column:
    """``<prefix>/<escaped city>/<yyyy-MM-dd>.json``."""
    return F.concat(F.lit(prefix + "/"), escape_city(city), F.lit("/"),
                    F.date_format(date, "yyyy-MM-dd"), F.lit(".json"))


def parse_lake_key(key: Column) -> tuple[Column, Column]:
    """Split a key on '/': segment 1 is the city, segment 2 without '.json' the date text.

    Both are null when the key has fewer than three segments; later segments
    are ignored.
    """
    parts = F.split(key, "/", -1)
    enough = F.size(parts) >= 3
    city = F.when(enough, unescape_city(F.get(parts, 1)))
    date_text = F.when(enough, F.replace(F.get(parts, 2), F.lit(".json"), F.lit("")))
    return city, date_text


def key_segments(key: Column) -> Column:
    return F.size(F.split(key, "/", -1))
