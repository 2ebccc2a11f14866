"""Column expressions: each takes and returns ``Column``s, with no UDF."""

from starloom.functions.dates import (
    calendar_parts, cast_date, layout_pattern, parse_date_multi, parse_iso_date, weekday_name)
from starloom.functions.lake_keys import format_lake_key, parse_lake_key
from starloom.functions.payload import decode_payload, encode_payload, is_single_json_object
from starloom.functions.text import blank_to_null, decimal_or_null

__all__ = [
    "blank_to_null", "calendar_parts", "cast_date", "decimal_or_null", "decode_payload",
    "encode_payload", "format_lake_key", "is_single_json_object", "layout_pattern",
    "parse_date_multi", "parse_iso_date", "parse_lake_key", "weekday_name",
]
