"""Lake object bodies: one JSON object holding the five measures."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import BODY_MEASURES

_CORRUPT = "_corrupt_body"

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}


def body_schema(fields=BODY_MEASURES) -> T.StructType:
    return T.StructType([T.StructField(f, T.DoubleType()) for f in fields]
                        + [T.StructField(_CORRUPT, T.StringType())])


def encode_payload(*measures: str) -> Column:
    """The measures as one JSON object; a null measure is written as JSON null."""
    names = measures or BODY_MEASURES
    return F.to_json(F.struct(*[F.col(m) for m in names]), {"ignoreNullFields": "false"})


def _nothing_after_value(text: Column) -> Column:
    """Valid UTF-8 holding exactly one JSON value with nothing after it.

    ``from_json`` stops after the first complete value, so trailing text is
    detected by wrapping the text twice: as the only element of an array and
    as the value of an object field. Any text after the value breaks at
    least one of the two wrappers (or adds a second array element).
    """
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    as_field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v:string>")
    return (F.coalesce(F.is_valid_utf8(text), F.lit(False))
            & F.coalesce(F.size(as_array) == 1, F.lit(False))
            & as_field["v"].isNotNull())


def is_single_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 holding exactly one JSON object and nothing after it."""
    probe = F.from_json(text, "struct<_x:string,_c:string>",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_c",
                         "allowNonNumericNumbers": "true"})
    return _nothing_after_value(text) & probe.isNotNull() & probe["_c"].isNull()


def decode_payload(body: Column, fields=BODY_MEASURES) -> Column:
    """Decode a binary body into ``struct<well_formed, measures...>``.

    Well-formed means: valid UTF-8, exactly one JSON object with nothing
    after it, and each named field a number, bare NaN, null or absent. A
    quoted value (even "48" or "NaN") or an infinity is malformed. Other
    fields, nested ones included, do not matter. Measures are doubles with
    NaN turned into null; all of them are null for a malformed body.
    """
    text = body.cast("string")
    parsed = F.from_json(text, body_schema(fields), _PARSE_OPTIONS)

    # A lambda's variable stands for a value that is computed once, however often it is used.
    def build(p: Column) -> Column:
        text, parsed = p["text"], p["parsed"]

        def quoted_nan(f: str) -> Column:
            # The parser rejects quoted numbers itself, but reads "NaN" like NaN. Read as text,
            # only the quoted one comes without quotes.
            return F.from_json(text, T.StructType([T.StructField(f, T.StringType())]), {"allowNonNumericNumbers": "true"})[f] == "NaN"

        not_a_number = reduce(or_, [F.abs(parsed[f]).eqNullSafe(float("inf"))
                                    | F.when(F.isnan(parsed[f]), quoted_nan(f)).eqNullSafe(True) for f in fields])
        well_formed = parsed.isNotNull() & parsed[_CORRUPT].isNull() & ~not_a_number & _nothing_after_value(text)
        return F.struct(well_formed.alias("well_formed"), *[F.nanvl(parsed[f], F.lit(None).cast("double")).alias(f) for f in fields])

    def blank_malformed(d: Column) -> Column:
        return F.struct(d["well_formed"].alias("well_formed"), *[F.when(d["well_formed"], d[f]).alias(f) for f in fields])

    once = F.transform(F.transform(F.array(F.struct(text.alias("text"), parsed.alias("parsed"))), build), blank_malformed)
    return F.get(once, 0)
