"""Column functions checked on generated values, one Spark job per batch of examples."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.dates import cast_date, parse_date_multi, parse_iso_date
from starloom.functions.lake_keys import format_lake_key, parse_lake_key
from starloom.functions.payload import decode_payload
from starloom.functions.text import decimal_or_null

CITY_CHARS = st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00")
CITIES = st.text(CITY_CHARS | st.sampled_from(list("%/:_.+ ")), min_size=1, max_size=12)
DATES = st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31))

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(CITIES, DATES), min_size=1, max_size=200))
def test_lake_key_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "city string, date date")
    key = format_lake_key(F.col("city"), F.col("date"))
    city, date_text = parse_lake_key(key)
    rows = df.select("city", "date", key.alias("key"), city.alias("c"), date_text.alias("d")).collect()
    for r in rows:
        assert (r.c, r.d) == (r.city, r.date.isoformat()), r.key
        assert len(r.key.split("/")) == 3
        assert not r.key.split("/")[1].startswith(("_", "."))
    assert len({r.key for r in rows}) == len(set(pairs))


NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@SETTINGS
@given(st.lists(st.one_of(
    st.from_regex(NUMBER, fullmatch=True),
    st.floats(allow_nan=True, allow_infinity=True).map(str),
    st.sampled_from(["T", "M", "", " ", "1,5", " 5 1", "1d", "5F", "NaN", "-", ".", "+.5", " 2.5 ", "1e", "0x10"]),
    st.text(max_size=6)), min_size=1, max_size=200))
def test_decimal_reader_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(decimal_or_null(F.col("t")).alias("v")).collect()]
    for text, value in zip(texts, got):
        stripped = text.strip(" ")
        want = float(stripped) if NUMBER.fullmatch(stripped) else None
        assert value == want, text


@SETTINGS
@given(st.lists(DATES, min_size=1, max_size=100), st.integers(0, 2))
def test_date_layouts_read_their_own_format(spark, dates, pad):
    texts = []
    for d in dates:
        if d.year < 1000:
            continue
        texts.append((" " * pad + d.isoformat() + " " * pad, d, d))
        texts.append((f"{d.month}/{d.day}/{d.year:04d}", d, None))
        texts.append((f"{d.month:02d}/{d.day:02d}/{d.year:04d}", d, None))
    df = spark.createDataFrame(texts, "t string, want date, iso date")
    rows = df.select("want", "iso", parse_date_multi(F.col("t")).alias("m"),
                     parse_iso_date(F.col("t")).alias("i"), cast_date(F.col("t")).alias("c"), "t").collect()
    for r in rows:
        assert r.m == r.want, r.t
        assert r.i == r.iso, r.t


def test_impossible_and_foreign_dates_are_null(spark):
    # Texts made up for the test: impossible days, two-digit years and other layouts.
    texts = ["2/30/2019", "13/1/2020", "1/3/16", "2019-02-29", "31/12/2021", "2019-1-3", "bad", "",
             "2019-01-03 10:00", "001/3/2016", "1/3/20161"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_date_multi(F.col("t")).alias("m"), parse_iso_date(F.col("t")).alias("i")).collect()
    assert all(r.m is None and r.i is None for r in rows)
    lenient = spark.createDataFrame([("2019-1-3",), ("2019-01",), ("2019-01-03T10:00",), ("x",)], "t string")
    got = [r.c for r in lenient.select(cast_date(F.col("t")).alias("c")).collect()]
    assert got == [dt.date(2019, 1, 3), dt.date(2019, 1, 1), dt.date(2019, 1, 3), None]
    # Texts made up for the test: a date with junk after it, or more digits than a year has.
    foreign = spark.createDataFrame([("2019-01-03 junk",), ("12345-01-01",), ("2019-01-03x",), ("2019-02-30",)], "t string")
    assert all(r.c is None for r in foreign.select(cast_date(F.col("t")).alias("c")).collect())


def test_only_top_level_numbers_count_in_a_body(spark):
    # Bodies made up for the test, with the avg_temp each should give; "bad" where the body does not fit.
    bodies = {'{"avg_temp": 48}': 48.0, '{"avg_temp": NaN}': None, '{"avg_temp": null}': None, '{}': None,
              '{"avg_temp": "48"}': "bad", '{"avg_temp": "NaN"}': "bad", '{"avg_temp": Infinity}': "bad",
              '{"avg_temp": -Infinity}': "bad", '{"avg_temp": "Infinity"}': "bad", '{"avg_temp": ""}': "bad",
              '{"avg_temp": 1, "x": {"avg_temp": "48"}}': 1.0, '{"avg_temp": 1, "x": "\\"avg_temp\\": \\"4\\""}': 1.0}
    df = spark.createDataFrame([(b,) for b in bodies], "t string")
    rows = df.select("t", decode_payload(F.col("t").cast("binary")).alias("d")).collect()
    assert {r.t: r.d.avg_temp if r.d.well_formed else "bad" for r in rows} == bodies
