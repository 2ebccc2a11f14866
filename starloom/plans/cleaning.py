"""Cleaning jobs over the delivered CSV lines (``weather_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates as fdates
from starloom.functions.lake_keys import format_lake_key as lake_key
from starloom.functions.payload import encode_payload as body_json
from starloom.functions.text import decimal_or_null
from starloom.operators import clean
from starloom.operators.dedup import last_per_key as keep_last
from starloom.plans.inputs import clean_rows, typed_rows
from starloom.schemas import MEASURES, OBSERVATION_COLUMNS, RAW_MEASURES, RAW_TO_CANONICAL
from starloom.sources import tables
from starloom.sources.csv import csv_text, infer_numeric

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The cleaning rules in SQL form: empty text is null,
# a measure is a plain decimal after trimming, a date is the first layout of
# M/d/yyyy, MM/dd/yyyy, yyyy-MM-dd that matches the trimmed text in full.

def measure_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), "
            f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(trim({col}) AS DOUBLE) END")


def date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime(trim({col}), '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(trim({col}), '%Y-%m-%d') AS DATE) END")


def iso_date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(trim({col}), '%Y-%m-%d') AS DATE) END")


TYPED_ROWS_CTE = f"""typed_rows AS (
  SELECT source_file, line_no,
         nullif(station_city, '') AS city,
         nullif(station_code, '') AS station_code,
         nullif(station_location, '') AS station_location,
         nullif(station_state, '') AS state,
         {date_sql('date_full')} AS date,
         {measure_sql('data_temperature_avg_temp')} AS avg_temp,
         {measure_sql('data_temperature_max_temp')} AS max_temp,
         {measure_sql('data_temperature_min_temp')} AS min_temp,
         {measure_sql('data_precipitation')} AS precipitation,
         {measure_sql('data_wind_speed')} AS wind_speed
  FROM weather_rows)"""

CLEAN_ROWS_CTE = TYPED_ROWS_CTE + """,
clean_rows AS (SELECT * FROM typed_rows WHERE city IS NOT NULL AND date IS NOT NULL)"""

CLEAN_CSV_OBSERVATIONS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT city, station_code, station_location, state, date,
       avg_temp, max_temp, min_temp, precipitation, wind_speed
FROM clean_rows"""

CAST_MEASURES_SQL = f"""SELECT source_file, line_no,
  {measure_sql('data_temperature_avg_temp')} AS avg_temp,
  {measure_sql('data_temperature_max_temp')} AS max_temp,
  {measure_sql('data_temperature_min_temp')} AS min_temp,
  {measure_sql('data_precipitation')} AS precipitation,
  {measure_sql('data_wind_speed')} AS wind_speed
FROM weather_rows"""

DROP_INCOMPLETE_SQL = f"""WITH {TYPED_ROWS_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE city IS NULL OR date IS NULL) AS BIGINT) AS rows_dropped,
       CAST(count(*) FILTER (WHERE city IS NOT NULL AND date IS NOT NULL) AS BIGINT) AS rows_out
FROM typed_rows"""

RENAME_PRESENT_SQL = """SELECT station_city AS city, station_code, station_location,
       station_state AS state, data_temperature_avg_temp AS avg_temp,
       data_temperature_max_temp AS max_temp, data_temperature_min_temp AS min_temp,
       data_wind_speed AS wind_speed, data_precipitation AS precipitation
FROM weather_rows"""

PROJECT_PAYLOAD_SQL = f"""SELECT source_file, line_no, nullif(station_city, '') AS city,
  nullif(date_full, '') AS date_text,
  {measure_sql('data_temperature_avg_temp')} AS avg_temp,
  {measure_sql('data_temperature_max_temp')} AS max_temp,
  {measure_sql('data_temperature_min_temp')} AS min_temp,
  {measure_sql('data_precipitation')} AS precipitation,
  {measure_sql('data_wind_speed')} AS wind_speed
FROM weather_rows"""

ADD_ATTRIBUTES_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT DISTINCT city, state, 'USA' AS country, state AS region FROM clean_rows"""

LAST_PER_KEY_SQL = f"""WITH {CLEAN_ROWS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY source_file DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY city, date) AS n
  FROM clean_rows)
SELECT city, date, station_code, avg_temp, max_temp, min_temp, precipitation, wind_speed,
       CAST(n - 1 AS BIGINT) AS superseded
FROM ranked WHERE rn = 1"""

PARSE_ISO_DATE_SQL = f"""SELECT source_file, line_no, {iso_date_sql('date_full')} AS date FROM weather_rows"""

PARSE_DATE_MULTI_SQL = f"""SELECT source_file, line_no, {date_sql('date_full')} AS date FROM weather_rows"""

CALENDAR_PARTS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT DISTINCT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM clean_rows"""

WEEKDAY_NAME_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT DISTINCT date, strftime(date, '%a') AS weekday FROM clean_rows"""

ROW_COUNT_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM weather_rows) AS rows_read,
       (SELECT CAST(count(*) AS BIGINT) FROM clean_rows) AS rows_clean"""

DISTINCT_STATION_TUPLES_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT DISTINCT city, state, station_code, station_location FROM clean_rows"""


def lake_key_sql(city: str, date: str) -> str:
    escaped = f"replace(replace(replace({city}, '%', '%25'), '/', '%2F'), ':', '%3A')"
    leading = (f"CASE WHEN starts_with({escaped}, '_') THEN '%5F' || substr({escaped}, 2) "
               f"WHEN starts_with({escaped}, '.') THEN '%2E' || substr({escaped}, 2) ELSE {escaped} END")
    return f"'raw-weather/' || ({leading}) || '/' || strftime({date}, '%Y-%m-%d') || '.json'"


FORMAT_LAKE_KEY_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT city, date, {lake_key_sql('city', 'date')} AS object_key
FROM (SELECT DISTINCT city, date FROM clean_rows)"""

SCAN_CSV_TEXT_SQL = """SELECT source_file, line_no,
  nullif(data_precipitation, '') AS data_precipitation, nullif(date_full, '') AS date_full,
  nullif(date_month, '') AS date_month, nullif(date_week_of, '') AS date_week_of,
  nullif(date_year, '') AS date_year, nullif(station_city, '') AS station_city,
  nullif(station_code, '') AS station_code, nullif(station_location, '') AS station_location,
  nullif(station_state, '') AS station_state,
  nullif(data_temperature_avg_temp, '') AS data_temperature_avg_temp,
  nullif(data_temperature_max_temp, '') AS data_temperature_max_temp,
  nullif(data_temperature_min_temp, '') AS data_temperature_min_temp,
  nullif(data_wind_speed, '') AS data_wind_speed,
  nullif(data_wind_direction, '') AS data_wind_direction
FROM weather_rows"""


# ---------------------------------------------------------------------------
# Jobs


def clean_csv_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines to observations: dates parsed, measures typed, incomplete rows dropped."""
    return clean_rows(spark, data_dir).select(*OBSERVATION_COLUMNS)


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and sanitised header of every delivered column, in input order (from 0)."""
    raw = tables.weather_rows(spark, data_dir).columns
    rows = [(i, name, clean.sanitize_name(name)) for i, name in enumerate(raw)]
    return spark.createDataFrame(rows, "position int, raw_name string, clean_name string")


def rename_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station and measure columns under canonical names, values unchanged."""
    df = clean.rename_present(clean.sanitize_columns(tables.weather_rows(spark, data_dir)))
    names = list(dict.fromkeys(RAW_TO_CANONICAL.values()))
    order = ["city", "station_code", "station_location", "state",
             "avg_temp", "max_temp", "min_temp", "wind_speed", "precipitation"]
    assert set(order) == set(names)
    return df.select(*order)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures of every line as doubles; junk and NaN null."""
    rows = tables.weather_rows(spark, data_dir)
    return rows.select("source_file", "line_no",
                       *[decimal_or_null(F.col(RAW_MEASURES[m])).alias(m) for m in MEASURES])


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many typed lines were dropped for lacking a city or a date."""
    typed = typed_rows(spark, data_dir)
    complete = F.col("city").isNotNull() & F.col("date").isNotNull()
    return typed.agg(F.count(F.lit(1)).alias("rows_in"),
                     F.count_if(~complete).alias("rows_dropped"),
                     F.count_if(complete).alias("rows_out"))


def project_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, date text and measures of every line, as a lake object needs them."""
    return clean.project_payload(tables.weather_rows(spark, data_dir))


def add_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, state) with country 'USA' and region copied from state."""
    pairs = clean_rows(spark, data_dir).select("city", "state").distinct()
    return clean.add_attributes(pairs, country=F.lit("USA"), region=F.col("state"))


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (city, date) the line latest in file order, and how many it superseded."""
    return keep_last(clean_rows(spark, data_dir), ["city", "date"], ["source_file", "line_no"],
                     cols=["station_code", *MEASURES])


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line's date read strictly as yyyy-MM-dd after trimming."""
    rows = tables.weather_rows(spark, data_dir)
    return rows.select("source_file", "line_no", fdates.parse_iso_date(F.col("date_full")).alias("date"))


def parse_date_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line's date read as the first matching layout of the trimmed text."""
    rows = tables.weather_rows(spark, data_dir)
    return rows.select("source_file", "line_no", fdates.parse_date_multi(F.col("date_full")).alias("date"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of each distinct observed date."""
    dates = clean_rows(spark, data_dir).select("date").distinct()
    year, month, day = fdates.calendar_parts(F.col("date"))
    return dates.select("date", year.alias("year"), month.alias("month"), day.alias("day"))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-letter English weekday of each distinct observed date."""
    dates = clean_rows(spark, data_dir).select("date").distinct()
    return dates.select("date", fdates.weekday_name(F.col("date")).alias("weekday"))


def format_lake_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake key of every distinct (city, date) of the clean observations."""
    pairs = clean_rows(spark, data_dir).select("city", "date").distinct()
    return pairs.select("city", "date", lake_key(F.col("city"), F.col("date")).alias("object_key"))


def encode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON body of every clean observation."""
    return clean_rows(spark, data_dir).select("source_file", "line_no", body_json().alias("body"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read and clean observations, from one scan of the delivered lines."""
    typed = typed_rows(spark, data_dir)
    complete = F.col("city").isNotNull() & F.col("date").isNotNull()
    return typed.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(complete).alias("rows_clean"))


def distinct_station_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, state, station_code, station_location) of the clean observations."""
    return clean_rows(spark, data_dir).select("city", "state", "station_code", "station_location").distinct()


def scan_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line with its raw columns as text; empty fields null."""
    return csv_text(tables.weather_rows(spark, data_dir))


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines with all-numeric columns read as double; dates and station text stay text."""
    return infer_numeric(csv_text(tables.weather_rows(spark, data_dir)))
