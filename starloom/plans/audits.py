"""Delivery and data-quality audits over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates as fdates
from starloom.functions.lake_keys import parse_lake_key as split_key
from starloom.operators.checks import reject_reasons, split_rejected
from starloom.plans.cleaning import CLEAN_ROWS_CTE, date_sql, measure_sql
from starloom.plans.inputs import clean_rows, current_lake
from starloom.plans.pipelines import lake_objects_from_rows
from starloom.schemas import BODY_MEASURES
from starloom.session import scratch_path
from starloom.sinks.warehouse import ParquetWarehouse
from starloom.sources import lake, tables
from starloom.sources.csv import csv_text

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

RECONCILE_DELIVERIES_SQL = """WITH
listed AS (
  SELECT source_file, count(*) AS listed_times,
         min({'t': delivered_at, 'd': declared_rows}).d AS declared_rows
  FROM csv_deliveries GROUP BY source_file),
received AS (SELECT source_file, count(*) AS received_rows FROM weather_rows GROUP BY source_file),
j AS (
  SELECT coalesce(l.source_file, r.source_file) AS source_file,
         CAST(coalesce(l.listed_times, 0) AS BIGINT) AS listed_times,
         CAST(l.declared_rows AS BIGINT) AS declared_rows,
         CAST(coalesce(r.received_rows, 0) AS BIGINT) AS received_rows
  FROM listed l FULL OUTER JOIN received r ON l.source_file = r.source_file)
SELECT *, CASE WHEN listed_times = 0 THEN 'unlisted' WHEN received_rows = 0 THEN 'missing'
               WHEN declared_rows IS NULL THEN 'undeclared'
               WHEN declared_rows <> received_rows THEN 'mismatch' ELSE 'ok' END AS status
FROM j"""

_MEASURE_RAW = ("data_temperature_avg_temp", "data_temperature_max_temp",
                "data_temperature_min_temp", "data_wind_speed", "data_precipitation")


def bad_measure_sql() -> str:
    num = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
    parts = []
    for c in _MEASURE_RAW:
        allowed = f" AND w.{c} <> 'T'" if c == "data_precipitation" else ""
        parts.append(f"(nullif(w.{c}, '') IS NOT NULL AND NOT regexp_full_match(trim(w.{c}), {num}){allowed})")
    return " OR ".join(parts)


QUARANTINE_BAD_ROWS_SQL = f"""WITH j AS (
  SELECT w.source_file, w.line_no,
    CASE WHEN nullif(w.station_city, '') IS NULL THEN 'no_city'
         WHEN nullif(w.date_full, '') IS NOT NULL AND ({date_sql('w.date_full')}) IS NULL THEN 'bad_date'
         WHEN nullif(w.date_full, '') IS NULL THEN 'no_date'
         WHEN {bad_measure_sql()} THEN 'bad_measure'
         WHEN ({measure_sql('w.data_temperature_min_temp')}) > ({measure_sql('w.data_temperature_max_temp')})
              THEN 'min_above_max' END AS reason
  FROM weather_rows w)
SELECT * FROM j WHERE reason IS NOT NULL"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {CLEAN_ROWS_CTE},
l AS (SELECT CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS delivery_date,
             date FROM clean_rows),
b AS (SELECT delivery_date, delivery_date - date AS lag FROM l)
SELECT delivery_date,
       CASE WHEN lag < 0 THEN 'future' WHEN lag <= 1 THEN 'on_time' WHEN lag <= 7 THEN 'late'
            WHEN lag <= 60 THEN 'very_late' ELSE 'backfill' END AS band,
       CAST(count(*) AS BIGINT) AS rows
FROM b GROUP BY ALL"""

CONFLICTING_RESENDS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT station_code, date, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(DISTINCT {{'a': avg_temp, 'b': max_temp, 'c': min_temp, 'd': precipitation,
                             'e': wind_speed}}) AS BIGINT) AS versions,
       count(DISTINCT {{'a': avg_temp, 'b': max_temp, 'c': min_temp, 'd': precipitation,
                        'e': wind_speed}}) > 1 AS conflicting,
       max(source_file) AS latest_file
FROM clean_rows WHERE station_code IS NOT NULL
GROUP BY station_code, date HAVING count(*) > 1"""

UNKNOWN_STATION_CODES_SQL = """SELECT trim(station_code) AS station_code, CAST(count(*) AS BIGINT) AS rows
FROM weather_rows
WHERE station_code IS NOT NULL AND trim(station_code) <> ''
  AND trim(station_code) NOT IN (SELECT station_code FROM stations)
GROUP BY trim(station_code)"""

READINGS_OUTSIDE_SERVICE_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT c.station_code, c.date, s.opened_on, s.closed_on, CAST(count(*) AS BIGINT) AS rows
FROM clean_rows c JOIN stations s ON c.station_code = s.station_code
WHERE c.date < s.opened_on OR (s.closed_on IS NOT NULL AND c.date > s.closed_on)
GROUP BY c.station_code, c.date, s.opened_on, s.closed_on"""

CITY_NAME_VARIANTS_SQL = """SELECT lower(regexp_replace(station_city, '^\\s+|\\s+$', '', 'g')) AS norm_city,
       CAST(count(DISTINCT station_city) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM weather_rows WHERE station_city IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT station_city) > 1"""

LAKE_KEY_COLLISIONS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT city, date,
       CAST(count(DISTINCT {{'s': state, 'c': station_code, 'l': station_location}}) AS BIGINT) AS stations,
       CAST(count(*) AS BIGINT) AS rows
FROM clean_rows GROUP BY city, date
HAVING count(DISTINCT {{'s': state, 'c': station_code, 'l': station_location}}) > 1"""

STATION_QUALITY_SCORECARD_SQL = f"""WITH {CLEAN_ROWS_CTE},
rejected AS ({QUARANTINE_BAD_ROWS_SQL}),
lines AS (
  SELECT nullif(w.station_code, '') AS station_code, count(*) AS lines,
         count(*) FILTER (WHERE r.reason IS NOT NULL) AS rejected_lines
  FROM weather_rows w LEFT JOIN (SELECT DISTINCT source_file, line_no, reason FROM rejected) r
       ON w.source_file = r.source_file AND w.line_no = r.line_no
  WHERE nullif(w.station_code, '') IS NOT NULL GROUP BY 1),
days AS (
  SELECT station_code, count(*) FILTER (WHERE n > 1) AS resent_days,
         count(*) FILTER (WHERE v > 1) AS conflicting_days
  FROM (SELECT station_code, date, count(*) AS n,
               count(DISTINCT {{'a': avg_temp, 'b': max_temp, 'c': min_temp, 'd': precipitation,
                                'e': wind_speed}}) AS v
        FROM clean_rows WHERE station_code IS NOT NULL GROUP BY station_code, date)
  GROUP BY station_code),
late AS (
  SELECT station_code, avg(CASE WHEN CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)
                                   AS DATE) - date > 1 THEN 1.0 ELSE 0.0 END) AS late_share
  FROM clean_rows WHERE station_code IS NOT NULL GROUP BY station_code)
SELECT l.station_code, CAST(l.lines AS BIGINT) AS lines, CAST(l.rejected_lines AS BIGINT) AS rejected_lines,
       CAST(coalesce(d.resent_days, 0) AS BIGINT) AS resent_days,
       CAST(coalesce(d.conflicting_days, 0) AS BIGINT) AS conflicting_days, t.late_share
FROM lines l LEFT JOIN days d ON l.station_code = d.station_code
     LEFT JOIN late t ON l.station_code = t.station_code"""


# ---------------------------------------------------------------------------
# Jobs


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: listings, declared lines (first listing) and lines received."""
    listed = (tables.csv_deliveries(spark, data_dir).groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("listed_times"),
                   F.min(F.struct("delivered_at", "declared_rows"))["declared_rows"].alias("declared_rows")))
    received = (tables.weather_rows(spark, data_dir).groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("received_rows")))
    j = listed.join(received, "source_file", "full_outer").select(
        "source_file", F.coalesce("listed_times", F.lit(0)).cast("long").alias("listed_times"),
        F.col("declared_rows").cast("long"),
        F.coalesce("received_rows", F.lit(0)).cast("long").alias("received_rows"))
    status = (F.when(F.col("listed_times") == 0, "unlisted")
              .when(F.col("received_rows") == 0, "missing")
              .when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") != F.col("received_rows"), "mismatch")
              .otherwise("ok"))
    return j.withColumn("status", status)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered lines into two tables, accepted and rejected; the rejected with their first reason."""
    accepted, rejected = split_rejected(csv_text(tables.weather_rows(spark, data_dir)))
    warehouse = ParquetWarehouse(scratch_path(spark, "quarantine"))
    warehouse(accepted, "accepted_lines")
    warehouse(rejected, "rejected_lines")
    return warehouse.read(spark, "rejected_lines").select("source_file", "line_no", "reason")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per delivery day and lateness band (delivery date minus observation date)."""
    obs = clean_rows(spark, data_dir)
    delivery = F.try_to_date(F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    lag = F.datediff(F.col("delivery_date"), F.col("date"))
    band = (F.when(lag < 0, "future").when(lag <= 1, "on_time").when(lag <= 7, "late")
            .when(lag <= 60, "very_late").otherwise("backfill"))
    return (obs.select(delivery.alias("delivery_date"), "date")
            .groupBy("delivery_date", band.alias("band")).agg(F.count(F.lit(1)).alias("rows")))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days reported more than once, and whether the reports disagree."""
    obs = clean_rows(spark, data_dir).where(F.col("station_code").isNotNull())
    measures = F.struct("avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed")
    out = (obs.groupBy("station_code", "date")
           .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct(measures).alias("versions"),
                F.max("source_file").alias("latest_file"))
           .where(F.col("reports") > 1))
    return out.select("station_code", "date", "reports", "versions",
                      (F.col("versions") > 1).alias("conflicting"), "latest_file")


def unknown_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed observation station codes that the registry does not know, with line counts."""
    codes = (tables.weather_rows(spark, data_dir)
             .select(F.trim("station_code").alias("station_code"))
             .where(F.col("station_code").isNotNull() & (F.col("station_code") != "")))
    known = tables.stations(spark, data_dir).select("station_code")
    counted = codes.groupBy("station_code").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(known, "station_code", "left_anti")


def readings_outside_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations dated before a station opened or after it closed."""
    obs = clean_rows(spark, data_dir).groupBy("station_code", "date").agg(F.count(F.lit(1)).alias("rows"))
    reg = tables.stations(spark, data_dir).select("station_code", "opened_on", "closed_on")
    outside = (F.col("date") < F.col("opened_on")) | (
        F.col("closed_on").isNotNull() & (F.col("date") > F.col("closed_on")))
    return (obs.join(reg, "station_code").where(outside)
            .select("station_code", "date", "opened_on", "closed_on", "rows"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings that differ only in case or surrounding white space."""
    rows = tables.weather_rows(spark, data_dir).where(F.col("station_city").isNotNull())
    norm = F.lower(F.regexp_replace("station_city", r"^\s+|\s+$", ""))
    return (rows.groupBy(norm.alias("norm_city"))
            .agg(F.count_distinct("station_city").alias("spellings"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("spellings") > 1))


def lake_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, date) lake keys written from several station tuples, so one overwrites another."""
    obs = clean_rows(spark, data_dir)
    station = F.struct("state", "station_code", "station_location")
    return (obs.groupBy("city", "date")
            .agg(F.count_distinct(station).alias("stations"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("stations") > 1))


def lake_vs_csv_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake key: does the current object hold the latest delivered CSV row for its (city, date)?

    status is 'match' (same five measures, nulls equal), 'differs', 'malformed'
    (the current body does not decode), 'missing_in_lake' (the CSV has the key,
    the lake does not) or 'only_in_lake' (a lake key no CSV row produces).
    Keys are compared exactly, as the ingest writes them.
    """
    csv = lake_objects_from_rows(tables.weather_rows(spark, data_dir)).select(
        "object_key", *[F.col(m).alias(f"csv_{m}") for m in BODY_MEASURES])
    current = lake.decode_objects(current_lake(spark, data_dir)).select(
        "object_key", F.col("d.well_formed").alias("well_formed"),
        *[F.col(f"d.{m}").alias(f"lake_{m}") for m in BODY_MEASURES])
    j = csv.withColumn("in_csv", F.lit(True)).join(
        current.withColumn("in_lake", F.lit(True)), "object_key", "full_outer")
    same = None
    for m in BODY_MEASURES:
        term = F.col(f"csv_{m}").eqNullSafe(F.col(f"lake_{m}"))
        same = term if same is None else same & term
    status = (F.when(F.col("in_lake").isNull(), "missing_in_lake")
              .when(F.col("in_csv").isNull(), "only_in_lake")
              .when(~F.col("well_formed"), "malformed")
              .when(same, "match").otherwise("differs"))
    city, date_text = split_key(F.col("object_key"))
    return j.select("object_key", city.alias("city"), fdates.parse_iso_date(date_text).alias("date"),
                    status.alias("status"))


def station_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station code: delivered lines, rejected lines, resent and conflicting days, late share.

    One pass over the typed lines gives the line counts (a line's rejection
    reason comes from the same expressions as the quarantine); station-day
    counts and lateness come from partial aggregates of the clean rows.
    Everything is keyed by station code, so the joins at the end are between
    small per-station tables.
    """
    rows = csv_text(tables.weather_rows(spark, data_dir)).where(F.col("station_code").isNotNull())
    lines = (reject_reasons(rows).groupBy("station_code")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(F.col("reason").isNotNull()).alias("rejected_lines")))
    obs = clean_rows(spark, data_dir).where(F.col("station_code").isNotNull())
    measures = F.struct("avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed")
    days = (obs.groupBy("station_code", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(measures).alias("v"))
            .groupBy("station_code")
            .agg(F.count_if(F.col("n") > 1).alias("resent_days"),
                 F.count_if(F.col("v") > 1).alias("conflicting_days")))
    delivery = F.try_to_date(F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    late = obs.groupBy("station_code").agg(
        F.avg(F.when(F.datediff(delivery, F.col("date")) > 1, 1.0).otherwise(0.0)).alias("late_share"))
    return (lines.join(days, "station_code", "left").join(late, "station_code", "left")
            .select("station_code", "lines", "rejected_lines",
                    F.coalesce("resent_days", F.lit(0)).alias("resent_days"),
                    F.coalesce("conflicting_days", F.lit(0)).alias("conflicting_days"), "late_share"))
