"""Climate analytics over deduplicated station-days.

Most reports read ``station_days``: one observation per (station_code, date),
the latest delivered line winning. Per-station windows are safe at any scale
because a station has at most one row per calendar day, so a window
partition is bounded by the length of the observation span, not by the data
volume. Reports keyed by city or province (where one key may hold a large
share of rows) use partial aggregation or multi-level top-k instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_parts, weekday_name
from starloom.operators.runs import consecutive_day_runs
from starloom.operators.topk import top_k_per_group
from starloom.plans.cleaning import CLEAN_ROWS_CTE
from starloom.plans.inputs import clean_rows, station_days
from starloom.sources import tables

# Observation span the station coverage report measures against.
COVERAGE_SPAN = ("2019-01-01", "2021-12-31")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

STATION_DAYS_CTE = CLEAN_ROWS_CTE + """,
station_days AS (
  SELECT station_code, date, city, state, avg_temp, max_temp, min_temp, precipitation, wind_speed
  FROM (SELECT *, row_number() OVER (PARTITION BY station_code, date
                                     ORDER BY source_file DESC, line_no DESC) AS rn
        FROM clean_rows WHERE station_code IS NOT NULL)
  WHERE rn = 1)"""

LATEST_OBSERVATION_PER_STATION_DAY_SQL = f"""WITH {STATION_DAYS_CTE}
SELECT * FROM station_days"""

DAILY_CITY_SUMMARY_SQL = f"""WITH {STATION_DAYS_CTE}
SELECT city, date, CAST(count(*) AS BIGINT) AS stations, avg(avg_temp) AS avg_temp,
       max(max_temp) AS max_temp, min(min_temp) AS min_temp, sum(precipitation) AS precipitation
FROM station_days GROUP BY city, date"""

MONTHLY_STATION_CLIMATE_SQL = f"""WITH {STATION_DAYS_CTE}
SELECT station_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS days, avg(avg_temp) AS mean_avg_temp,
       CAST(count(*) FILTER (WHERE precipitation > 0) AS BIGINT) AS wet_days,
       coalesce(sum(precipitation), 0.0) AS total_precipitation, max(wind_speed) AS max_wind
FROM station_days GROUP BY station_code, year(date), month(date)"""

ROLLING_7DAY_TEMPERATURE_SQL = f"""WITH {STATION_DAYS_CTE}
SELECT station_code, date, avg_temp,
       avg(avg_temp) OVER w AS mean_7d, CAST(count(avg_temp) OVER w AS BIGINT) AS n_7d
FROM station_days
WINDOW w AS (PARTITION BY station_code ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

TEMPERATURE_ANOMALY_SQL = f"""WITH {STATION_DAYS_CTE},
t AS (SELECT station_code, date, avg_temp,
             avg(avg_temp) OVER (PARTITION BY station_code, month(date)) AS normal
      FROM station_days WHERE avg_temp IS NOT NULL)
SELECT station_code, date, avg_temp, normal, avg_temp - normal AS anomaly FROM t"""

HOTTEST_DAYS_PER_PROVINCE_SQL = f"""WITH {STATION_DAYS_CTE},
r AS (SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY max_temp DESC, date ASC,
                         station_code ASC) AS INTEGER) AS rank, station_code, date, max_temp
      FROM station_days WHERE state IS NOT NULL AND max_temp IS NOT NULL)
SELECT * FROM r WHERE rank <= 5"""

DRY_SPELLS_SQL = f"""WITH {STATION_DAYS_CTE},
d AS (SELECT station_code, date,
             date - CAST(row_number() OVER (PARTITION BY station_code ORDER BY date) AS INTEGER) AS grp
      FROM station_days WHERE precipitation = 0)
SELECT station_code, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS BIGINT) AS days
FROM d GROUP BY station_code, grp HAVING count(*) >= 3"""

HEAT_WAVE_RUNS_SQL = f"""WITH {STATION_DAYS_CTE},
d AS (SELECT station_code, date, max_temp,
             date - CAST(row_number() OVER (PARTITION BY station_code ORDER BY date) AS INTEGER) AS grp
      FROM station_days WHERE max_temp >= 90)
SELECT station_code, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS BIGINT) AS days,
       max(max_temp) AS peak_max_temp
FROM d GROUP BY station_code, grp HAVING count(*) >= 3"""

PRECIPITATION_ROLLUP_SQL = f"""WITH {STATION_DAYS_CTE},
j AS (SELECT s.country, o.state, o.station_code, CAST(year(o.date) AS INTEGER) AS year, o.precipitation
      FROM station_days o JOIN stations s ON o.station_code = s.station_code)
SELECT CASE WHEN grouping(station_code) = 0 THEN 'station'
            WHEN grouping(state) = 0 THEN 'province'
            WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS level,
       country, state, station_code, year,
       sum(precipitation) AS total_precipitation, CAST(count(*) AS BIGINT) AS rows
FROM j
GROUP BY GROUPING SETS ((country, state, station_code, year), (country, state, year), (country, year), (year))"""

STATION_COVERAGE_SQL = f"""WITH {CLEAN_ROWS_CTE},
s AS (SELECT station_code,
             greatest(DATE '{COVERAGE_SPAN[0]}', opened_on) AS lo,
             least(DATE '{COVERAGE_SPAN[1]}', coalesce(closed_on, DATE '{COVERAGE_SPAN[1]}')) AS hi
      FROM stations),
r AS (SELECT s.station_code, count(DISTINCT c.date) AS n
      FROM s JOIN clean_rows c ON c.station_code = s.station_code AND c.date BETWEEN s.lo AND s.hi
      GROUP BY s.station_code)
SELECT s.station_code, CAST(greatest(0, s.hi - s.lo + 1) AS BIGINT) AS expected_days,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reported_days,
       CASE WHEN greatest(0, s.hi - s.lo + 1) > 0
            THEN coalesce(r.n, 0) / greatest(0, s.hi - s.lo + 1) END AS coverage
FROM s LEFT JOIN r ON s.station_code = r.station_code"""

FULL_CALENDAR_DIM_DATE_SQL = f"""WITH {CLEAN_ROWS_CTE},
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM clean_rows),
seen AS (SELECT DISTINCT date FROM clean_rows)
SELECT d.date, CAST(row_number() OVER (ORDER BY d.date) - 1 AS BIGINT) AS date_id,
       CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
       CAST(day(d.date) AS INTEGER) AS day, strftime(d.date, '%a') AS weekday,
       s.date IS NOT NULL AS observed
FROM days d LEFT JOIN seen s ON d.date = s.date"""


PROVINCE_DAILY_EXTREMES_SQL = f"""WITH {STATION_DAYS_CTE},
p AS (SELECT * FROM station_days WHERE state IS NOT NULL),
hot AS (SELECT state, date, station_code, max_temp, row_number() OVER (PARTITION BY state, date
               ORDER BY max_temp DESC, station_code) AS r FROM p WHERE max_temp IS NOT NULL),
cold AS (SELECT state, date, station_code, min_temp, row_number() OVER (PARTITION BY state, date
                ORDER BY min_temp ASC, station_code) AS r FROM p WHERE min_temp IS NOT NULL),
n AS (SELECT state, date, CAST(count(*) AS BIGINT) AS stations FROM p GROUP BY state, date)
SELECT n.state, n.date, n.stations, h.station_code AS hottest_station, h.max_temp,
       c.station_code AS coldest_station, c.min_temp
FROM n LEFT JOIN hot h ON n.state = h.state AND n.date = h.date AND h.r = 1
       LEFT JOIN cold c ON n.state = c.state AND n.date = c.date AND c.r = 1"""


# ---------------------------------------------------------------------------
# Jobs


def latest_observation_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per (station_code, date), the latest delivered line winning."""
    return station_days(spark, data_dir)


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: reporting stations, mean, highest and lowest temperature, total rain."""
    return (station_days(spark, data_dir).groupBy("city", "date")
            .agg(F.count(F.lit(1)).alias("stations"), F.avg("avg_temp").alias("avg_temp"),
                 F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
                 F.sum("precipitation").alias("precipitation")))


def monthly_station_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: days, mean temperature, wet days, total rain, strongest wind."""
    days = station_days(spark, data_dir)
    year, month, _ = calendar_parts(F.col("date"))
    return (days.groupBy("station_code", year.alias("year"), month.alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("avg_temp").alias("mean_avg_temp"),
                 F.count_if(F.col("precipitation") > 0).alias("wet_days"),
                 F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("total_precipitation"),
                 F.max("wind_speed").alias("max_wind")))


def rolling_7day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean of avg_temp per station (missing days simply absent)."""
    days = station_days(spark, data_dir)
    w = (Window.partitionBy("station_code").orderBy(F.unix_date("date")).rangeBetween(-6, 0))
    return days.select("station_code", "date", "avg_temp",
                       F.avg("avg_temp").over(w).alias("mean_7d"),
                       F.count("avg_temp").over(w).alias("n_7d"))


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure of each day's avg_temp from the station's mean for that calendar month."""
    days = station_days(spark, data_dir).where(F.col("avg_temp").isNotNull())
    normal = F.avg("avg_temp").over(Window.partitionBy("station_code", F.month("date")))
    return (days.select("station_code", "date", "avg_temp", normal.alias("normal"))
            .withColumn("anomaly", F.col("avg_temp") - F.col("normal")))


def hottest_days_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five station-days per province by max_temp (then date, then station)."""
    days = station_days(spark, data_dir).where(
        F.col("state").isNotNull() & F.col("max_temp").isNotNull())
    order = [F.col("max_temp").desc(), F.col("date").asc(), F.col("station_code").asc()]
    ranked = top_k_per_group(days.select("state", "station_code", "date", "max_temp"),
                             group="state", order=order, k=5, rank_col="rank",
                             local_group=["state", "station_code"])
    return ranked.select("state", F.col("rank").cast("int").alias("rank"),
                         "station_code", "date", "max_temp")


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three consecutive reported dry days (precipitation exactly 0) per station."""
    days = station_days(spark, data_dir).where(F.col("precipitation") == 0)
    runs = consecutive_day_runs(days, "station_code", "date", min_days=3)
    return runs.select("station_code", "start_date", "end_date", "days")


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three consecutive days with max_temp >= 90 per station, with the peak."""
    days = station_days(spark, data_dir).where(F.col("max_temp") >= 90)
    runs = consecutive_day_runs(days, "station_code", "date", min_days=3,
                                extra=[F.max("max_temp").alias("peak_max_temp")])
    return runs.select("station_code", "start_date", "end_date", "days", "peak_max_temp")


def precipitation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rain by station, province, country and overall, as grouping sets."""
    days = station_days(spark, data_dir)
    registry = tables.stations(spark, data_dir).select("station_code", "country")
    joined = days.join(registry, "station_code").select(
        "country", "state", "station_code", F.year("date").alias("year"), "precipitation")
    sets = [["country", "state", "station_code", "year"], ["country", "state", "year"],
            ["country", "year"], ["year"]]
    level = (F.when(F.grouping("station_code") == 0, "station")
             .when(F.grouping("state") == 0, "province")
             .when(F.grouping("country") == 0, "country").otherwise("all"))
    out = joined.groupingSets(sets, "country", "state", "station_code", "year").agg(
        F.sum("precipitation").alias("total_precipitation"), F.count(F.lit(1)).alias("rows"),
        level.alias("level"))
    return out.select("level", "country", "state", "station_code", "year", "total_precipitation", "rows")


def station_coverage(spark: SparkSession, data_dir: str, span=COVERAGE_SPAN) -> DataFrame:
    """Share of in-service days within the span on which each registry station reported."""
    lo_span, hi_span = F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date")
    reg = tables.stations(spark, data_dir).select(
        "station_code",
        F.greatest(lo_span, F.col("opened_on")).alias("lo"),
        F.least(hi_span, F.coalesce(F.col("closed_on"), hi_span)).alias("hi"))
    reported = clean_rows(spark, data_dir).select("station_code", "date").distinct()
    inside = (reported.join(reg, "station_code")
              .where(F.col("date").between(F.col("lo"), F.col("hi")))
              .groupBy("station_code").agg(F.count(F.lit(1)).alias("reported_days")))
    expected = F.greatest(F.lit(0), F.datediff("hi", "lo") + 1).cast("long")
    out = (reg.join(inside, "station_code", "left")
           .select("station_code", expected.alias("expected_days"),
                   F.coalesce("reported_days", F.lit(0)).cast("long").alias("reported_days")))
    return out.withColumn("coverage", F.when(F.col("expected_days") > 0,
                                             F.col("reported_days") / F.col("expected_days")))


def full_calendar_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day between the first and last observed date, flagged when observed.

    The day range is generated from one row holding the bounds; its size is
    the number of days in the span, independent of the data volume.
    """
    seen = clean_rows(spark, data_dir).select("date").distinct()
    bounds = seen.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("date"),
                    F.col("lo")))
    days = days.withColumn("date_id", F.datediff("date", "lo").cast("long")).drop("lo")
    year, month, day = calendar_parts(F.col("date"))
    flagged = days.join(seen.withColumn("observed", F.lit(True)), "date", "left")
    return flagged.select("date", "date_id", year.alias("year"), month.alias("month"),
                          day.alias("day"), weekday_name(F.col("date")).alias("weekday"),
                          F.coalesce("observed", F.lit(False)).alias("observed"))


def approx_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per date (HyperLogLog++, about 1% error)."""
    obs = clean_rows(spark, data_dir).where(F.col("station_code").isNotNull())
    return obs.groupBy("date").agg(F.approx_count_distinct("station_code", 0.01).alias("stations"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of avg_temp per city (values that occur)."""
    obs = clean_rows(spark, data_dir).where(F.col("avg_temp").isNotNull())
    q = F.percentile_approx("avg_temp", [0.5, 0.95], 10000)
    return obs.groupBy("city").agg(q.alias("q")).select(
        "city", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_city_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct (city, date) keys, i.e. lake objects an ingest would write."""
    obs = clean_rows(spark, data_dir)
    return obs.agg(F.approx_count_distinct(F.struct("city", "date"), 0.005).alias("keys"))


def province_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and day: reporting stations, the hottest and the coldest reading and their stations.

    Ties go to the smaller station code. ``min_by`` over an ordering struct
    combines on the map side, so a province with many stations is reduced
    before the shuffle.
    """
    days = station_days(spark, data_dir).where(F.col("state").isNotNull())
    hot_order = F.when(F.col("max_temp").isNotNull(), F.struct((-F.col("max_temp")).alias("t"), "station_code"))
    cold_order = F.when(F.col("min_temp").isNotNull(), F.struct(F.col("min_temp").alias("t"), "station_code"))
    out = days.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.min_by(F.struct("station_code", "max_temp"), hot_order).alias("hot"),
        F.min_by(F.struct("station_code", "min_temp"), cold_order).alias("cold"))
    return out.select("state", "date", "stations",
                      F.col("hot.station_code").alias("hottest_station"), F.col("hot.max_temp").alias("max_temp"),
                      F.col("cold.station_code").alias("coldest_station"), F.col("cold.min_temp").alias("min_temp"))
