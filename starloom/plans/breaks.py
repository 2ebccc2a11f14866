"""Sudden jumps in a station's temperatures against all other stations.

The standard normal homogeneity test for one break: monthly departures from the
other stations' mean are standardised, and the test compares the mean before and
after every possible break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.analytics import TEMPERATURE_ANOMALY_SQL, temperature_anomaly

LEAST_MONTHS = 3
# Statistics that differ by less than rounding errors count as ties.
DIGITS = 9

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

FIND_STATION_BREAKS_SQL = f"""WITH m AS (
  SELECT station_code, CAST(date_trunc('month', date) AS DATE) AS month, avg(anomaly) AS m
  FROM ({TEMPERATURE_ANOMALY_SQL}) GROUP BY ALL),
d AS (SELECT a.station_code, a.month, a.m - avg(b.m) AS d
      FROM m a JOIN m b ON a.month = b.month AND a.station_code <> b.station_code GROUP BY a.station_code, a.month, a.m),
z AS (SELECT *, (d - avg(d) OVER s) / stddev_samp(d) OVER s AS z, count(*) OVER s AS n, row_number() OVER (s ORDER BY month) AS i
      FROM d WINDOW s AS (PARTITION BY station_code) QUALIFY n >= {LEAST_MONTHS} AND stddev_samp(d) OVER s > 1e-9),
t AS (SELECT a.station_code, a.n, a.i AS k,
             a.i * pow(avg(b.z) FILTER (b.i <= a.i), 2) + (a.n - a.i) * pow(avg(b.z) FILTER (b.i > a.i), 2) AS t,
             avg(b.d) FILTER (b.i > a.i) - avg(b.d) FILTER (b.i <= a.i) AS shift,
             min(b.month) FILTER (b.i > a.i) AS break_month
      FROM z a JOIN z b ON a.station_code = b.station_code WHERE a.i < a.n GROUP BY a.station_code, a.n, a.i)
SELECT station_code, n AS months, break_month, t AS statistic, shift FROM t
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY round(t, {DIGITS}) DESC, k) = 1"""


def station_breaks(anomalies: DataFrame, least_months: int = LEAST_MONTHS) -> DataFrame:
    """The most likely break of each station in daily ``station_code, date, anomaly``.

    Other stations' means come from one sum per month, and the means before and
    after each month from running sums; windows hold a station's months. Months
    without another station are left out, stations with fewer than
    ``least_months`` months or constant differences too.
    """
    monthly = anomalies.groupBy("station_code", F.trunc("date", "month").alias("month")).agg(F.avg("anomaly").alias("m"))
    months = monthly.groupBy("month").agg(F.sum("m").alias("total"), F.count("m").alias("stations")).where("stations > 1")
    differences = monthly.join(months, "month").select(
        "station_code", "month", (F.col("m") - (F.col("total") - F.col("m")) / (F.col("stations") - 1)).alias("d"))

    station = Window.partitionBy("station_code")
    so_far = station.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    summed = differences.select(
        "station_code", F.lead("month").over(station.orderBy("month")).alias("break_month"),
        F.count("d").over(station).alias("n"), F.avg("d").over(station).alias("mean"),
        F.stddev_samp("d").over(station).alias("spread"), F.sum("d").over(station).alias("sum"),
        F.count("d").over(so_far).alias("k"), F.sum("d").over(so_far).alias("before"))
    before = F.col("before") / F.col("k")
    after = (F.col("sum") - F.col("before")) / (F.col("n") - F.col("k"))
    statistic = (F.col("k") * F.pow((before - F.col("mean")) / F.col("spread"), 2)
                 + (F.col("n") - F.col("k")) * F.pow((after - F.col("mean")) / F.col("spread"), 2))
    candidates = summed.where((F.col("n") >= least_months) & (F.col("spread") > 1e-9) & (F.col("k") < F.col("n"))).select(
        "station_code", F.col("n").alias("months"), "break_month", statistic.alias("statistic"), (after - before).alias("shift"), "k")
    best = F.max_by(F.struct("months", "break_month", "statistic", "shift"), F.struct(F.round("statistic", DIGITS), -F.col("k")))
    return candidates.groupBy("station_code").agg(best.alias("b")).select("station_code", "b.*")


def find_station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month from which each station's temperatures differ most from the other stations', and by how much."""
    return station_breaks(temperature_anomaly(spark, data_dir))
