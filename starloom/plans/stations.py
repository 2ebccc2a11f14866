"""Station registry jobs: physical sites behind registry codes, and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.geo import pairs_within
from starloom.plans.analytics import COVERAGE_SPAN
from starloom.plans.cleaning import CLEAN_ROWS_CTE
from starloom.plans.inputs import clean_rows
from starloom.sources import tables

# Codes within this distance in the same city are one physical site.
SITE_RADIUS_KM = 1.0

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): all pairs inside a city, closed with a recursive query.

STATION_SITE_GROUPS_SQL = """WITH RECURSIVE
s AS (SELECT station_code, lower(trim(city)) AS nc, radians(latitude) AS la, radians(longitude) AS lo
      FROM stations),
e AS (SELECT a.station_code AS u, b.station_code AS v
      FROM s a JOIN s b ON a.nc = b.nc AND a.station_code <> b.station_code
      WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
            + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) <= 1.0),
r(station_code, reach) AS (
  SELECT station_code, station_code FROM s
  UNION SELECT r.station_code, e.v FROM r JOIN e ON r.reach = e.u),
g AS (SELECT station_code, min(reach) AS site_id FROM r GROUP BY station_code)
SELECT station_code, site_id, CAST(count(*) OVER (PARTITION BY site_id) AS BIGINT) AS group_size FROM g"""


def site_groups(registry: DataFrame, radius_km: float = SITE_RADIUS_KM) -> DataFrame:
    """station_code, site_id (least code of its group) and group_size.

    Two codes link when their cities match after trimming and lower-casing
    and they lie within ``radius_km``; groups are the connected components.
    """
    points = registry.select("station_code", F.lower(F.trim("city")).alias("norm_city"),
                             "latitude", "longitude")
    links = pairs_within(points, "station_code", "latitude", "longitude", radius_km, block=["norm_city"])
    labels = connected_components(points.select(F.col("station_code").alias("node")), links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("station_code"), F.col("label").alias("site_id"), "group_size")


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry codes grouped into physical sites (same city, within 1 km, transitively)."""
    return site_groups(tables.stations(spark, data_dir))


# ---------------------------------------------------------------------------
# Reporting gaps

STATION_REPORTING_GAPS_SQL = f"""WITH {CLEAN_ROWS_CTE},
s AS (SELECT station_code,
             greatest(DATE '{COVERAGE_SPAN[0]}', opened_on) AS lo,
             least(DATE '{COVERAGE_SPAN[1]}', coalesce(closed_on, DATE '{COVERAGE_SPAN[1]}')) AS hi
      FROM stations),
marks AS (
  SELECT DISTINCT c.station_code, c.date AS d FROM clean_rows c JOIN s ON c.station_code = s.station_code
  WHERE c.date BETWEEN s.lo AND s.hi
  UNION ALL SELECT station_code, lo - 1 FROM s WHERE lo <= hi
  UNION ALL SELECT station_code, hi + 1 FROM s WHERE lo <= hi),
seq AS (SELECT station_code, d, lag(d) OVER (PARTITION BY station_code ORDER BY d) AS prev FROM marks)
SELECT station_code, CAST(prev + 1 AS DATE) AS gap_start, CAST(d - 1 AS DATE) AS gap_end,
       CAST(d - prev - 1 AS BIGINT) AS days
FROM seq WHERE d - prev > 1"""


def reporting_gaps(reported: DataFrame, registry: DataFrame, span=COVERAGE_SPAN) -> DataFrame:
    """Runs of consecutive unreported days inside each station's service period and the span.

    Each station's period is bracketed by two sentinel days (the day before
    it starts and the day after it ends), so leading and trailing gaps and
    stations that never reported come out of the same lag over reported
    days. The window is per station and bounded by the days in the span.
    """
    lo_span, hi_span = F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date")
    period = registry.select(
        "station_code", F.greatest(lo_span, F.col("opened_on")).alias("lo"),
        F.least(hi_span, F.coalesce(F.col("closed_on"), hi_span)).alias("hi")).where(F.col("lo") <= F.col("hi"))
    inside = (reported.select("station_code", F.col("date").alias("d")).distinct()
              .join(period, "station_code").where(F.col("d").between(F.col("lo"), F.col("hi")))
              .select("station_code", "d"))
    marks = inside.unionByName(period.select("station_code", F.date_sub("lo", 1).alias("d"))).unionByName(
        period.select("station_code", F.date_add("hi", 1).alias("d")))
    prev = F.lag("d").over(Window.partitionBy("station_code").orderBy("d"))
    seq = marks.select("station_code", "d", prev.alias("prev"))
    gap = F.datediff("d", "prev") - 1
    return seq.where(gap > 0).select("station_code", F.date_add("prev", 1).alias("gap_start"),
                                     F.date_sub("d", 1).alias("gap_end"), gap.cast("long").alias("days"))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages: runs of unreported days inside each station's service period."""
    return reporting_gaps(clean_rows(spark, data_dir), tables.stations(spark, data_dir))
