"""What was known when: reports of a station-day with the period in which they were the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.clean import clean_csv_observations
from starloom.operators.joins import broadcast_if_small
from starloom.plans.incremental import LISTED_ROWS_CTE, first_listings
from starloom.schemas import MEASURES
from starloom.sources import tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

OBSERVATION_HISTORY_SQL = f"""WITH {LISTED_ROWS_CTE},
v AS (SELECT *, {{'a': avg_temp, 'b': max_temp, 'c': min_temp, 'd': precipitation, 'e': wind_speed}} AS m
      FROM listed_rows WHERE station_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_code, date, delivered_at ORDER BY source_file DESC, line_no DESC) = 1),
c AS (SELECT * FROM v WINDOW w AS (PARTITION BY station_code, date ORDER BY delivered_at)
      QUALIFY row_number() OVER w = 1 OR m IS DISTINCT FROM lag(m) OVER w)
SELECT station_code, date, delivered_at AS known_from,
       lead(delivered_at) OVER (PARTITION BY station_code, date ORDER BY delivered_at) AS known_until,
       avg_temp, max_temp, min_temp, precipitation, wind_speed
FROM c"""


def known_periods(obs: DataFrame) -> DataFrame:
    """Periods in which a station-day's latest report kept the same measures.

    ``obs`` has ``delivered_at``, ``source_file`` and ``line_no``. Reports that became
    known at one moment are reduced to the last of them before anything is
    sorted, so a window holds one row per moment at which a station-day was reported.
    """
    keys = ["station_code", "date"]
    latest = F.max_by(F.struct(*MEASURES), F.struct("source_file", "line_no")).alias("m")
    known = obs.where("station_code IS NOT NULL").groupBy(*keys, "delivered_at").agg(latest)
    order = Window.partitionBy(*keys).orderBy("delivered_at")
    changes = (known.withColumn("first", F.row_number().over(order) == 1).withColumn("before", F.lag("m").over(order))
               .where(F.col("first") | ~F.col("m").eqNullSafe(F.col("before"))))
    return changes.select(*keys, F.col("delivered_at").alias("known_from"),
                          F.lead("delivered_at").over(order).alias("known_until"), "m.*")


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every station-day's measures, with the period in which it was the latest known."""
    listing = broadcast_if_small(first_listings(tables.csv_deliveries(spark, data_dir)))
    rows = tables.weather_rows(spark, data_dir).join(listing, "source_file")
    return known_periods(clean_csv_observations(rows, keep=["source_file", "line_no", "delivered_at"]))
