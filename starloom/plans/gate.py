"""Check delivered files before they are loaded, and keep back those that look wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.clean import typed_csv_observations
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import freeze
from starloom.plans.cleaning import CLEAN_ROWS_CTE
from starloom.plans.incremental import BatchLog, first_listings
from starloom.session import scratch_path
from starloom.sources import tables

# A figure is compared with those of this many files before it, and is unusual when it lies
# further outside their quartiles than this many times the distance between these.
FILES_BEFORE = 30
FENCE = 3.0
ROUNDING = 1e-9
FIGURES = ("lines", "missing_share", "mean_temp")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_UNUSUAL_SQL = " ".join(
    f"""WHEN n > {FILES_BEFORE} AND ({f} < quantile_cont({f}, 0.25) OVER before - {FENCE} * (quantile_cont({f}, 0.75) OVER before
      - quantile_cont({f}, 0.25) OVER before) - {ROUNDING} OR {f} > quantile_cont({f}, 0.75) OVER before
      + {FENCE} * (quantile_cont({f}, 0.75) OVER before - quantile_cont({f}, 0.25) OVER before) + {ROUNDING}) THEN '{f}'"""
    for f in FIGURES)
HOLD_UNUSUAL_DELIVERIES_SQL = f"""WITH {CLEAN_ROWS_CTE},
listing AS (SELECT source_file, min(delivered_at) AS delivered_at FROM csv_deliveries GROUP BY source_file),
delivered AS (SELECT source_file, count(*) AS lines FROM weather_rows GROUP BY source_file),
sound AS (SELECT source_file, count(avg_temp) AS measured, avg(avg_temp) AS mean_temp FROM clean_rows GROUP BY source_file),
files AS (SELECT d.source_file, l.delivered_at, d.lines, 1 - coalesce(measured, 0) / d.lines AS missing_share, mean_temp,
                 regexp_extract(d.source_file, '[^/]*$') AS feed
          FROM delivered d JOIN listing l ON d.source_file = l.source_file LEFT JOIN sound s ON d.source_file = s.source_file),
placed AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY delivered_at, source_file) AS n FROM files)
SELECT source_file, lines, missing_share, mean_temp, CASE {_UNUSUAL_SQL} END AS reason
FROM placed WINDOW before AS (PARTITION BY feed ORDER BY delivered_at, source_file ROWS BETWEEN {FILES_BEFORE} PRECEDING AND 1 PRECEDING)"""


def file_figures(rows: DataFrame) -> DataFrame:
    """Per ``source_file``: its lines, the share of them without a usable temperature, and the mean temperature."""
    complete = F.col("city").isNotNull() & F.col("date").isNotNull()
    temp = F.when(complete, F.col("avg_temp"))
    return typed_csv_observations(rows).groupBy("source_file").agg(
        F.count("*").alias("lines"), (1 - F.count(temp) / F.count("*")).alias("missing_share"), F.avg(temp).alias("mean_temp"))


def check_files(figures: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``figures`` of the listed files with ``reason``: the first figure unlike those of the files before it, or null.

    A feed is all files of one name, whatever their folder. Its files are looked
    at in delivery order; those held back count as files before, too, so that a
    lasting change is accepted after a while. The window holds one row per file.
    """
    order = Window.partitionBy("__feed").orderBy("delivered_at", "source_file")
    before = order.rowsBetween(-FILES_BEFORE, -1)

    def unusual(name: str) -> Column:
        low, high = F.col(f"__{name}")[0], F.col(f"__{name}")[1]
        reach = FENCE * (high - low)
        return (F.col(name) < low - reach - ROUNDING) | (F.col(name) > high + reach + ROUNDING)

    placed = (figures.join(first_listings(deliveries), "source_file")
              .withColumn("__feed", F.substring_index("source_file", "/", -1))
              .withColumns({"__n": F.row_number().over(order)}
                           | {f"__{name}": F.percentile(name, F.array(F.lit(0.25), F.lit(0.75))).over(before) for name in FIGURES}))
    reason = F.coalesce(*[F.when((F.col("__n") > FILES_BEFORE) & unusual(name), name) for name in FIGURES])
    return placed.select("source_file", *FIGURES, reason.alias("reason"))


def hold_back(rows: DataFrame, checked: DataFrame, root: str) -> None:
    """Store the lines of checked files under ``root``, those of files with a ``reason`` apart from the others.

    Each part is written by itself: one write into both folders would sort the lines in every task's memory.
    """
    for held, files in (("false", checked.where("reason IS NULL")), ("true", checked.where("reason IS NOT NULL"))):
        lines = rows.join(broadcast_if_small(files.select("source_file")), "source_file")
        lines.write.mode("overwrite").parquet(f"{root}/lines/held={held}")


def release(files: DataFrame, root: str) -> None:
    """Pass on held files (``source_file``) after all; releasing a file twice changes nothing."""
    log = BatchLog(f"{root}/released")
    log.record(files, log.next_batch(files.sparkSession))


def passed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that may be loaded: those of files never held, and of files released since."""
    lines = spark.read.parquet(f"{root}/lines").withColumn("held", F.col("held").cast("boolean"))  # folder names are text
    good, held = lines.where("NOT held").drop("held"), lines.where("held").drop("held")
    released = BatchLog(f"{root}/released").done(spark)
    return good if released is None else good.unionByName(held.join(released.select("source_file"), "source_file", "left_semi"))


def hold_unusual_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file with its figures and, if it is held back, the reason."""
    rows = tables.weather_rows(spark, data_dir)
    checked = freeze(check_files(file_figures(rows), tables.csv_deliveries(spark, data_dir)), "checked-files")
    hold_back(rows, checked, scratch_path(spark, "delivery-gate"))
    return checked
