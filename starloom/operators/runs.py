"""Runs of consecutive calendar days (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_runs(days: DataFrame, entity: str, date: str, min_days: int = 1,
                         extra: Sequence[Column] = ()) -> DataFrame:
    """Maximal runs of consecutive dates per entity among the given (entity, date) rows.

    ``days`` must hold at most one row per (entity, date). Within an entity,
    ``date - row_number`` is constant along a run of consecutive days, so one
    window and one aggregate find every run. The window is partitioned by
    entity, whose size is bounded by the days in the span.
    """
    w = Window.partitionBy(entity).orderBy(date)
    islands = days.withColumn("__grp", F.date_sub(F.col(date), F.row_number().over(w)))
    runs = islands.groupBy(entity, "__grp").agg(
        F.min(date).alias("start_date"), F.max(date).alias("end_date"),
        F.count(F.lit(1)).alias("days"), *extra)
    return runs.where(F.col("days") >= min_days).drop("__grp")
