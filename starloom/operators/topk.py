"""Top-k rows per group without gathering a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    rank_col: str = "rank", local_group: Sequence[str] | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k.

    Candidates are cut in stages: first within ``local_group`` (a finer key
    such as the station), then within salted sub-groups, and only the
    survivors (at most ``k * salt_buckets`` per group) meet in the final
    window. A group holding most of the rows therefore never sits in a single
    task with all of its rows.
    """
    cur = df
    if local_group:
        w = Window.partitionBy(*local_group).orderBy(*order)
        cur = cur.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")
    salt = F.pmod(F.xxhash64(*[c for c in cur.columns if c != group]), F.lit(salt_buckets))
    w_salt = Window.partitionBy(group, "__salt").orderBy(*order)
    cur = (cur.withColumn("__salt", salt)
           .withColumn("__r", F.row_number().over(w_salt)).where(F.col("__r") <= k)
           .drop("__r", "__salt"))
    w_final = Window.partitionBy(group).orderBy(*order)
    return cur.withColumn(rank_col, F.row_number().over(w_final)).where(F.col(rank_col) <= k)
