"""Keeping the last row per key.

Both operators aggregate with ``max_by`` over an ordering struct, which
combines partially on the map side: a key that holds a large share of the
rows is reduced inside every task before the shuffle, so no task ever holds
all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.schemas import MEASURES


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 cols: Sequence[str] | None = None, superseded: str | None = "superseded") -> DataFrame:
    """One row per key: the row greatest in ``order``, plus how many rows it replaced.

    Rows equal in ``order`` must be copies of each other (for file order,
    the same line delivered twice), so the winner is well defined.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    winner = F.max_by(F.struct(*cols), F.struct(*[F.col(o) if isinstance(o, str) else o for o in order]))
    aggs = [winner.alias("__w")]
    if superseded:
        aggs.append((F.count(F.lit(1)) - 1).alias(superseded))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in cols],
                      *([superseded] if superseded else []))


def latest_per_station_day(obs: DataFrame) -> DataFrame:
    """One observation per (station_code, date) with a station code, latest line winning."""
    keyed = obs.where(F.col("station_code").isNotNull())
    return last_per_key(keyed, ["station_code", "date"], ["source_file", "line_no"],
                        cols=["city", "state", *MEASURES], superseded=None)
