"""Surrogate keys.

``dense_index`` numbers rows 0..n-1 in a total order without funnelling the
rows through one task (a window with ``orderBy`` and no ``partitionBy`` runs
in a single partition). Rows are range-partitioned on the order, sorted
inside each partition and given their position there; the positions are
frozen by writing the rows as a Parquet table under the shared checkpoint
folder, so that the per-partition counts and the rows always agree, even
when an executor is lost and work is recomputed. Counting reads a single
column of that table, and the only data that crosses to one place is one
count per partition.

``unique_key`` gives unique, unordered 64-bit keys and freezes them the same
way, so that a dimension and the fact that looks it up see the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import scratch_path

_PART = "__part"
_POS = "__pos"


def _order_columns(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def freeze(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Values computed by nondeterministic expressions (row positions, ids) are
    fixed from then on, and the lineage is cut.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dense_index(df: DataFrame, order: Sequence[str | Column], name: str,
                tiebreak: Sequence[str] = (), partitions: int | None = None,
                drop_tiebreak: bool = True) -> DataFrame:
    """Add ``name`` = 0..n-1 by ``order`` (ascending, nulls first unless a Column says otherwise).

    ``tiebreak`` columns extend the order so that range partitioning can split
    runs of equal keys (a hot key never lands in a single task) and so that
    recomputation reproduces the same numbering; they are dropped afterwards
    unless ``drop_tiebreak`` is false. Rows equal in every order and tiebreak
    column get consecutive numbers in an unspecified order.
    """
    sort_cols = _order_columns([*order, *tiebreak])
    part = F.spark_partition_id().cast("long")
    # Without an explicit count, adaptive execution merges neighbouring small
    # ranges (order is kept), so a small dimension becomes one partition while
    # a large fact keeps many. Positions are taken after that merge.
    ranged = (df.repartitionByRange(partitions, *sort_cols) if partitions
              else df.repartitionByRange(*sort_cols))
    positioned = (ranged.sortWithinPartitions(*sort_cols)
                  .withColumn(_PART, part)
                  .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(part, 33)))
    positioned = freeze(positioned, "dense-index")
    sizes = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, so a global window is fine here.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    out = (positioned.join(F.broadcast(offsets), _PART)
           .withColumn(name, F.col("__offset") + F.col(_POS))
           .drop(_PART, _POS, "__offset"))
    if drop_tiebreak:
        out = out.drop(*tiebreak)
    return out


def unique_key(df: DataFrame, name: str) -> DataFrame:
    """Add a unique, non-null 64-bit key with gaps and no defined order, frozen once given."""
    return freeze(df.withColumn(name, F.monotonically_increasing_id()), "unique-key")
