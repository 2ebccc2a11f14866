"""Compare all members of large groups in tasks of bounded size.

A group is cut into chunks of about ``size`` members, and each pair of chunks
becomes a tile: a task's worth of comparisons. What a tile finds is handed on
as a few links per member, never as all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_tiles(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """``members`` once per tile they belong to, with ``row`` and ``col`` (the tile) and ``chunk``.

    ``row <= chunk or chunk = col``: a member stands for the tile's row chunk,
    its column chunk, or both where ``row = col``.
    """
    chunks = members.groupBy(group).agg(F.ceil(F.count("*") / F.lit(size)).cast("int").alias("chunks"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return (members.join(chunks, group)
            .withColumn("chunk", F.pmod(F.xxhash64(member, F.lit(size)), "chunks").cast("int"))
            .withColumn("other", other)
            .withColumn("row", F.least("chunk", "other")).withColumn("col", F.greatest("chunk", "other"))
            .drop("chunks", "other"))


def star_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, root) that connect what the symmetric matrix ``near`` connects, one per member."""
    label = np.arange(len(near))
    linked = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(linked, linked)]
    own = np.arange(len(linked))
    while len(linked):
        least = np.minimum(np.where(near, own[None, :], len(linked)).min(axis=1), own)
        least = least[least]
        if (least == own).all():
            break
        own = least
    label[linked] = linked[own]
    moved = np.flatnonzero(label != np.arange(len(label)))
    return moved, label[moved]
