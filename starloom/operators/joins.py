"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many bytes (written as JSON, which is larger than the
# rows in memory) are broadcast to every task. That fits any executor and
# spares a shuffle of the much larger fact.
BROADCAST_MAX_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df`` (a shuffled join).

    The check reads the rows once, so use it on small frames that are already
    materialised (such as dimensions with frozen keys).
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
