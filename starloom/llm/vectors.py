"""Vector columns as numpy arrays, and structured random rotations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """(rows with a finite, non-zero vector of the usual length, that length).

    The usual length is the most frequent one (ties to the smaller); 0 when no row is usable.
    """
    x = F.col(vector).cast("array<double>")
    squares: Column = F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v)
    # A null or NaN component makes the sum null or NaN, neither of which is in the range.
    sound = df.where((squares > 0) & (squares < float("inf")))
    lengths = sound.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    dim = lengths["n"] if lengths else 0
    return sound.where(F.size(vector) == dim), dim


def matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """A list column as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a fast Hadamard transform.

    Rows are padded with zeros to a power of two; lengths stay the same.
    """
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    y = np.zeros((len(x), size))
    y[:, :x.shape[1]] = x
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        y *= flip
        half = 1
        while half < size:
            pair = y.reshape(len(y), -1, 2, half)
            y = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(len(y), size)
            half *= 2
        y /= np.sqrt(size)
    return y
