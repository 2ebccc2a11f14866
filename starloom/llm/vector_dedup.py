"""Group near-duplicate vectors by spherical-cap filters.

A filter is a direction with a cap around it; vectors inside the same caps are
candidates. The directions form a product code: the (rotated) space is cut into
four blocks with a few random codewords each, and every combination of
codewords is a filter. A vector's filters can then be listed from its block
scores alone, without looking at all combinations. The caps widen or narrow
with the vector, so that each lies in the same number of them: with one width
for all, vectors far from the code's directions would lie in none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tiles import cut_tiles, star_links
from starloom.llm.vectors import matrix, rotate, usable
from starloom.operators.components import component_labels
from starloom.operators.keys import freeze
from starloom.sources.tables import read_table

COSINE = 0.9
CODEWORDS = 8
# Codes with rotations of their own, and the caps of each that a vector joins. Together they
# find 999 of 1000 pairs with a cosine of 0.9, and nearly all closer ones.
CODES = 2
CAPS = 12
TILE = 1024


def code_book(width: int, codewords: int, seed: int) -> np.ndarray:
    """(block, codeword, component): random directions of length 1/2, so that a combination has length 1."""
    words = np.random.default_rng(seed).normal(size=(4, codewords, width))
    return words / np.linalg.norm(words, axis=2, keepdims=True) / 2


def list_filters(x: np.ndarray, codewords: int = CODEWORDS, codes: int = CODES, caps: int = CAPS) -> np.ndarray:
    """The filters of every unit vector, one row each: the ``caps`` directions nearest to it in every code."""
    found = []
    for code in range(codes):
        y = rotate(x, code)
        size = -(-y.shape[1] // 4) * 4
        y = np.pad(y, ((0, 0), (0, size - y.shape[1])))
        scores = np.einsum("nbw,bcw->nbc", y.reshape(len(y), 4, -1), code_book(size // 4, codewords, code))
        # The best combinations are made of the best front and rear halves.
        halves = []
        for one, two in ((0, 1), (2, 3)):
            sums = (scores[:, one, :, None] + scores[:, two, None, :]).reshape(len(y), -1)
            top = np.argsort(-sums, axis=1)[:, :caps]
            halves.append((top, np.take_along_axis(sums, top, axis=1)))
        (front, first), (rear, second) = halves
        best = np.argsort(-(first[:, :, None] + second[:, None, :]).reshape(len(y), -1), axis=1)[:, :caps]
        filters = (front[:, :, None] * codewords ** 2 + rear[:, None, :]).reshape(len(y), -1)
        found.append(np.take_along_axis(filters, best, axis=1) + code * codewords ** 4)
    return np.concatenate(found, axis=1)


def _filtered(dim: int, codewords: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                x = matrix(part.column("vector"), dim)
                number = list_filters(x / np.linalg.norm(x, axis=1, keepdims=True), codewords).astype(np.int32)
                offsets = np.arange(len(x) + 1, dtype=np.int32) * number.shape[1]
                filters = pa.ListArray.from_arrays(offsets, number.ravel())
                yield pa.record_batch({"id": part.column("id"), "filters": filters})
    return run


def _links(dim: int, cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Per member with near vectors in a tile: how many it links to, and a link towards its local component."""
    def run(tile: pa.Table) -> pa.Table:
        this, row, col = (tile.column(name)[0].as_py() for name in ("filter", "row", "col"))
        x = matrix(tile.column("vector"), dim)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        some = np.flatnonzero(near.any(axis=1))
        near = near[np.ix_(some, some)]
        tile = tile.take(pa.array(some))
        ids, copies, chunk = (tile.column(name).to_numpy() for name in ("id", "copies", "chunk"))
        member, root = star_links(near)
        towards = ids.copy()
        towards[member] = ids[root]
        # A pair meets in every cap that holds both; it counts in the first one, in the tile of its chunks.
        lists = tile.column("filters").combine_chunks()
        owner, number = np.repeat(np.arange(len(some)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        owner, number = owner[number < this], number[number < this]
        kinds, number = np.unique(number, return_inverse=True)
        earlier = np.zeros((len(some), len(kinds)), np.float32)
        earlier[owner, number] = 1
        counted = near & (earlier @ earlier.T == 0)
        if row != col:
            counted &= chunk[:, None] != chunk[None, :]
        return pa.table({"id": ids, "n": counted @ copies, "root": towards})
    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE, codewords: int = CODEWORDS,
                 vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``cosine`` (computed in double precision), ``component_id`` is the smallest
    id that links reach, and ``kept`` marks that vector. Equal vectors are
    compared once and link with each other. Vectors that are null, zero, not
    finite or not of the usual length link with nothing. Other columns are
    ignored; repeated rows count as vectors of their own.
    """
    named = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    sound, dim = usable(named, "vector")
    classes = freeze(sound.groupBy("vector").agg(F.min("id").alias("class"), F.count("*").alias("copies")), "vector-classes")
    kinds = classes.select(F.col("class").alias("id"), "vector", "copies")
    filtered = freeze(kinds.mapInArrow(_filtered(dim, codewords), "id long, filters array<int>"), "vector-filters")
    members = filtered.select("id", F.explode("filters").alias("filter"))
    tiles = cut_tiles(members, "filter", "id", TILE // 2).join(filtered, "id").join(kinds, "id")
    found = freeze(tiles.groupBy("filter", "row", "col").applyInArrow(_links(dim, cosine), "id long, n long, root long"), "vector-links")

    labels = component_labels(found.select(F.col("id").alias("left"), F.col("root").alias("right")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    grouped = (classes.join(counts, F.col("class") == counts["id"], "left").drop("id")
               .join(labels, F.col("class") == labels["node"], "left")
               .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("label", "class").alias("component_id")))
    linked = sound.join(grouped, "vector").select("id", "n_links", "component_id")
    alone = named.join(sound.select("id").distinct(), "id", "left_anti").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias("vec_id"), "n_links", "component_id",
                                            (F.col("id") == F.col("component_id")).alias("kept"))


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
