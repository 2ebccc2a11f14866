"""Nearest neighbours by cross-polytope hashing.

A fast pseudo-random rotation turns every vector, and the signed axis nearest
to it is its bucket. Near vectors tend to share a bucket; a query also probes
the buckets of its next nearest axes. Several tables with rotations of their
own collect candidates, which are ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import matrix, rotate, usable
from starloom.operators.keys import freeze
from starloom.sources.tables import read_table

NEIGHBOURS = 20
TABLES = 6
# Buckets each query probes per table, as a share of all buckets. Vectors without close
# neighbours need many: their nearest ones are hardly nearer than chance.
PROBED = 20 / 128
# Most vectors and most queries that one task compares.
CHUNK = 4096


def _buckets(dim: int, tables: int, probed: float, longest: float | None) -> Callable:
    """Rows ``table, bucket, id, vector`` of the nearest ``probed`` share of signed axes (at least one).

    ``longest`` is given for the searched vectors when lengths differ: one more component then
    brings them all to that length, so that the nearest direction has the largest inner product.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                x = matrix(part.column("vector"), dim)
                if longest is not None:
                    rest = np.sqrt(np.maximum(longest ** 2 - (x * x).sum(axis=1), 0.0))
                    x = np.column_stack([x, rest if longest else np.zeros(len(x))])
                for table in range(tables):
                    y = rotate(x, table)
                    axes = np.concatenate([y, -y], axis=1)
                    n = max(1, round(probed * axes.shape[1]))
                    near = np.argpartition(-axes, n - 1, axis=1)[:, :n]
                    rows = pa.array(np.repeat(np.arange(len(x)), n))
                    yield pa.record_batch({
                        "table": pa.array(np.full(near.size, table, np.int32)), "bucket": pa.array(near.ravel().astype(np.int32)),
                        "id": part.column("id").take(rows), "vector": part.column("vector").take(rows)})
    return run


def _nearest(dim: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best candidates of one tile for each of its queries."""
    def run(queries: pa.Table, found: pa.Table) -> pa.Table:
        if not queries.num_rows or not found.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, v = queries.column("id").to_numpy(), found.column("id").to_numpy()
        order = np.argsort(v)  # a stable choice among equal scores: smaller ids first
        v = v[order]
        scores = matrix(queries.column("vector"), dim) @ matrix(found.column("vector"), dim)[order].T
        scores[q[:, None] == v[None, :]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, best, axis=1)
        real = top > -np.inf
        return pa.table({"query_id": np.repeat(q, best.shape[1])[real.ravel()], "vec_id": v[best][real], "score": top[real]})
    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, tables: int = TABLES,
                    probed: float = PROBED, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query: ``query_id, rank, vec_id, score``.

    ``rank`` counts from 1, ties go to the smaller id, and a query's own id is
    no candidate. Queries for which the probed buckets hold fewer than ``k``
    candidates search all buckets, so a small table gives all it has. Vectors
    that are null, zero, not finite or not of the usual length take no part.
    Repeated ids count once. Other columns are ignored.
    """
    named = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    base, dim = usable(named(vectors), "vector")
    asked = named(queries).join(base.select("id").distinct(), "id", "left_semi") if queries is vectors else usable(named(queries), "vector")[0]
    asked = asked.where(F.size("vector") == dim)
    norm = F.sqrt(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda total, v: total + v * v))
    stats = base.agg(F.min(norm).alias("low"), F.max(norm).alias("high"), F.count_distinct("id").alias("n")).first()
    alike = not stats["n"] or stats["high"] - stats["low"] <= 1e-3 * stats["high"]
    schema = f"table int, bucket int, id long, vector {base.schema['vector'].dataType.simpleString()}"

    def search(some: DataFrame, tables: int, probed: float) -> DataFrame:
        stored = base.mapInArrow(_buckets(dim, tables, 0.0, None if alike else stats["high"]), schema)
        probes = some.mapInArrow(_buckets(dim, tables, probed, None if alike else 0.0), schema)
        chunks = lambda df, name: df.groupBy("table", "bucket").agg(F.ceil(F.count("*") / F.lit(CHUNK)).cast("int").alias(name))
        cells = freeze(chunks(stored, "stored_chunks").join(chunks(probes, "probe_chunks"), ["table", "bucket"]), "search-cells")

        def tiles(df: DataFrame, own: str, other: str) -> DataFrame:
            return (df.join(cells, ["table", "bucket"])
                    .withColumn(own, F.pmod(F.xxhash64("id"), own).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))
        key = ["table", "bucket", "stored_chunks", "probe_chunks"]
        return (tiles(probes, "probe_chunks", "stored_chunks").groupBy(*key)
                .cogroup(tiles(stored, "stored_chunks", "probe_chunks").groupBy(*key))
                .applyInArrow(_nearest(dim, k), "query_id long, vec_id long, score double"))

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = freeze(ranked(search(asked, tables, probed)), "neighbours")
    full = first.groupBy("query_id").count().where(F.col("count") >= min(k, stats["n"] - 1))
    short = freeze(asked.join(full, asked["id"] == full["query_id"], "left_anti"), "short-queries")
    if not short.isEmpty():
        rest = ranked(search(short, 1, 1.0))
        first = first.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(rest)
    return first.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
