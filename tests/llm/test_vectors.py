"""Vector operators against brute force, on made-up vectors."""

import numpy as np
import pytest

from starloom.llm import vector_dedup, vector_search
from starloom.llm.vectors import rotate

SCHEMA = "vec_id long, embedding array<float>, id string, vector int"
ODD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, None] + [1.0] * 14, [1.0] * 3]


def made_up_vectors(n=400, d=16, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[50:120] = x[50] + rng.normal(size=(70, d)) * 0.12  # a large group of near copies
    x[200:210] = x[200]                                  # exact copies
    return x.astype(np.float32)


def frame(spark, x):
    rows = [(i, row.tolist(), "clash", 0) for i, row in enumerate(x)]
    return spark.createDataFrame(rows + [(10_000 + i, v, None, None) for i, v in enumerate(ODD)], SCHEMA).repartition(4)


def test_rotation_keeps_inner_products():
    x = np.random.default_rng(1).normal(size=(20, 13))
    y = rotate(x, 3)
    assert np.allclose(y @ y.T, x @ x.T)


def test_near_duplicates_equal_brute_force(spark):
    x = made_up_vectors()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found = {row.vec_id: row for row in vector_dedup.link_vectors(frame(spark, x)).collect()}
    links = np.array([found[i].n_links for i in range(len(x))])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.98 * near.sum()
    assert found[205].component_id == 200 and not found[205].kept and found[50].kept
    assert all(found[10_000 + i].n_links == 0 and found[10_000 + i].kept for i in range(len(ODD)))


def test_neighbours_recall_and_scores(spark):
    x = made_up_vectors(2000)
    vectors = frame(spark, x)
    found = vector_search.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors).collect()
    scores = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for row in found:
        assert row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        hits += scores[row.query_id, row.vec_id] >= np.sort(scores[row.query_id])[-20]
    assert len(found) == 2000 and hits >= 0.9 * len(found)


def test_small_tables_give_all_they_have(spark):
    vectors = frame(spark, made_up_vectors()[:7])
    found = vector_search.nearest_vectors(vectors, vectors).collect()
    assert sorted((row.query_id, row.rank) for row in found) == [(q, r) for q in range(7) for r in range(1, 7)]
    nothing = vectors.where("vec_id < 0")
    assert vector_search.nearest_vectors(nothing, nothing).count() == 0
    assert vector_dedup.link_vectors(nothing).count() == 0
