"""Both vector searches against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.llm import cover_tree, multi_index
from tests.conftest import data_dir

ROWS = "vec_id bigint, embedding array<float>, score string"


def made(size: int, clusters: int) -> dict[int, list[float]]:
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 12))
    rows = centres[rng.integers(clusters, size=size)] + rng.normal(size=(size, 12)) * 0.2
    rows[10:40] = rows[9]  # ties
    return {i: [float(np.float32(x)) for x in row] for i, row in enumerate(rows)}


def frame(spark, vectors: dict):
    odd = [(9000, None, None), (9001, [1.0, None], None), (9002, [float("nan")] * 12, None), (9003, [float("inf")] * 12, None), (None, [1.0] * 12, None)]
    rows = [(k, v, "clash") for k, v in vectors.items()]
    return spark.createDataFrame(rows + rows[:5] + odd, ROWS)


def plain(vectors: dict, queries: list[int], k: int, scale=None) -> dict:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    matrix = np.floor(matrix * scale) if scale else matrix
    out = {}
    for query in queries:
        score = matrix @ matrix[query]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:k]
        out[query] = [(int(ids[i]), score[i]) for i in order]
    return out


@pytest.mark.parametrize("size, clusters", [(5, 1), (700, 700), (3000, 8)])
def test_exact_search(spark, size, clusters, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 1000)
    monkeypatch.setattr(cover_tree, "QUERY_BLOCK", 20)
    vectors = made(size, clusters) if size > 40 else {i: [float(i), -1.5] for i in range(size)}
    got: dict = {}
    for row in cover_tree.top_products(frame(spark, vectors), F.col("vec_id") % 50 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
    assert got == plain(vectors, [i for i in vectors if i % 50 == 0], 10, 1024)


@pytest.mark.parametrize("clusters", [1500, 12])
def test_approximate_search(spark, clusters, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK", 500)
    vectors = made(3000, clusters)
    rows = multi_index.nearest_neighbours(frame(spark, vectors | {3000: [0.0] * 12}), F.col("vec_id") % 30 == 0, 20).collect()
    want = plain(vectors, list(range(0, 3000, 30)), 20)
    found = {(r.query_id, r.vec_id) for r in rows}
    assert len(rows) == len(found) == 20 * len(want)
    assert np.mean([(q, v) in found for q, best in want.items() for v, _ in best]) > 0.9
    assert all(abs(r.score - np.dot(vectors[r.query_id], vectors[r.vec_id])) < 1e-9 for r in rows)


@pytest.mark.parametrize("clusters, most", [(None, 0.7), (20, 0.2)])
def test_visited_share_follows_the_vectors(clusters, most):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(3000, 64))
    if clusters:
        rows = rng.normal(size=(clusters, 64))[rng.integers(clusters, size=3000)] + 0.2 * rows
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    books = multi_index.centroids(rows[:, :32], 64), multi_index.centroids(rows[:, 32:], 64, 1)
    assert 0 < multi_index.needed_share(rows, books, 20, 0.9) < most


def test_recall_on_vectors_without_clusters(spark):
    rows = spark.read.parquet(data_dir("sf0.1/embeddings.parquet"))
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows.collect()}
    found = {(r.query_id, r.vec_id) for r in multi_index.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, 20).collect()}
    want = plain(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert np.mean([(q, v) in found for q, best in want.items() for v, _ in best]) >= 0.9


def test_scores_beyond_doubles(spark):
    vectors = {i: [3.0 * 2**18 + i, 2.0**19 + 1, float(i)] for i in range(200)}
    rows = spark.createDataFrame([(k, v) for k, v in vectors.items()], "vec_id bigint, embedding array<double>")
    whole = {k: [int(x * 1024) for x in v] for k, v in vectors.items()}
    for row in cover_tree.top_products(rows, F.col("vec_id") % 50 == 0, 5).collect():
        assert row.score == sum(a * b for a, b in zip(whole[row.query_id], whole[row.vec_id])) > 2**53


def test_no_vectors(spark):
    none = spark.createDataFrame([], ROWS)
    assert cover_tree.top_products(none, F.lit(True), 3).count() == 0
    assert multi_index.nearest_neighbours(none, F.lit(True), 3).count() == 0
