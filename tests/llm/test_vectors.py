"""Vector operators against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ridelake.llm import centroids, near_vectors

VECTORS = "vec_id long, embedding array<float>, id string, cluster string"


def _table(spark, vectors, first=0):
    rows = [(first + i, None if v is None else [None if x is None else float(x) for x in v], "own", "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS)


def _links(vectors, cosine=0.95):
    points = np.array(vectors, np.float32).astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    linked = points @ points.T >= cosine
    np.fill_diagonal(linked, False)
    roots = np.arange(len(points))
    while True:
        least = np.minimum(roots, np.where(linked, roots, len(points)).min(1))
        if (least == roots).all():
            return linked.sum(1), roots
        roots = least


@pytest.fixture(scope="module")
def families():
    """Vectors alone, in small families near the threshold, in one dense family, and repeated exactly."""
    rng = np.random.default_rng(2)
    alone = rng.standard_normal((1500, 32))
    heads = np.repeat(rng.standard_normal((200, 32)), 4, axis=0)
    dense = rng.standard_normal(32) + 0.15 * rng.standard_normal((500, 32))
    vectors = np.concatenate([alone, heads + 0.2 * rng.standard_normal(heads.shape), dense, alone[:1].repeat(300, 0)])
    return vectors[rng.permutation(len(vectors))]


def test_near_vectors_are_found(spark, families, monkeypatch):
    # Small leaves and pieces, so that trees are deep and full leaves are split.
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 60)
    monkeypatch.setattr(near_vectors, "CHUNK", 100)
    counts, roots = _links(families)
    rows = sorted(near_vectors.link_near_vectors(_table(spark, families)).collect())
    assert [r.vec_id for r in rows] == list(range(len(families)))
    found = np.array([r.n_links for r in rows])
    assert (found <= counts).all() and found.sum() >= 0.95 * counts.sum()
    assert np.mean([r.component_id == root for r, root in zip(rows, roots)]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [], [0, 0], [1, None], [float("nan"), 1], [float("inf"), 1], [1, 0, 0], [1, 0], [2, 0], [1, 0.1], [-1, 0]]
    rows = sorted(near_vectors.link_near_vectors(_table(spark, odd)).collect())
    assert [(r.n_links, r.component_id) for r in rows] == [(0, i) for i in range(7)] + [(2, 7), (2, 7), (2, 7), (0, 10)]
    assert near_vectors.link_near_vectors(_table(spark, odd).limit(0)).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_clusters_equal_plain_rounds(spark, size):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.standard_normal((400, size)), 1).astype(np.float32)
    odd = [None, [], [1.0], [None] * size, [float("nan")] * size, [1e30] * size]
    table = _table(spark, vectors).union(_table(spark, odd, 1000))
    rows = sorted(centroids.cluster_vectors(table, clusters=7, rounds=3, size=size, scale=8).collect())

    points = np.floor(8 * vectors.astype(np.float64)).astype(int)
    order = sorted(range(400), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = points[order[:7]].copy()
    for last in (False, False, False, True):
        distances = ((points[:, None] - centres) ** 2).sum(2)
        best = distances.argmin(1)
        for k in range(0 if last else 7):
            if (best == k).any():
                centres[k] = points[best == k].sum(0) // (best == k).sum()
    assert [r.vec_id for r in rows] == list(range(400))
    assert [r.cluster for r in rows] == best.tolist()
    assert [r.distance for r in rows] == distances.min(1).tolist()
    assert all(r.centroid == centres[r.cluster].tolist() for r in rows)
    assert {r.inertia for r in rows} == {int(distances.min(1).sum())}
    assert all(r.cluster_inertia == distances.min(1)[best == r.cluster].sum() for r in rows[:20])


def test_fewer_vectors_than_clusters(spark):
    table = _table(spark, [[0.5, 0.5], [0.5, 0.5], [-1, 0]])
    rows = sorted(centroids.cluster_vectors(table, clusters=16, size=2).collect())
    assert [r.distance for r in rows] == [0, 0, 0] and rows[0].cluster == rows[1].cluster
    assert centroids.cluster_vectors(table.limit(0), size=2).count() == 0
