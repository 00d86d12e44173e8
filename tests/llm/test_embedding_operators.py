"""Whitening and clustering of embeddings against plain NumPy, on small made-up vectors that include odd ones."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from candlewick.llm import embedding_whitening, shallot_clusters

SCHEMA = "vec_id long, embedding array<float>, near int, x string"  # the last two clash with names used inside


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    plain = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 3).round(3).tolist()
    odd = [None, [None] * 6, [float("nan"), *[0.0] * 5], [float("inf"), *[0.0] * 5], [], [1.0], [1.0] * 5 + [None]]
    return [*plain, *[plain[0]] * 150, *odd]


def whole(vectors, width=6):
    return {i: v for i, v in enumerate(vectors) if v is not None and len(v) == width and None not in v and np.isfinite(v).all()}


def test_whitened_components_equal_a_plain_decomposition(spark, vectors):
    kept = whole(vectors)
    x = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v in kept.items()}
    fit = np.unique(list(x.values()), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = {}
    for r in embedding_whitening.whiten(table(spark, vectors), components=4, block_rows=16).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    assert found.keys() == kept.keys()
    signs = {}
    for i, rows in found.items():
        assert sorted(rows) == [1, 2, 3, 4]
        for c, r in rows.items():
            z = (x[i] - total / n) @ directions[:, -c] / np.sqrt(values[-c])
            signs.setdefault(c, np.sign(z * r.whitened))
            assert r.whitened == pytest.approx(z * signs[c], abs=1e-9)
            assert (r.n, r.deviation) == (n, int(((n * x[i] - total) ** 2).sum()))
            assert r.explained == pytest.approx(values[-c] / values.sum()) and r.identity_error < 1e-9


def test_vectors_without_variance(spark):
    rows = embedding_whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(rows) == 6 and all((r.n, r.deviation, r.whitened, r.explained, r.identity_error) == (1, 0, None, None, None) for r in rows)
    line = embedding_whitening.whiten(table(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()
    assert sorted((r.component, r.whitened and abs(round(r.whitened, 9)), r.explained) for r in line) == [(1, 1.0, 1.0)] * 2 + [(2, None, 0.0)] * 2
    assert embedding_whitening.whiten(table(spark, [None])).count() == 0


@pytest.mark.parametrize("k", [1, 2, 12])
def test_clusters_equal_comparing_with_every_centroid(spark, vectors, k):
    kept = whole(vectors)
    x = np.array([np.floor(8 * np.array(v, np.float32).astype(float)) for v in kept.values()]).astype(int)  # coarse steps make ties
    first = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{list(kept)[i]}".encode()).hexdigest())[:k]
    centroids = x[first]
    for step in range(5):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if step < 4:
            centroids = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else centroids[c] for c in range(k)])
    found = {r.vec_id: r for r in shallot_clusters.cluster(table(spark, vectors), k=k, rounds=4, width=6, steps=8).collect()}
    assert found.keys() == kept.keys()
    for i, c, d in zip(kept, near, distance.min(axis=1)):
        digest = hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
        assert (found[i].cluster, found[i].distance, found[i].centroid_sha256) == (c, d, digest)
        assert (found[i].cluster_inertia, found[i].inertia) == (distance.min(axis=1)[near == c].sum(), distance.min(axis=1).sum())


def test_few_or_no_vectors_to_cluster(spark):
    rows = shallot_clusters.cluster(table(spark, [[1.0, 0.0], [5.0, 0.0], None]), width=2).collect()
    assert sorted((r.vec_id, r.distance, r.inertia) for r in rows) == [(0, 0, 0), (1, 0, 0)] and len({r.cluster for r in rows}) == 2
    assert shallot_clusters.cluster(table(spark, [None, [1.0]]), width=2).count() == 0
