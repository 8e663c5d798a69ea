"""Whitening and clustering of embeddings against plain numpy, on small made-up vectors."""

import hashlib

import numpy as np
import pytest

from tidemark.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, cluster string"
NAN, INF = float("nan"), float("inf")


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x", "c") for i, v in vectors], SCHEMA)


def made_up(count, size, seed=1):
    rng = np.random.default_rng(seed)
    return [(i, [float(v) for v in row]) for i, row in enumerate((rng.standard_normal((count, size)) + 3).astype(np.float32))]


ODD = [(900, None), (901, []), (902, [1.0, None, 2.0, 3.0, 1.0]), (903, [NAN, 1.0, 1.0, 1.0, 1.0]), (904, [INF, 1.0, 1.0, 1.0, 1.0]), (905, [1.0, 2.0])]


@pytest.mark.parametrize("matrix", [
    np.eye(6), np.diag([3.0, 3, 2, 2, 1]), np.ones((5, 5)), np.zeros((4, 4)), np.array([[2.0]]), np.diag([1e-9, 1e9, 1.0]),
], ids=["equal", "pairs", "one", "none", "single", "wide"])
def test_leading_eigenpairs_of_special_matrices(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    scale = max(np.abs(matrix).max(), 1)
    expected = [v for v in np.linalg.eigvalsh(matrix)[::-1][:4] if v > 1e-12 * scale]
    assert np.allclose(values, expected, rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-11 * scale)


def test_inertia_counts_eigenvalues():
    half = np.random.default_rng(2).standard_normal((25, 25))
    matrix = half + half.T
    values = np.linalg.eigvalsh(matrix)
    for shift in np.linspace(values[0] - 1, values[-1] + 1, 101):
        assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()


def test_whitened_vectors_match_numpy(spark):
    vectors = made_up(300, 5)
    copies = [(1000 + i, vectors[0][1]) for i in range(200)]
    rows = whitening.whiten(table(spark, vectors + copies + ODD), components=3).collect()
    x = np.floor(256 * np.array([v for _, v in vectors], dtype=float))
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:3], axes[:, ::-1][:, :3]
    by_key = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(by_key) == len(rows) == 3 * 500
    for k in range(3):
        expected = (x - x.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        found = np.array([by_key[i, k + 1]["whitened"] for i in range(300)])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-10)
        assert by_key[1005, k + 1]["whitened"] == found[0]
        assert by_key[0, k + 1]["explained"] == pytest.approx(values[k] / np.trace(covariance))
    whole = x.astype(int)
    assert by_key[7, 1]["deviation"] == int(((300 * whole[7] - whole.sum(axis=0)) ** 2).sum())
    assert {r["n"] for r in rows} == {300} and rows[0]["identity_error"] < 1e-9


def test_deviation_beyond_64_bits_is_null(spark):
    rows = whitening.whiten(table(spark, [(1, [0.0, 1.0]), (2, [3e7, 0.0]), (3, [1e12, 5.0])])).collect()
    exact = [(0, 256), (768 * 10 ** 7, 0), (int(np.floor(256 * float(np.float32(1e12)))), 1280)]
    sums = [sum(column) for column in zip(*exact)]
    expected = {i + 1: sum((3 * v - s) ** 2 for v, s in zip(x, sums)) for i, x in enumerate(exact)}
    assert {r["vec_id"]: r["deviation"] for r in rows} == {i: d if d < 2 ** 63 else None for i, d in expected.items()}


@pytest.mark.parametrize("vectors", [[], ODD[:5], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]], ids=["empty", "invalid", "single", "copies"])
def test_vectors_without_variance_give_no_components(spark, vectors):
    result = whitening.whiten(table(spark, vectors))
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert result.count() == 0


def plain_clusters(vectors, clusters, rounds):
    """Lloyd's rounds with every distance computed."""
    x = np.floor(1024 * np.array([v for _, v in vectors], dtype=float)).astype(int)
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"3:{vectors[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:clusters]].copy()
    for last in [False] * rounds + [True]:
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if not last:
            for c in set(nearest.tolist()):
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, int(c), int(d), int(distances.min(axis=1)[nearest == c].sum()), int(distances.min(axis=1).sum()), digests[c])
                  for (i, _), c, d in zip(vectors, nearest, distances.min(axis=1)))


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_match_plain_rounds(spark, rounds):
    rng = np.random.default_rng(4)
    near = [(i, [float(v) for v in (rng.integers(0, 6, 5) * 2 + rng.standard_normal(5) / 3).astype(np.float32)]) for i in range(400)]
    vectors = near + [(2000 + i, near[3][1]) for i in range(150)]
    found = clustering.cluster_embeddings(table(spark, vectors + ODD), dimensions=5, rounds=rounds).collect()
    assert sorted(map(tuple, found)) == plain_clusters(vectors, 8, rounds)


def test_equally_near_centroids_and_small_tables(spark):
    vectors = [(1, [0.0]), (2, [2.0]), (3, [1.0]), (3, [1.0])]
    found = clustering.cluster_embeddings(table(spark, vectors), clusters=2, dimensions=1).collect()
    assert sorted(map(tuple, found)) == plain_clusters(vectors, 2, 10)
    assert clustering.cluster_embeddings(table(spark, vectors[:1]), dimensions=1).count() == 1
    assert clustering.cluster_embeddings(table(spark, ODD)).count() == 0


def test_bounds_never_settle_a_vector_wrongly():
    rng = np.random.default_rng(8)
    x = rng.integers(-50, 50, (500, 3))
    history = np.cumsum(rng.integers(-6, 7, (9, 5, 3)), axis=0) + rng.integers(-40, 40, (5, 3))
    compared_in = rng.integers(0, 9, 500)
    then = np.array([clustering.squared_distances(x[i:i + 1], history[r])[0] for i, r in enumerate(compared_in)])
    settled = clustering.settled_by_bounds(then.argmin(axis=1), compared_in, then, history)
    now = clustering.squared_distances(x, history[-1])
    assert settled.any() and (now.argmin(axis=1) == then.argmin(axis=1))[settled].all()
