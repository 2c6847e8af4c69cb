"""Whitening and clustering of vectors, on small rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from triagekit.llm import centroids, queries, whitening
from triagekit.llm.vectors import complete, whole_numbers

ODD = [None, [], [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]


def write_embeddings(spark, folder, vectors):
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], 3, "extra") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int, id string").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture()
def embeddings():
    made = np.random.default_rng(11)
    vectors = (made.normal(size=(700, 64)) * np.linspace(0.05, 0.4, 64)).astype(np.float32)
    vectors[300:520] = vectors[0]
    vectors[:, 7] = vectors[:, 8]
    return vectors


def test_whole_numbers_of_odd_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, -0.26, 1e30, -1e30])] + [(9, v) for v in ODD], "n int, v array<double>")
    got = df.where(complete(F.col("v")) & (F.size("v") > 0)).select(whole_numbers(F.col("v"), 4, 10).alias("v")).collect()
    assert [r.v for r in got] == [[12, 8, 4 * (1 << 21) + 10, 10 - 4 * (1 << 21)]]


def test_rank_one_updates_keep_the_spectrum():
    made = np.random.default_rng(2)
    roots, axes, whole = np.zeros(20), np.eye(20), np.zeros((20, 20))
    changes = [*np.eye(20)[:3], *np.eye(20)[:3], np.zeros(20), *made.normal(size=(60, 20)), *[np.ones(20)] * 3, *1e-9 * made.normal(size=(3, 20))]
    for i, change in enumerate(changes):
        roots, axes = whitening.rank_one_update(roots, axes, change, 1 + i % 3)
        whole += (1 + i % 3) * np.outer(change, change)
        assert np.abs(axes @ np.diag(roots) @ axes.T - whole).max() <= 1e-12 * max(roots[-1], 1)
        assert np.abs(axes.T @ axes - np.eye(20)).max() < 1e-12
    assert np.allclose(roots, np.linalg.eigvalsh(whole), rtol=0, atol=1e-11 * roots[-1])


@pytest.mark.parametrize("partitions", [1, 40])
def test_whitening_matches_a_direct_decomposition(spark, embeddings, partitions):
    x = np.floor(1024 * embeddings.astype(float)).astype(np.int64) + 100_000
    rows = [(i, v.tolist(), 1.5) for i, v in enumerate(x)] + [(900, None, 0.0), (901, [], 0.0), (902, [1, 2], 0.0), (903, [None] * 64, 0.0)]
    df = spark.createDataFrame(rows, "vec_id long, x array<long>, n double").repartition(partitions)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(df).collect()}
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert set(got) == {(i, c) for i in range(n) for c in range(1, 9)}
    assert [got[i, 1].deviation for i in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    for c in range(1, 9):
        want = centred @ axes[:, -c] / np.sqrt(values[-c])
        found = np.array([got[i, c].whitened for i in range(n)])
        assert np.abs(found * np.sign(found @ want) - want).max() < 1e-9
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    assert {r.n for r in got.values()} == {n} and max(r.identity_error for r in got.values()) < 1e-9


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(i, [5, 6 + i % 2, 7], 0) for i in range(4)], "vec_id long, x array<long>, id int")
    got = whitening.whiten(df).orderBy("vec_id", "component").collect()
    assert [(r.component, r.whitened and abs(r.whitened)) for r in got[:3]] == [(1, pytest.approx(1)), (2, None), (3, None)]
    assert got[0].explained == pytest.approx(1) and got[0].identity_error < 1e-9
    assert [r.whitened for r in whitening.whiten(df.limit(1)).collect()] == [None] * 3
    assert whitening.whiten(df.limit(0)).collect() == []


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[1 << 40, 5], [3, 4]])
    n, sums = 1 << 40, np.array([7, 9])
    away = whitening.deviations(x, n, sums)
    assert away.tolist() == [[(1 << 80) - 7, 5 * n - 9], [3 * n - 7, 4 * n - 9]]
    assert [int(v) for v in whitening.squared_lengths(away[1:])] == [(3 * n - 7) ** 2 + (4 * n - 9) ** 2]


def plain_clusters(vectors, k=16, rounds=3):
    """Lloyd's method row by row: cluster and squared distance of each vector, and the centroids."""
    x = np.floor(64 * np.asarray(vectors, dtype=float)).astype(np.int64)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middle = x[order[:k]]
    for turn in range(rounds + 1):
        distances = ((x[:, None] - middle) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if turn < rounds:
            middle = np.array([x[cluster == j].sum(axis=0) // (cluster == j).sum() if (cluster == j).any() else m for j, m in enumerate(middle)])
    return cluster, distances.min(axis=1), middle


@pytest.mark.parametrize("scale", [1, 1000])
def test_clusters_match_brute_force(spark, embeddings, tmp_path, scale):
    folder = write_embeddings(spark, tmp_path, [*(embeddings * scale), *ODD, [1.0] * 63])
    got = {r.vec_id: r for r in queries.embedding_clusters(spark, folder).collect()}
    cluster, distance, middle = plain_clusters(embeddings * np.float32(scale))
    assert set(got) == set(range(len(cluster)))
    assert [(got[i].cluster, got[i].distance) for i in range(len(cluster))] == list(zip(cluster.tolist(), distance.tolist()))
    for r in got.values():
        assert (r.cluster_inertia, r.inertia) == (distance[cluster == r.cluster].sum(), distance.sum())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, [1, 1], "b"), (1, [1, 1], "b"), (2, [3, 4], "a"), (None, [3, 5], None), (4, [1], "c"), (5, None, "c")], "vec_id long, x array<long>, cluster string")
    got = centroids.cluster_vectors(df, F.col("cluster"), k=2, dim=2, rounds=1).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance, r.inertia) for r in got) == [(0, 0, 1, 1), (1, 1, 0, 1), (1, 1, 0, 1), (2, 0, 0, 1)]
    assert centroids.cluster_vectors(df.limit(0), F.col("cluster")).collect() == []


def test_embedding_query_columns(spark, embeddings, tmp_path):
    folder = write_embeddings(spark, tmp_path, [*embeddings, *ODD[:1], *ODD[2:]])
    got = queries.whitened_embeddings(spark, folder)
    assert dict(got.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    assert got.count() == 8 * len(embeddings) and got.where("deviation is null or whitened is null").count() == 0
