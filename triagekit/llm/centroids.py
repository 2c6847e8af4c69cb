"""Centroid clustering that measures few distances in full.

Vectors are turned so that their first coordinates hold most of the variance.
The distance in those coordinates, plus the squared difference of the lengths
of what is left, is never more than the whole distance.  Only centroids that
this bound leaves open are measured, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.tables import stored
from triagekit.llm.vectors import matrix, summed
from triagekit.session import ship_package

LEADING = 16
ROWS_AT_ONCE = 8192


@dataclass
class Rotation:
    """``axes``: orthonormal columns by falling variance; ``centre``: what is taken off first."""

    centre: np.ndarray
    axes: np.ndarray

    def turn(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row, and the length of the rest."""
        turned = (x - self.centre) @ self.axes
        return turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))


def fit_rotation(vectors: DataFrame, dim: int) -> Rotation:
    """The principal axes of all vectors; rounding in them costs time, never a right result."""
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = np.hstack([np.ones((batch.num_rows, 1)), matrix(batch["x"], dim)])
        return x.T @ x

    total = summed(vectors.select("x"), moments, (dim + 1, dim + 1))
    centre = total[0, 1:] / max(total[0, 0], 1)
    return Rotation(centre, np.linalg.eigh(total[1:, 1:] - total[0, 0] * np.outer(centre, centre))[1][:, ::-1])


def nearest(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (ties: the smaller number) and the exact squared distance."""
    c_lead, c_rest = rotation.turn(centroids)
    sizes, c_sizes = (lead**2).sum(axis=1), (c_lead**2).sum(axis=1)
    bound = sizes[:, None] + c_sizes - 2 * lead @ c_lead.T + (rest[:, None] - c_rest) ** 2
    bound -= 1e-9 * ((sizes + rest**2)[:, None] + c_sizes + c_rest**2 + 1)
    cluster = bound.argmin(axis=1)
    guess = cluster.copy()
    best = ((x - centroids[cluster]) ** 2).sum(axis=1)
    for j, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bound[:, j] <= best) & (guess != j))
        distance = ((x[open_] - centroid) ** 2).sum(axis=1)
        won = (distance < best[open_]) | (distance == best[open_]) & (j < cluster[open_])
        best[open_[won]], cluster[open_[won]] = distance[won], j
    return cluster, best


def nearest_in(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of a batch of the stored table, their clusters and distances."""
    x = matrix(batch["x"], centroids.shape[1]).astype(np.int64)
    lead, rest = matrix(batch["lead"], min(LEADING, x.shape[1])), batch["rest"].to_numpy()
    parts = [slice(i, i + ROWS_AT_ONCE) for i in range(0, len(x), ROWS_AT_ONCE)]
    clusters, distances = zip(*(nearest(x[part], lead[part], rest[part], centroids, rotation) for part in parts))
    return x, np.concatenate(clusters), np.concatenate(distances)


def cluster_vectors(vectors: DataFrame, first: Column, k: int = 16, dim: int = 64, rounds: int = 3, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    ``vector_col`` holds whole numbers within +-2**27 and takes part if it has
    exactly ``dim`` (at most 64) components and no null.  The ``k`` vectors with
    the smallest ``first`` are the first centroids (ties: the smaller vector; a
    null is never chosen).  Each of the ``rounds`` assigns every vector and
    moves every centroid that has vectors to the floor of their mean.

    Repeated rows count each.  With fewer than ``k`` vectors there are as many
    centroids as vectors; an empty table gives an empty result.  Work and memory
    of a task don't depend on how many vectors a cluster holds.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<int>").alias("x"), first.alias("first")).where(
        (F.size("x") == dim) & F.forall("x", lambda v: v.isNotNull()))
    start = kept.where("first is not null").orderBy("first", "x").limit(k).select("x").toArrow()["x"].combine_chunks()
    centroids = matrix(start, dim).astype(np.int64)
    if not len(centroids):
        return kept.limit(0).selectExpr(f"id as `{id_col}`", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    rotation = fit_rotation(kept, dim)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation.turn(matrix(batch["x"], dim))
            starts = pa.array(np.arange(len(lead) + 1, dtype=np.int32) * lead.shape[1])
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "x": batch["x"], "lead": pa.ListArray.from_arrays(starts, pa.array(lead.ravel())), "rest": rest})

    kept = kept.select("id", "x")
    rows = stored(kept.mapInArrow(turned, f"id {kept.schema['id'].dataType.simpleString()}, x array<int>, lead array<double>, rest double"), "turned-vectors")

    for _ in range(rounds):
        def sums(batch: pa.RecordBatch, centroids=centroids) -> np.ndarray:
            x, cluster, _ = nearest_in(batch, centroids, rotation)
            return np.stack([np.append((members := x[cluster == j]).sum(axis=0), len(members)) for j in range(len(centroids))])

        total = summed(rows.select("x", "lead", "rest"), sums, (len(centroids), dim + 1), "long")
        centroids = np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = nearest_in(batch, centroids, rotation)
                yield pa.RecordBatch.from_pydict({"id": batch["id"], "cluster": cluster.astype(np.int32), "distance": distance})

    found = stored(rows.mapInArrow(assigned, f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(j, total, sum(inertia.values()), sha256(",".join(map(str, centroids[j].tolist())).encode()).hexdigest()) for j, total in inertia.items()]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
