"""Exact nearest neighbours by a block matrix join with 8-bit products.

Queries and candidates are dealt into blocks; every pair of blocks is one tile.
In a tile, products of vectors rounded to 8 bits give each distance to within
the rounding errors.  Only pairs that these bounds leave open are measured in
double precision, and heaps keep the nearest.
"""

from __future__ import annotations

from heapq import nsmallest
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.llm.tables import stored
from triagekit.session import ship_package

#: Most rows of a tile's sides; large tiles copy each vector less often.
QUERY_BLOCK, CANDIDATE_BLOCK = 8192, 32768
#: Few vectors are dealt into smaller blocks than that, but for no more tiles than there are cores.
SMALL_BLOCK = 4096
#: Tiles are worked through in squares of so many rows, which bounds their memory.
STRIP = 1024


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as whole numbers from -127 to 127, their scales, and the length of what rounding took off."""
    scale = np.abs(vectors).max(axis=1) / 127
    scale[scale == 0] = np.finfo(float).tiny
    whole = np.rint(vectors / scale[:, None])
    return whole, scale, np.sqrt(((vectors - whole * scale[:, None]) ** 2).sum(axis=1))


def nearest_in_tile(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query; both have ``id`` and ``vec``."""
    if not len(queries) or not len(candidates):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return pd.concat([nearest_of_strip(queries.iloc[at:at + STRIP], candidates, k) for at in range(0, len(queries), STRIP)])


def nearest_of_strip(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """:func:`nearest_in_tile` for some of a tile's queries."""
    x = np.stack(queries["vec"]).astype(np.float64)
    own = queries["id"].to_numpy()
    # Sums of 8-bit products stay exact in single precision up to this many dimensions.
    exact = np.float32 if x.shape[1] * 127**2 < 1 << 24 else np.float64
    qx, sx, ex = rounded(x)
    nx = ((qx * sx[:, None]) ** 2).sum(axis=1)
    heaps: list[list[tuple[float, int]]] = [[] for _ in own]
    for at in range(0, len(candidates), STRIP):
        strip = candidates.iloc[at:at + STRIP]
        y, ids = np.stack(strip["vec"]).astype(np.float64), strip["id"].to_numpy()
        qy, sy, ey = rounded(y)
        ny = ((qy * sy[:, None]) ** 2).sum(axis=1)
        product = (qx.astype(exact) @ qy.astype(exact).T) * (sx[:, None] * sy)
        near = np.sqrt(np.maximum(nx[:, None] + ny - 2 * product, 0))
        slack = ex[:, None] + ey + 1e-6 * (np.sqrt(nx)[:, None] + np.sqrt(ny))
        near[own[:, None] == ids] = np.inf
        most = near + slack
        limit = np.partition(most, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(own), np.inf)
        limit = np.minimum(limit, [heap[-1][0] if len(heap) == k else np.inf for heap in heaps])
        for i, open_ in enumerate((near - slack <= limit[:, None]) & np.isfinite(near)):
            js = np.flatnonzero(open_)
            distances = np.sqrt(((y[js] - x[i]) ** 2).sum(axis=1))
            heaps[i] = nsmallest(k, chain(heaps[i], zip(distances.tolist(), ids[js].tolist())))
    rows = [(q, v, d) for q, heap in zip(own.tolist(), heaps) for d, v in heap]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` nearest other rows of each query row.

    The score is the Euclidean distance in double precision; ties go to the
    smaller id.  Rows without an id, and vectors that are null, empty, zero or
    hold null or non-finite components, take no part.  Rows that repeat an id
    count once, with the smallest vector.  Only vectors of equal length are
    compared.  Fewer than ``k`` candidates give fewer rows.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec"), is_query.alias("asks"))
              .where(F.col("id").isNotNull() & finite & F.exists("vec", lambda v: v != 0))
              .groupBy("id").agg(F.min("vec").alias("vec"), F.max("asks").alias("asks")))
    usable = stored(usable.withColumn("dim", F.size("vec")), "vectors")
    n, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_rows, n_columns = asking // QUERY_BLOCK + 1, max(n // CANDIDATE_BLOCK, min(n // SMALL_BLOCK, cores)) + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = usable.where("asks").select("dim", block(n_rows).alias("r"), every(n_columns).alias("c"), "id", "vec")
    candidates = usable.select("dim", every(n_rows).alias("r"), block(n_columns).alias("c"), "id", "vec")
    tile = ["dim", "r", "c"]
    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInPandas(
        lambda q, c: nearest_in_tile(q, c, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
