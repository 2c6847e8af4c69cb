"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of its rows.
It condenses the next thousand rows to as many vectors as there are dimensions,
with the same scatter, and takes in one after the other: each is a rank-one
update whose eigenvalues are the roots of a secular equation.  Tasks are then
combined in the same way.  The axes found are refined by a Rayleigh-Ritz step
over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.tables import stored
from triagekit.llm.vectors import matrix, summed
from triagekit.session import ship_package

ROWS_AT_ONCE = 1024
#: So many spectra are combined by one task.
FAN = 16
EPS = np.finfo(float).eps
#: Axes with a smaller share of the variance count as having none.
LEAST_SHARE = 1e-12
SPECTRUM = "number long, n long, sums array<long>, roots array<double>, axes array<double>"


def secular_roots(poles: np.ndarray, z: np.ndarray, weight: float) -> np.ndarray:
    """``poles[j] - root[i]`` for all roots of ``1 + weight * sum(z**2 / (poles - x)) = 0``.

    Every root lies between two poles, the last beyond the last pole.  Each is
    kept as a distance from its nearer pole, which keeps the differences exact.
    Steps solve the equation with all terms to either side merged into one, and
    fall back to halving.
    """
    k = len(poles)
    squares = weight * z**2
    width = np.append(np.diff(poles), squares.sum())
    left = np.tri(k, dtype=bool)
    middle = 1 + (squares / (poles - (poles + width / 2)[:, None])).sum(axis=1)
    from_left = (middle >= 0) | (np.arange(k) == k - 1)
    origin = np.where(from_left, poles, np.append(poles[1:], 0))
    apart = poles - origin[:, None]
    low, high = np.where(from_left, 0, -width / 2), np.where(from_left, np.where(np.arange(k) == k - 1, width, width / 2), 0)
    near, far = np.where(from_left, 0, -width), np.where(from_left, width, 0)
    x = (low + high) / 2
    for _ in range(100):
        gaps = apart - x[:, None]
        terms = squares / gaps
        value = 1 + terms.sum(axis=1)
        found = (np.abs(value) <= 4 * k * EPS * (1 + np.abs(terms).sum(axis=1))) | (high - low <= 2 * EPS * np.abs(x))
        if found.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / gaps
        before = np.where(left, slopes, 0).sum(axis=1)
        after = slopes.sum(axis=1) - before
        a, b = near - x, far - x
        c = value - a * before - b * after
        half = c * (a + b) + a**2 * before + b**2 * after
        root = np.sqrt(np.maximum(half**2 - 4 * a * b * value * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(half <= 0, (half - root) / (2 * c), 2 * a * b * value / (half + root))
            # Beyond the last pole there is only the one before.
            step[-1] = a[-1] + a[-1] ** 2 * before[-1] / c[-1]
        x = np.where(found, x, np.where((x + step > low) & (x + step < high), x + step, (low + high) / 2))
    return apart - x[:, None]


def rank_one_update(roots: np.ndarray, axes: np.ndarray, change: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``axes @ diag(roots) @ axes.T + weight * outer(change, change)``.

    Axes that the change doesn't touch stay (deflation); of axes with equal
    eigenvalues, all but one are first turned out of its way.
    """
    z = axes.T @ change
    scale = max(roots[-1], weight * (z @ z))
    if weight * (z @ z) <= 4 * EPS * scale:
        return roots, axes
    small = 8 * EPS
    axes = axes.copy()
    live = np.flatnonzero(np.abs(z) > small * np.sqrt(z @ z))
    for i in np.flatnonzero(np.diff(roots[live]) <= small * scale):
        a, b = live[i], live[i + 1]
        length = np.hypot(z[a], z[b])
        cos, sin = z[b] / length, z[a] / length
        axes[:, [a, b]] = axes[:, [a, b]] @ np.array([[cos, sin], [-sin, cos]])
        z[a], z[b] = 0, length
    live = live[z[live] != 0]
    poles = roots[live]
    gaps = secular_roots(poles, z[live], weight)
    # Weights for which the roots are exact; with them the new axes are orthogonal to working precision.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.sqrt(np.abs(np.prod(-gaps / between, axis=0))), z[live])
    turn = (exact / gaps).T
    axes[:, live] = axes[:, live] @ (turn / np.sqrt((turn**2).sum(axis=0)))
    roots = roots.copy()
    roots[live] = np.diag(poles - gaps)
    order = np.argsort(roots, kind="stable")
    return roots[order], axes[:, order]


def condensed(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and vectors, no more than dimensions, with the same scatter as the centred rows of ``x``."""
    vectors = np.linalg.qr(x - x.sum(axis=0) / len(x), mode="r")
    return np.ones(len(vectors)), vectors


@dataclass
class Spectrum:
    """Count, exact sums, and the eigenvalues and eigenvectors of the centred scatter of some rows."""

    n: int
    sums: np.ndarray
    roots: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim, dtype=np.int64), np.zeros(dim), np.eye(dim))

    def add(self, n: int, sums: np.ndarray, roots=(), axes=()) -> None:
        """Take in ``n`` rows with these sums; ``roots`` and ``axes`` are their scatter around their own mean."""
        if self.n:
            apart = sums / n - self.sums / self.n
            self.roots, self.axes = rank_one_update(self.roots, self.axes, apart, self.n * n / (self.n + n))
        for root, axis in zip(roots, axes):
            if root > 0:
                self.roots, self.axes = rank_one_update(self.roots, self.axes, axis, root)
        self.n, self.sums = self.n + n, self.sums + sums

    def row(self, number: int) -> dict:
        return {"number": [number], "n": [self.n], "sums": [self.sums.tolist()], "roots": [self.roots.tolist()], "axes": [self.axes.T.ravel().tolist()]}


def fit_spectrum(vectors: DataFrame, dim: int) -> Spectrum:
    """The spectrum of the column ``x`` of all rows; only the last, of ``dim**2`` numbers, reaches the driver."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(dim)
        for batch in batches:
            x = matrix(batch["x"], dim)
            for part in (x[i:i + ROWS_AT_ONCE] for i in range(0, len(x), ROWS_AT_ONCE)):
                own.add(len(part), part.sum(axis=0), *condensed(part))
        if own.n:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(own.row(TaskContext.get().partitionId())), preserve_index=False)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        own = Spectrum.empty(dim)
        for row in rows.sort_values("number").itertuples():
            own.add(row.n, np.asarray(row.sums), row.roots, np.reshape(row.axes, (dim, dim)))
        return pd.DataFrame(own.row(rows["number"].iloc[0] // FAN))

    spectra = stored(vectors.select("x").mapInArrow(update, SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.floor(F.col("number") / FAN)).applyInPandas(combine, SPECTRUM), "spectra")
    found = spectra.first()
    return Spectrum(found["n"], np.array(found["sums"]), np.array(found["roots"]), np.reshape(found["axes"], (dim, dim)).T)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``: how far each row is from the mean, times ``n``, exactly."""
    wide = n * max(int(np.abs(x).max()), 1) + int(np.abs(sums).max()) >= 1 << 63
    return (x.astype(object) if wide else x) * n - sums


def squared_lengths(away: np.ndarray) -> list[Decimal]:
    """Sums of squares of the rows, exactly."""
    largest = int(np.abs(away).max())
    return [Decimal(int(v)) for v in ((away.astype(object) if largest**2 * away.shape[1] >= 1 << 63 else away) ** 2).sum(axis=1)]


def whiten(vectors: DataFrame, n_components: int = 8, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """A row for each vector and component: ``id_col``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``vector_col`` holds whole numbers.  Components are the axes of most
    variance over all vectors; ``whitened`` is the centred vector along one of
    them over its standard deviation, ``explained`` the share of the variance,
    ``deviation`` the squared length of ``n`` times the centred vector.
    ``identity_error`` is the largest error in the covariance of the whitened
    values, measured over all rows.

    Null and empty vectors and those with null components take no part, nor do
    vectors of another length than most have (ties: the longer).  Repeated rows
    count each.  An axis without variance, as when there are few or equal rows,
    has a null ``whitened`` and no part in ``identity_error``.  An empty table
    gives an empty result.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull()))
    most = usable.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if most is None:
        return usable.limit(0).selectExpr(f"id as `{id_col}`", "0 as component", "0L as n", "cast(0 as decimal(38, 0)) as deviation",
                                          "0D as whitened", "0D as explained", "0D as identity_error")
    dim = most["dim"]
    usable = usable.where(F.size("x") == dim)
    spectrum = fit_spectrum(usable, dim)
    n, sums, axes = spectrum.n, spectrum.sums, spectrum.axes[:, ::-1]

    def centred(x: np.ndarray) -> np.ndarray:
        return deviations(x, n, sums).astype(float) / n

    def scatter(batch: pa.RecordBatch, axes: np.ndarray) -> np.ndarray:
        along = centred(matrix(batch["x"], dim)) @ axes
        return along.T @ along

    ritz = summed(usable.select("x"), lambda batch: scatter(batch, axes), (dim, dim)) / n
    values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
    top = min(n_components, dim)
    values, axes = values[::-1], (axes @ turn[:, ::-1])[:, :top]
    explained = values[:top] / max(values.sum(), np.finfo(float).tiny)
    varied = int((explained > LEAST_SHARE).sum())
    axes = axes[:, :varied] / np.sqrt(values[:varied])
    error = 0.0
    if varied:
        error = float(np.abs(summed(usable.select("x"), lambda batch: scatter(batch, axes), (varied, varied)) / n - np.eye(varied)).max())

    @F.arrow_udf("struct<deviation: decimal(38, 0), whitened: array<double>>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            if not len(column):
                yield pa.array([], pa.struct({"deviation": pa.decimal128(38, 0), "whitened": pa.list_(pa.float64())}))
                continue
            away = deviations(matrix(column, dim), n, sums)
            white = np.full((len(away), top), np.nan)
            white[:, :varied] = away.astype(float) / n @ axes
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(away) + 1, dtype=np.int32) * top), pa.array(white.ravel(), from_pandas=True))
            yield pa.StructArray.from_arrays([pa.array(squared_lengths(away), pa.decimal128(38, 0)), lists], ["deviation", "whitened"])

    shares = F.array(*(F.lit(float(share)) for share in explained))
    return usable.select("id", measured("x").alias("m")).select("id", "m.deviation", F.posexplode("m.whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"))
