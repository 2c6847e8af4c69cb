"""Vectors as whole numbers, as matrices inside tasks, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components count as this, so that sums of squared whole numbers keep within 64 bits.
LARGEST = float(1 << 21)


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector.cast("array<double>"), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def whole_numbers(vector: Column, factor: int, shift: int = 0) -> Column:
    """``floor(factor * x) + shift`` of each component; components beyond +-2**21 count as that."""
    return F.transform(vector.cast("array<double>"), lambda v: F.floor(F.greatest(F.least(v, F.lit(LARGEST)), F.lit(-LARGEST)) * factor) + shift)


def matrix(column: pa.Array, dim: int) -> np.ndarray:
    """The vectors of one Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dim)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum of ``part(batch)``, an array of a fixed ``shape``, over all rows; ``kind`` is ``double`` or ``long``.

    Every task adds up its own batches, and tasks are added up by entry, so the
    result is all that reaches the driver.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(batch).ravel() for batch in batches if batch.num_rows), np.zeros(int(np.prod(shape)), dtype=float if kind == "double" else np.int64))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "value": total[at]})

    found = rows.mapInArrow(add_up, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(int(np.prod(shape)), dtype=float if kind == "double" else np.int64)
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(shape)
