"""Memory of the Python processes that run user functions on the executors."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")


def release_memory() -> None:
    """Hand memory that is free, but still held by this process, back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def thrifty(batches: Iterable[Batch]) -> Iterator[Batch]:
    """The same batches; memory is released after each.

    Spark keeps its Python processes for later stages.  Without this, each would
    go on holding the most it ever needed, and a job of many stages would fill
    its executors with memory that nobody uses.
    """
    for batch in batches:
        yield batch
        del batch
        release_memory()
