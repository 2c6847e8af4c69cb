"""Loss and gradient of a network with one hidden layer, over blocks of sparse rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np

ROWS_A_BLOCK = 4096
# A column that more than one row in so many uses is multiplied as a full one.
COMMON = 64
# Sums of whole multiples of this are exact, in whatever order tasks end.
GRAIN = 2.0**-30


def packed(rows: Iterable) -> Iterator[tuple]:
    """Blocks of rows of ``features`` (sparse vectors) and ``label``.

    Most values of a text are in a few hundred columns.  Each block has these
    common columns, the place of each of their values in a matrix of them, and
    the values; then the other values by row and by column (see :func:`dealt`),
    and the labels.
    """
    rows = iter(rows)
    while block := list(islice(rows, ROWS_A_BLOCK)):
        vectors = [r["features"] for r in block]
        row = np.repeat(np.arange(len(block), dtype=np.int32), [len(v.indices) for v in vectors])
        used, column, uses = np.unique(np.concatenate([v.indices for v in vectors]), return_inverse=True, return_counts=True)
        values = np.concatenate([v.values for v in vectors]).astype(np.float32)
        is_common = uses * COMMON > len(block)
        common, among = used[is_common], np.cumsum(is_common) - 1
        full = is_common[column]
        place = row[full] * len(common) + among[column[full]]
        rare = row[~full], used[column[~full]].astype(np.int32), values[~full]
        yield (common, place.astype(np.int32), values[full], dealt(*rare), dealt(rare[1], rare[0], rare[2]),
               np.array([r["label"] for r in block], np.int32))


def dealt(keys: np.ndarray, partners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries in turns that have each key once at most.

    Keys with more entries come first, so each turn has the first few keys.
    Returns the keys, how many of them each turn has, and the partners and
    values turn by turn.
    """
    distinct, key, counts = np.unique(keys, return_inverse=True, return_counts=True)
    by_count = np.argsort(-counts, kind="stable")
    counts = counts[by_count]
    by_key = np.argsort(np.argsort(by_count)[key], kind="stable")
    turn = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = by_key[np.argsort(turn, kind="stable")]
    return distinct[by_count], np.bincount(turn), partners[order], values[order]


def add_products(entries: tuple[np.ndarray, ...], table: np.ndarray, out: np.ndarray) -> None:
    """Add to each key's row of ``out`` its values times their partners' rows of ``table``; entries as :func:`dealt`."""
    keys, lengths, partners, values = entries
    total, start = np.zeros((len(keys), table.shape[1]), table.dtype), 0
    for n in lengths:
        products = table.take(partners[start:start + n], axis=0)
        products *= values[start:start + n, None]
        total[:n] += products
        start += n
    out[keys] += total


def by_layer(weights: np.ndarray, layers: list[int]) -> tuple[np.ndarray, ...]:
    """Views of the hidden layer's weights and offsets, then of the output's."""
    n, hidden, k = layers
    w1, b1, w2, b2 = np.split(weights, np.cumsum([n * hidden, hidden, hidden * k]))
    return w1.reshape(n, hidden), b1, w2.reshape(hidden, k), b2


def loss_and_gradient(blocks: Iterable[tuple], weights: np.ndarray, layers: list[int]) -> np.ndarray:
    """Cross-entropy summed over all rows, followed by its gradient; ``weights`` are of single precision."""
    loss, gradient = 0.0, np.zeros_like(weights)
    w1, b1, w2, b2 = by_layer(weights, layers)
    g1, g_b1, g2, g_b2 = by_layer(gradient, layers)
    for common, place, values, by_row, by_column, labels in blocks:
        x = np.zeros(len(labels) * len(common), np.float32)
        x[place] = values
        x = x.reshape(len(labels), len(common))
        hidden = x @ w1[common] + b1
        add_products(by_row, w1, hidden)
        hidden = (1 + np.tanh(hidden / 2)) / 2
        out = hidden @ w2 + b2
        out -= out.max(axis=1, keepdims=True)
        out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
        true = np.arange(len(labels)), labels
        loss -= float(out[true].sum())
        error = np.exp(out)
        error[true] -= 1
        back = error @ w2.T * hidden * (1 - hidden)
        g1[common] += x.T @ back
        add_products(by_column, back, g1)
        g_b1 += back.sum(axis=0)
        g2 += hidden.T @ error
        g_b2 += error.sum(axis=0)
    return np.round(np.append(loss, gradient.astype(float)) / GRAIN) * GRAIN
