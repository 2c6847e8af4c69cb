"""Near-duplicates by SimHash fingerprints, compared around the anchors of a covering code.

Two 23-bit parts of a fingerprint are each covered by the binary Golay code:
every value lies within 3 bits of exactly one codeword.  A fingerprint's home
is its pair of nearest codewords.  It is also sent to every other pair that a
fingerprint within the allowed distance can have as its home, so linked
fingerprints always meet at one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.components import smallest_reachable
from triagekit.llm.memory import thrifty
from triagekit.llm.tables import stored
from triagekit.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
PART_BITS, COVERING_RADIUS, GENERATOR = 23, 3, 0b101011100011
PART_MASK = (1 << PART_BITS) - 1
SHINGLES_AT_ONCE = 1 << 15

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, n: int = SHINGLE_WORDS) -> int:
    """64 bits: each is 1 if set in over half of the hashes of the text's word shingles; 0 without words.

    Words are split at ASCII white space and A-Z are lower-cased.  A text of
    fewer than ``n`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) >= n else iter([b" ".join(words)])
    total = max(1, len(words) - n + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, SHINGLES_AT_ONCE):
        size = min(SHINGLES_AT_ONCE, total - at)
        hashes = np.fromiter((digest(next(shingles), 42) for _ in range(size)), dtype="<u8", count=size)
        ones += np.add.reduce(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` as a signed 64-bit column."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in thrifty(batches):
            yield pd.Series(np.array([fingerprint(t, n) for t in texts], dtype=np.uint64).astype(np.int64))

    return compute(text)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the code's generator; codewords have 0."""
    words = words.copy()
    for bit in range(PART_BITS - 1, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def nearby_codewords(max_bits: int) -> list[np.ndarray]:
    """For each number of changed bits: by syndrome, the differences to codewords first reached with them.

    Rows are padded with -1.
    """
    out = []
    for extra in range(max_bits + 1):
        weights = range(COVERING_RADIUS + 1) if not extra else [COVERING_RADIUS + extra]
        errors = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(PART_BITS), w)])
        of = syndromes(errors)
        order = np.argsort(of, kind="stable")
        counts = np.bincount(of, minlength=2048)
        table = np.full((2048, counts.max()), -1)
        table[of[order], np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)] = errors[order]
        out.append(table)
    return out


def anchors_column(prints: Column, max_bits: int) -> Column:
    """Every anchor of each fingerprint, its home first."""

    @F.pandas_udf("array<long>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        near = nearby_codewords(max_bits)
        for values in thrifty(batches):
            out = []
            for block in np.array_split(values.to_numpy(dtype=np.int64), len(values) // 1024 + 1):
                a, b = block & PART_MASK, block >> PART_BITS & PART_MASK
                sa, sb, parts = syndromes(a), syndromes(b), []
                for i in range(max_bits + 1):
                    for j in range(max_bits + 1 - i):
                        x, y = near[i][sa], near[j][sb]
                        keys = (a[:, None] ^ x)[:, :, None] << PART_BITS | (b[:, None] ^ y)[:, None, :]
                        keys[(x < 0)[:, :, None] | (y < 0)[:, None, :]] = -1
                        parts.append(keys.reshape(len(block), -1))
                out += [keys[keys >= 0] for keys in np.concatenate(parts, axis=1)]
            yield pd.Series(out)

    return compute(prints)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``u`` > ``v`` of the distinct values in column ``print`` that differ by ``max_bits`` bits at most."""
    placed = stored(prints.select("print", anchors_column(F.col("print"), max_bits).alias("anchors")), "anchors")
    homes = placed.select(F.col("anchors")[0].alias("anchor"), F.col("print").alias("v"))
    guests = placed.select(F.explode("anchors").alias("anchor"), F.col("print").alias("u"))
    return homes.join(guests, "anchor").where(
        (F.col("u") > F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)).select("u", "v")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``same`` (a hash of the text), ``print``, ``root`` and ``component``.

    ``print`` is the fingerprint as a signed number, ``root`` names the group
    by its smallest fingerprint and ``component`` by its smallest id.

    Documents link when their fingerprints differ by ``max_bits`` bits at
    most.  Null, empty and blank texts have fingerprint 0 and link like any
    others.  Equal fingerprints are one node of the graph, so a group of
    copies costs one comparison however large it is.  Rows without an id take
    part, but name a component only if all its ids are null.
    """
    ship_package(docs.sparkSession)
    marked = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("same"), fingerprint_column(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = smallest_reachable(near_links(prints, max_bits))
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root")
    return marked.join(named, "print").select("id", "same", "print", "root", "component")
