"""Remove passages that already occurred earlier in the corpus.

Two kinds of windows are compared: every three consecutive lines, and runs of
forty words that may begin and end anywhere.  A window that occurs more than
once keeps its first occurrence (smallest id, then smallest position); later
occurrences are removed, overlapping ones as one merged run.

Runs of words begin at places chosen by the words themselves, so copies of a
passage are cut alike whatever surrounds them: of any eleven words in a row,
the one with the smallest hash begins a run.  Any fifty words in a row
therefore hold a whole run.  Runs also begin and end at every line break, so
that passages of whole lines go completely; of a passage that begins or ends
inside a line, up to ten words at that end can stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from triagekit.llm.memory import thrifty
from triagekit.llm.tables import stored
from triagekit.llm.wordbytes import chunks
from triagekit.session import ship_package

WINDOW = 3
RUN_WORDS = 40
CHOICE_WORDS = 11
LONG_WORD = 64
TEXTS_AT_ONCE = 256
FILTER_BITS = 26

WINDOWS = "array<struct<hi: long, lo: long, pos: int, own: boolean>>"
CUT = StructType().add("text", StringType()).add("n_lines", IntegerType()).add("n_removed", IntegerType())

_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
# Powers of two factors that differ in their second bit, so that neither half of a digest tells the other.
_MIX = np.cumprod(np.tile(np.array([0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F], dtype=np.uint64), (RUN_WORDS, 1)), axis=0)


def line_offsets(text: str) -> list[int]:
    """Where each line of ``text`` begins, and the end of the text plus one."""
    out, at = [0], text.find("\n")
    while at >= 0:
        out.append(at + 1)
        at = text.find("\n", at + 1)
    return [*out, len(text) + 1]


def text_windows(text: str | None) -> tuple[list[bytes], list[int], list[int]]:
    """Digests of a text's windows, their positions, and positions that repeat an earlier window of it.

    A text of fewer than three lines is one window; blank windows are left out.
    """
    if not text or text.isspace():
        return [], [], []
    offsets = line_offsets(text)
    seen, positions, repeats = {}, [], []
    width = min(WINDOW, len(offsets) - 1)
    for i in range(len(offsets) - width):
        window = text[offsets[i]:offsets[i + width] - 1]
        if not window or window.isspace():
            continue
        digest = xxhash.xxh3_128_digest(window.encode("utf-8", "replace"), seed=width)
        if digest in seen:
            repeats.append(i)
        else:
            seen[digest] = i
            positions.append(i)
    return list(seen), positions, repeats


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all their bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in bytes that begin and end with white space."""
    blank = raw <= ord(" ")
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from eight bytes at a time; long words are hashed singly.  ``raw`` has 8 spare bytes at its end."""
    every = np.ndarray((len(raw) - 7,), dtype="<u8", buffer=raw, strides=(1,))
    sizes = ends - starts
    hashes = scrambled(every[starts] & _FIRST_BYTES[np.minimum(sizes, 8)])
    more = np.flatnonzero(sizes > 8)
    for at in range(8, LONG_WORD, 8):
        more = more[sizes[more] > at]
        block = every[starts[more] + at] & _FIRST_BYTES[np.minimum(sizes[more] - at, 8)]
        hashes[more] = scrambled(hashes[more] * np.uint64(0x9E3779B97F4A7C15) + block + np.uint64(1))
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(raw[starts[i]:ends[i]])
    return hashes


def chosen_words(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Words with the smallest hash among some ``CHOICE_WORDS`` in a row that hold them, each text by itself."""
    gap = CHOICE_WORDS - 1
    at = np.arange(len(hashes)) + text_of * gap
    row = np.full(at[-1] + 1 + 2 * gap, np.iinfo(np.uint64).max)
    row[at + gap] = hashes
    least = reduce(np.minimum, (row[i:len(row) - gap + i] for i in range(CHOICE_WORDS)))
    most = reduce(np.maximum, (least[i:len(least) - gap + i] for i in range(CHOICE_WORDS)))
    return np.flatnonzero(hashes == most[at])


def word_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: digests of its runs of words (two columns), their first words, and which repeat an earlier run of it.

    Words are split at ASCII white space and control characters, whose kind and amount don't matter.
    """
    raw = np.frombuffer(b"\n".join([b"", *texts, bytes(8)]), dtype=np.uint8)
    starts, ends = word_spans(raw)
    first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    at, text_of = np.zeros(0, dtype=np.int64), np.repeat(np.arange(len(texts)), np.diff(first))
    digests, again = np.zeros((0, 2), dtype=np.int64), np.zeros(0, dtype=bool)
    if len(starts) >= RUN_WORDS:
        hashes = word_hashes(raw, starts, ends)
        breaks = np.searchsorted(starts, np.flatnonzero(raw == ord("\n")))
        begins = np.zeros(len(starts) + 1, dtype=bool)
        begins[chosen_words(hashes, text_of)] = begins[breaks] = begins[np.maximum(breaks - RUN_WORDS, 0)] = True
        at = np.flatnonzero(begins[:len(starts) - RUN_WORDS + 1])
        at = at[at + RUN_WORDS <= first[text_of[at] + 1]]
        digests = scrambled(np.lib.stride_tricks.sliding_window_view(hashes, RUN_WORDS)[at] @ _MIX).view(np.int64)
        key = digests[:, 0] + text_of[at]
        order = np.argsort(key, kind="stable")
        twice = np.flatnonzero(np.diff(key[order]) == 0)
        a, b = order[twice], order[twice + 1]
        again = np.zeros(len(at), dtype=bool)
        again[b[(digests[a] == digests[b]).all(axis=1) & (text_of[at[a]] == text_of[at[b]])]] = True
    parts = np.searchsorted(at, first)
    for i, (a, b) in enumerate(zip(parts[:-1], parts[1:])):
        yield digests[a:b], at[a:b] - first[i], again[a:b]


def all_windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts in a row: where each text's begin (and the end), digests, positions, and which repeat an earlier one of their text.

    The position is the first line, or for a run of words the bitwise
    complement of its first word.
    """
    runs = (run for part in chunks(texts) for run in word_runs(part))
    sizes, digests, positions, own = [0], [np.zeros((0, 2), dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=bool)]
    for text, (run_digests, words, again) in zip(texts, runs):
        found, at, repeats = text_windows(text)
        digests += [np.frombuffer(b"".join(found) + bytes(16 * len(repeats)), dtype=np.int64).reshape(-1, 2), run_digests]
        positions += [np.array(at + repeats, dtype=np.int64), ~words]
        own += [np.arange(len(at) + len(repeats)) >= len(at), again]
        sizes.append(len(at) + len(repeats) + len(words))
    return np.cumsum(sizes), np.concatenate(digests), np.concatenate(positions), np.concatenate(own)


def as_lists(starts: np.ndarray, keep: np.ndarray, values: pa.Array) -> pa.Array:
    """One list for each text, of the values of its windows in ``keep``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(keep)])[starts], pa.int32()), values)


def in_parts(texts: pa.Array, lists: Callable[[list[str | None]], pa.Array]) -> pa.Array:
    """``lists`` of all texts, made from a few at a time to need little memory."""
    return pa.concat_arrays([lists(texts.slice(i, TEXTS_AT_ONCE).to_pylist()) for i in range(0, max(1, len(texts)), TEXTS_AT_ONCE)])


@F.arrow_udf(ArrayType(LongType()))
def _digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def lists(texts):
        starts, digests, _, own = all_windows(texts)
        return as_lists(starts, ~own, pa.array(digests[~own, 1]))

    for texts in thrifty(batches):
        yield in_parts(texts, lists)


def windows_column(text: Column, repeated) -> Column:
    """Each text's windows whose bit is set in the broadcast table, and all that repeat an earlier one of their text (``own``)."""

    @F.arrow_udf(WINDOWS)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def lists(texts):
            starts, digests, positions, own = all_windows(texts)
            keep = own | marked(repeated.value, digests[:, 1])
            columns = digests[keep, 0], digests[keep, 1], positions[keep].astype(np.int32), own[keep]
            return as_lists(starts, keep, pa.StructArray.from_arrays([pa.array(c) for c in columns], ["hi", "lo", "pos", "own"]))

        for texts in thrifty(batches):
            yield in_parts(texts, lists)

    return compute(text)


def marked(table: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Whether the bit of each digest is set in the table."""
    slot = digests & (1 << FILTER_BITS) - 1
    return (table[slot >> 6] >> (slot & 63) & 1).astype(bool)


def repeated_bits(texts: DataFrame) -> np.ndarray:
    """A bit table of fixed size with the bits of all digests that occur in more than one row.

    Other digests can share a bit, so it only spares windows that surely occur
    once the way to the exact comparison.
    """
    digests = texts.select(F.explode(_digests("text")).alias("lo"))
    slot = F.col("lo").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = (digests.groupBy("lo").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .groupBy(F.shiftright(slot, 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(lo & 63 as int)))").alias("bits"))).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return table


def without_words(line: bytes, spans: np.ndarray, covered: np.ndarray) -> bytes:
    """``line`` without its covered words; what is left around them is joined by one space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], covered, [True]]))).reshape(-1, 2).tolist()
    return b" ".join(line[spans[a, 0] if a else 0:spans[b - 1, 1] if b < len(spans) else len(line)] for a, b in edges)


def cut_windows(text: str | None, later: np.ndarray | None) -> tuple[str | None, int, int]:
    """``text`` without the windows at the positions ``later``; lines before; lines that went or lost words."""
    if not text:
        return text, 0, 0
    if later is None or not len(later):
        return text, text.count("\n") + 1, 0
    raw = b"\n%b\n" % text.encode("utf-8", "replace")
    flat = np.frombuffer(raw, dtype=np.uint8)
    spans = np.stack(word_spans(flat), axis=1)
    breaks = np.flatnonzero(flat == ord("\n"))
    first = np.searchsorted(spans[:, 0], breaks)
    gone = np.zeros(len(breaks) - 1, dtype=bool)
    for i in later[later >= 0].tolist():
        gone[i:i + WINDOW] = True
    covered, inside = np.zeros(len(spans), dtype=bool), np.zeros(len(spans) + 1, dtype=bool)
    for i in (~later[later < 0]).tolist():
        covered[i:i + RUN_WORDS] = True
        inside[i + 1:i + RUN_WORDS] = True
    n_words, n_covered = np.diff(first), np.diff(np.concatenate([[0], np.cumsum(covered)])[first])
    gone |= np.where(n_words > 0, n_covered == n_words, inside[first[:-1]])
    touched = ~gone & (n_covered > 0)
    kept = []
    for i in np.flatnonzero(~gone).tolist():
        start, (a, b) = breaks[i] + 1, first[i:i + 2]
        line = raw[start:breaks[i + 1]]
        kept.append(without_words(line, spans[a:b] - start, covered[a:b]) if touched[i] else line)
    return b"\n".join(kept).decode("utf-8"), len(gone), int((gone | touched).sum())


@F.pandas_udf(CUT)
def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, later in thrifty(batches):
        yield pd.DataFrame([cut_windows(t, p) for t, p in zip(texts, later)], columns=CUT.names)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (the input row), ``text`` (what is left), ``n_lines``, ``n_removed``.

    ``n_removed`` counts the lines that went or lost words.  Null and empty
    texts stay as they are.  Rows that share an id count as one document, so
    they keep the same passages.  Rows without an id come after all others, in an
    order given by a hash of their text, and equal texts among them count as one
    document.  An empty table gives an empty result.  Windows that surely occur once are left
    out first; the others are grouped with partial sums and joined back by
    digest, so a passage in a third of all documents is spread over tasks by
    the skew-join splitting.
    """
    spark = docs.sparkSession
    ship_package(spark)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = spark.sparkContext.broadcast(repeated_bits(narrow))
    windows = stored(narrow.select("id", F.xxhash64("text").alias("same"), F.inline(windows_column(F.col("text"), known))), "repeated-windows")
    shared = windows.where("not own")
    repeated = (shared.groupBy("hi", "lo").agg(
        F.min("id").alias("first"), F.min(F.when(F.col("id").isNull(), F.col("same"))).alias("first_same"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    later = shared.join(repeated, ["hi", "lo"]).where(
        "case when first is null then same > first_same else id is null or id > first end").select("id", "same", "pos")
    later = (later.unionByName(windows.where("own").select("id", "same", "pos"))
             .groupBy(F.col("id").alias("later_id"), F.col("same").alias("later_same")).agg(F.collect_set("pos").alias("later")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(later, F.col("id").eqNullSafe(F.col("later_id")) & (F.xxhash64("text") == F.col("later_same")), "left")
    return joined.select("row", _cut("text", "later").alias("cut")).select("row", "cut.*")
