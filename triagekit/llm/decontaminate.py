"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

A window is ten consecutive words of a benchmark item (an item of fewer words
is one window).  Blocks of the text are looked up in a shift table that says
how far the search can jump.  Where it cannot jump, the words there are
compared with the windows.  Only the tables of a fixed size are sent to all
tasks; the windows themselves stay in a table that is joined with the few
places found, so a benchmark may be as large as a corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType

from triagekit.llm.memory import thrifty
from triagekit.llm.tables import stored
from triagekit.llm.wordbytes import SPACE, chunks, fold
from triagekit.session import ship_package

WINDOW_WORDS = 10
LANE = 1024
#: Windows are searched in classes of similar length, as the shortest possible one limits every jump.
SHORTEST = (3, 5, 8, 16, 32, 64)
SLOT_BITS, PAIR_BITS = 20, 22
NONE = 255


def item_windows(text: str | None, n: int = WINDOW_WORDS) -> set[bytes]:
    """Each window of an item, as its words with one space around each."""
    words = bytes(fold([(text or "").encode("utf-8", "replace")]).flat).split()
    return {b" " + b" ".join(words[i:i + n]) + b" " for i in range(max(1, len(words) - n + 1))} if words else set()


@F.pandas_udf(ArrayType(BinaryType()))
def _windows(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in thrifty(batches):
        yield pd.Series([list(item_windows(text)) for text in texts], dtype=object)


def blocks(flat: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The block of ``width`` bytes at each position, as a number.  ``flat`` has 8 spare bytes at its end."""
    every = np.ndarray((len(flat) - 7,), dtype="<u8", buffer=flat, strides=(1,))
    return every[at] & np.uint64((1 << 8 * width) - 1)


def slots(values: np.ndarray, bits: int) -> np.ndarray:
    return values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)


class SearchTables:
    """Tables of a fixed size that tell where a window can be, whatever the number of windows.

    For each length class, ``shift`` holds how far to jump from a block, and
    ``counts`` is 0 for the numbers of words its windows have.  ``pairs`` is 0
    for the first and last blocks that occur together.  All are views of
    ``flat``, where a smaller value always wins.
    """

    def __init__(self) -> None:
        n, shifts = len(SHORTEST), len(SHORTEST) << SLOT_BITS
        self.flat = np.full(shifts + (1 << PAIR_BITS) + n * (WINDOW_WORDS + 1), NONE, dtype=np.uint8)
        self.shift = self.flat[:shifts].reshape(n, -1)
        self.pairs = self.flat[shifts:shifts + (1 << PAIR_BITS)]
        self.counts = self.flat[shifts + (1 << PAIR_BITS):].reshape(n, -1)

    @classmethod
    def of(cls, at: np.ndarray, value: np.ndarray) -> SearchTables:
        tables = cls()
        tables.flat[at] = value
        return tables

    def add(self, windows: list[bytes]) -> None:
        by_class = defaultdict(list)
        for window in windows:
            by_class[bisect_right(SHORTEST, len(window)) - 1].append(window)
        for kind, group in by_class.items():
            m = SHORTEST[kind]
            width = min(8, m)
            heads = np.frombuffer(b"".join(w[:m] for w in group) + bytes(8), dtype=np.uint8)
            starts = np.arange(len(group)) * m
            for at in range(m - width + 1):
                found = slots(blocks(heads, starts + at, width), SLOT_BITS)
                self.shift[kind, found] = np.minimum(self.shift[kind, found], m - width - at)
            self.pairs[self.pair_slots(heads, starts, m, width)] = 0
            self.counts[kind, [w.count(b" ") - 1 for w in group]] = 0

    def pair_slots(self, flat: np.ndarray, begin: np.ndarray, m: int, width: int) -> np.ndarray:
        first, last = blocks(flat, begin, width), blocks(flat, begin + m - width, width)
        return slots(first * np.uint64(0xC2B2AE3D27D4EB4F) ^ last, PAIR_BITS)

    def places(self, flat: np.ndarray, size: int, kind: int) -> np.ndarray:
        """Where windows of a length class can begin in the first ``size`` bytes."""
        m, shift = SHORTEST[kind], self.shift[kind]
        width = min(8, m)
        end = size - width + 1
        at = np.arange(m - width, end, LANE)
        stop = np.minimum(at + LANE, end)
        stuck = [np.zeros(0, dtype=np.int64)]
        while len(at):
            jump = np.minimum(shift[slots(blocks(flat, at, width), SLOT_BITS)], m - width + 1)
            stuck.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            if not going.all():
                at, stop = at[going], stop[going]
        begin = np.concatenate(stuck) - (m - width)
        return begin[(flat[begin] == SPACE) & (self.pairs[self.pair_slots(flat, begin, m, width)] == 0)]

    def search(self, texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
        """For each text, what may be windows: their first words, numbers of words, and the words themselves."""
        words = fold(texts)
        found = [([], [], []) for _ in texts]
        if len(words.starts):
            raw, flat = words.flat.tobytes(), np.append(words.flat, np.zeros(8, dtype=np.uint8))
            spaces = np.flatnonzero(words.flat == SPACE)
            counts = words.counts()
            first_word = np.cumsum(counts) - counts
            for kind, n in np.argwhere(self.counts == 0).tolist():
                begin = self.places(flat, len(raw), kind)
                word = np.searchsorted(words.starts, begin + 1)
                inside = word + n <= len(words.starts)
                begin, word = begin[inside], word[inside]
                end = spaces[np.searchsorted(spaces, words.starts[word + n - 1])] + 1
                text = words.text_of[word]
                longest = SHORTEST[kind + 1] if kind + 1 < len(SHORTEST) else np.inf
                whole = (words.starts[word] == begin + 1) & (words.text_of[word + n - 1] == text) & (end - begin >= SHORTEST[kind]) & (end - begin < longest)
                for i, at, a, b in zip(*(x[whole].tolist() for x in (text, word - first_word[text], begin, end))):
                    for held, value in zip(found[i], (at, n, raw[a:b])):
                        held.append(value)
        yield from found


def fit_tables(windows: DataFrame) -> SearchTables:
    """The tables of the column ``window`` of all rows; every task makes its own, and the smallest values are kept."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = SearchTables()
        for batch in thrifty(batches):
            tables.add(batch["window"].to_pylist())
        at = np.flatnonzero(tables.flat != NONE)
        yield pa.RecordBatch.from_pydict({"at": at, "value": tables.flat[at].astype(np.int32)})

    found = windows.select("window").mapInArrow(fit, "at long, value int").groupBy("at").agg(F.min("value").alias("value")).toArrow()
    return SearchTables.of(found["at"].to_numpy(), found["value"].to_numpy())


def merged(ranges: list[list[int]]) -> list[list[int]]:
    """Ranges as few disjoint ones, in order."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


@F.pandas_udf(ArrayType(IntegerType()))
def _merged(column: pd.Series) -> pd.Series:
    return pd.Series([[x for r in merged([list(r) for r in ranges]) for x in r] for ranges in column], dtype=object)


@F.pandas_udf(LongType())
def _word_count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in thrifty(batches):
        yield pd.Series([n for part in chunks(texts) for n in fold(part).counts().tolist()], dtype="int64")


def search_column(spark, tables: SearchTables, text: Column) -> Column:
    """:meth:`SearchTables.search` of each text."""
    shared = spark.sparkContext.broadcast(tables.flat)

    @F.pandas_udf("at array<int>, n array<int>, window array<binary>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = SearchTables.of(slice(None), shared.value)
        for texts in thrifty(batches):
            yield pd.DataFrame([found for part in chunks(texts) for found in tables.search(part)], columns=["at", "n", "window"])

    return search(text)


def contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``row`` (the input row) and ``hits``.

    ``hits`` holds ``n_words``, ``spans`` (start and end of each hit run of
    words, flattened) and ``items`` (ids of the items found, as strings).
    Texts that are null or hold no words have no hits; items without words
    are never found; windows of an item without an id hit words but name no
    item; repeated items count once.  An empty table of documents gives an
    empty result, an empty benchmark no hits.  Texts count as a whole, however
    long; equal texts are compared with the windows once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    windows = stored(benchmark.select(
        F.col(item_id).cast("string").alias("item"), F.explode(_windows(F.col(item_text))).alias("window")).distinct(), "benchmark-windows")
    text = F.col(text_col)
    # Two hashes with different methods stand for a text.
    key = [F.xxhash64(text).alias("same"), F.hash(text).alias("check")]
    found = docs.select(*key, search_column(spark, fit_tables(windows), text).alias("found"))
    places = stored(found.select("same", "check", F.inline(F.arrays_zip("found.at", "found.n", "found.window"))), "benchmark-places")
    hits = stored(places.distinct().join(windows, "window").groupBy("same", "check").agg(
        F.collect_set(F.array("at", F.col("at") + F.col("n"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("spans", _merged("spans")), "benchmark-hits")
    rows = docs.select(F.struct("*").alias("row"), *key, _word_count(text).alias("n_words"))
    return rows.join(hits, ["same", "check"], "left").select("row", F.struct(
        "n_words", F.coalesce("spans", F.array().cast("array<int>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items")).alias("hits"))


def hit_words(spans: Column) -> Column:
    """Number of words in flattened ranges: every end less every start."""
    return F.aggregate(
        F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x)
