"""Languages of words and texts by a linear-chain conditional random field.

Every word gets a score for each language from its affixes (the n-grams at its
edges), its other n-grams and itself, if the lexicon of frequent words has it.
Learned transitions tell how readily a text switches its language from one word
to the next.  Forward and backward passes give the probability of each language
for each word, also in texts that mix several; a text's language is the one
with the largest mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from triagekit.llm.memory import release_memory, thrifty
from triagekit.llm.wordbytes import BREAK, SPACE, Words, chunks, fold
from triagekit.session import ship_package

BITS = 18
GRAMS = (2, 3, 4)
#: Words that begin at least so many times in a shard make the lexicon.
LEAST_USES = 20
MAX_ROWS = 4000
SHARD_ROWS = 1000
EPOCHS = 3
RATE = 0.3
#: Training chains change the text after so many words.
RUN_WORDS = 30
TRAIN_BYTES = 1 << 16
BLOCK = 128
UNKNOWN = "und"
FOUND = StructType().add("lang", StringType()).add("score", DoubleType()).add("shares", MapType(StringType(), DoubleType()))


@dataclass
class Model:
    """``languages`` (sorted), ``weights`` (a row for each coordinate, row 0 stays zero) and ``step`` (log transition scores)."""

    languages: list[str]
    weights: np.ndarray
    step: np.ndarray


def coordinates(words: Words) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Coordinates of the n-grams that begin at each byte (0: none), where each word's bytes begin, and the words' own coordinates."""
    flat = np.append(words.flat, np.full(8, BREAK, dtype=np.uint8))
    begins = words.starts - 1
    flat = flat[begins[0]:]
    blank, out = flat == SPACE, []
    gram, inside = flat[:-8].astype(np.uint64) + np.uint64(1), flat[:-8] != BREAK
    for i in range(1, max(GRAMS)):
        nth = flat[i:len(flat) - 8 + i]
        gram = gram * np.uint64(257) + nth
        inside = inside & (nth != BREAK)
        if i + 1 in GRAMS:
            spread = gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
            out.append(np.where(inside, spread | np.uint64(1), np.uint64(0)).astype(np.int32))
        # A longer n-gram may end with a space, but not go on to the next word.
        inside = inside & ~blank[i:len(flat) - 8 + i]
    own = (words.hashes() * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - BITS)).astype(np.int32) & ~1
    return out, begins - begins[0], own


def scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """The score of every language for every word."""
    grams, begins, own = coordinates(words)
    total = sum(weights[at] for at in grams)
    return np.add.reduceat(total, begins, axis=0).astype(np.float64) + weights[own]


def marginals(score: np.ndarray, fresh: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, and the expected number of each transition.

    ``fresh`` marks words that begin a chain.  All words are passed through in
    blocks side by side: first what each block does to any state before it, then
    the states between blocks, then the states inside.
    """
    n, k = score.shape
    n_blocks = -(-n // BLOCK)
    emit = np.ones((n_blocks * BLOCK, k))
    emit[:n] = np.exp(score - score.max(axis=1, keepdims=True)) + 1e-30
    cut = np.ones(n_blocks * BLOCK, dtype=bool)
    cut[:n] = fresh
    emit, cut = emit.reshape(n_blocks, BLOCK, k), cut.reshape(n_blocks, BLOCK)
    move = np.exp(step - step.max())

    def ahead(state: np.ndarray, at: int) -> np.ndarray:
        """Rows of states before a word to those after it."""
        moved = np.where(cut[:, at, None, None], state.sum(axis=2, keepdims=True), (state.reshape(-1, k) @ move).reshape(state.shape)) * emit[:, at, None]
        return moved / moved.sum(axis=(1, 2), keepdims=True)

    through = np.broadcast_to(np.eye(k), (n_blocks, k, k))
    for at in range(BLOCK):
        through = ahead(through, at)
    before, after = np.ones((n_blocks, 1, k)), np.ones((n_blocks, k))
    for b in range(1, n_blocks):
        state = before[b - 1] @ through[b - 1]
        before[b] = state / state.sum()
        state = through[-b] @ after[-b]
        after[-b - 1] = state / state.sum()
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    for at in range(BLOCK):
        before = ahead(before, at)
        forward[:, at] = before[:, 0]
    for at in reversed(range(BLOCK)):
        backward[:, at] = after
        seen = after * emit[:, at]
        after = np.where(cut[:, at, None], seen.sum(axis=1, keepdims=True), seen @ move.T)
        after /= after.sum(axis=1, keepdims=True)
    forward, backward, emit = (a.reshape(-1, k)[:n] for a in (forward, backward, emit))
    both = forward * backward
    into = (emit * backward)[1:]
    total = ((forward[:-1] @ move) * into).sum(axis=1)
    linked = ~fresh[1:]
    moves = move * (forward[:-1][linked].T @ (into[linked] / total[linked, None]))
    return both / both.sum(axis=1, keepdims=True), moves


def mixed_order(words: Words, seed: int) -> np.ndarray:
    """The words in runs of different texts: examples of texts that switch their language."""
    runs = np.arange(len(words.starts)) // RUN_WORDS
    dealt = np.random.default_rng(seed).permutation(runs[-1] + 1)
    return np.argsort(dealt[runs], kind="stable")


def fit_shard(rows: pd.DataFrame, languages: list[str]) -> pd.DataFrame:
    """Weights of one shard of ``text`` and ``lang`` by adaptive gradient steps; coordinates from 2**BITS on are transitions."""
    rows = rows.sort_values(["lang", "text"]).sample(frac=1, random_state=7)
    k, size = len(languages), 1 << BITS
    parts, at = [], 0
    for texts in chunks(rows["text"], TRAIN_BYTES):
        words = fold(texts)
        if len(words.starts):
            label = np.searchsorted(languages, rows["lang"].iloc[at:at + len(texts)])[words.text_of]
            parts.append((words, label, *coordinates(words)))
        at += len(texts)
    uses = sum((np.bincount(own, minlength=size) for *_, own in parts), np.zeros(size, dtype=np.int64))
    weights, steps = np.zeros((size + k, k)), np.full((size + k, k), 1.0)
    known = np.eye(k)
    for epoch in range(EPOCHS):
        for i, (words, label, grams, begins, own) in enumerate(parts):
            own = np.where(uses[own] >= LEAST_USES, own, 0)
            order = mixed_order(words, epoch * len(parts) + i)
            fresh = np.zeros(len(order), dtype=bool)
            fresh[0] = True
            score = np.add.reduceat(sum(weights[at] for at in grams), begins, axis=0) + weights[own]
            found, moves = marginals(score[order], fresh, weights[size:])
            wrong = np.empty_like(found)
            wrong[order] = found - known[label[order]]
            owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(grams[0]))))
            touched = np.concatenate([*grams, own])
            who = np.concatenate([*[owner] * len(grams), np.arange(len(own))])
            gradient = np.stack([np.bincount(touched, wrong[who, j], minlength=size + k) for j in range(k)], axis=1)
            gradient[0] = 0
            gradient[size:] = moves - known[label[order[:-1]]].T @ known[label[order[1:]]]
            steps += gradient**2
            weights -= RATE * gradient / np.sqrt(steps)
    del parts
    release_memory()
    kept, lang = np.nonzero(np.abs(weights) > 1e-3)
    return pd.DataFrame({"coordinate": kept * k + lang, "weight": weights[kept, lang]})


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = MAX_ROWS) -> Model:
    """A model learnt from whole texts whose language is known; meant for up to some dozens of languages.

    At most about ``max_rows`` rows are used, as many of each language as there
    are if they are rare, chosen by a hash of the id.  They are dealt into
    shards of about ``SHARD_ROWS`` that learn apart; the model is the mean of
    their weights.  Rows without text or language are left out.  Without usable
    rows the model has no languages.
    """
    ship_package(docs.sparkSession)
    usable = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((1 << BITS, 0), dtype=np.float32), np.zeros((0, 0)))
    share = {lang: min(1.0, max_rows / len(languages) / n) for lang, n in counts.items()}
    n_shards = round(sum(counts[lang] * share[lang] for lang in languages) / SHARD_ROWS) or 1
    limit = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (lang, int(share[lang] * (1 << 20))))), F.col("lang"))
    chosen = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < limit)
    shards = chosen.select(F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(n_shards)).alias("shard"), "text", "lang")
    fitted = shards.groupBy("shard").applyInPandas(lambda rows: fit_shard(rows.drop(columns="shard"), languages), "coordinate long, weight double")
    found = fitted.groupBy("coordinate").agg((F.sum("weight") / n_shards).alias("weight")).toArrow()
    weights = np.zeros(((1 << BITS) + len(languages)) * len(languages))
    weights[found["coordinate"].to_numpy()] = found["weight"].to_numpy()
    weights = weights.reshape(-1, len(languages))
    return Model(languages, weights[:1 << BITS].astype(np.float32), weights[1 << BITS:])


def text_shares(texts: list[bytes], model: Model) -> np.ndarray:
    """The mean probability of each language over the words of each lower-cased text; zeros without words."""
    words = fold(texts)
    if not len(words.starts) or not model.languages:
        return np.zeros((len(texts), len(model.languages)))
    found, _ = marginals(scores(words, model.weights), np.diff(words.text_of, prepend=-1) != 0, model.step)
    total = np.stack([np.bincount(words.text_of, column, minlength=len(texts)) for column in found.T], axis=1)
    return total / np.maximum(words.counts(), 1)[:, None]


def language_column(spark, model: Model, text: Column) -> Column:
    """``lang``, ``score`` (the mean probability of that language over the text's words) and ``shares`` (those of all, by language).

    A text that is null or has no letter is ``und`` with a score of 0, and so is
    every text if the model has no languages.  Ties go to the language that
    sorts first.  A text counts as a whole, however long; memory grows with the
    longest text.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in thrifty(batches):
            rows = []
            for part in chunks(texts):
                for share in text_shares(part, model).tolist():
                    best = max(share, default=0)
                    rows.append((model.languages[share.index(best)], best, dict(zip(model.languages, share))) if best else (UNKNOWN, 0.0, None))
            yield pd.DataFrame(rows, columns=FOUND.names)

    return found(F.when(text.rlike(r"\p{L}"), F.lower(text)))
