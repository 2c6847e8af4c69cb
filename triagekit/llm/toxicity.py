"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

FTRL-Proximal learns one rate per coordinate and keeps most weights at exactly
zero, so the model is a small table that every executor can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.memory import release_memory, thrifty
from triagekit.llm.wordbytes import chunks, distinct, fold
from triagekit.session import ship_package

BITS = 20
SHARD_ROWS = 4000
MAX_ROWS = 32_000
EPOCHS = 4
#: Coordinates seen in fewer texts of a shard are left out, as they would only learn single texts by heart.
LEAST_TEXTS = 8
ALPHA, BETA, L1, L2 = 2.0, 1.0, 12.0, 0.0


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all words, word pairs and pairs with one word between, and the text of each."""
    words = fold(texts)
    one = words.hashes()
    coordinates, owners = [one], [words.text_of]
    for gap, salt in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        same = words.text_of[gap:] == words.text_of[:-gap]
        pair = (one[:-gap] * np.uint64(salt) + one[gap:]) * np.uint64(0x9E3779B97F4A7C15)
        coordinates.append(pair[same])
        owners.append(words.text_of[gap:][same])
    return (np.concatenate(coordinates) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def calibration(logits: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make logits fit the labels best, by Newton steps.

    Sparsity shrinks weights, which this undoes.  Softened labels (Platt's)
    keep the slope finite where the classes are apart.
    """
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    at = np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        curve = (x * (costs * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, x.T @ (costs * (target - p)) - 1e-3 * (at - [1, 0])), -1, 1)
    return float(max(at[0], 0)), float(at[1])


def fit_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """FTRL-Proximal over one shard of ``text`` and ``label``: its nonzero weights; coordinate -1 is the bias."""
    rows = rows.sort_values(["label", "text"]).sample(frac=1, random_state=7)
    examples = []
    for part in chunks(rows["text"]):
        coordinates, owners = features(part)
        pairs = distinct(owners << BITS | coordinates)
        cuts = np.searchsorted(pairs >> BITS, np.arange(1, len(part)))
        examples += [np.append(x & ((1 << BITS) - 1), 1 << BITS) for x in np.split(pairs, cuts)]
    seen_in = np.bincount(np.concatenate(examples), minlength=(1 << BITS) + 1) if examples else np.zeros(0)
    seen_in[-1:] = LEAST_TEXTS
    examples = [at[seen_in[at] >= LEAST_TEXTS] for at in examples]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    labels = rows["label"].to_numpy(dtype=float)
    # The rarer class counts more, so that the even odds at a score of 0.5 suit both.
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    costs = np.where(labels == 1, (1 - share) / share, share / (1 - share)).clip(1) ** 0.5

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for at, label, cost in zip(examples, labels, costs.tolist()):
            w = weights(at)
            gradient = cost * (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label)
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    found = np.flatnonzero(n)
    w = weights(found)
    z[found] = w
    slope, shift = calibration(np.array([z[at].sum() for at in examples]), labels, costs**2)
    w = w * slope + np.where((found == 1 << BITS), shift, 0)
    del examples, z, n
    release_memory()
    return pd.DataFrame({"coordinate": np.where(found == 1 << BITS, -1, found)[w != 0], "weight": w[w != 0]})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_ROWS,
) -> pd.DataFrame:
    """Weights (``coordinate``, ``weight``) learnt from the labelled rows of ``docs``; 2**20 at most, mostly far fewer.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of the
    id.  They are dealt into shards of about ``SHARD_ROWS`` that learn apart;
    the model is the mean of their weights.  Null labels, labels other than 0 and 1, and
    unmatched ids are left out.  Without usable rows the model is empty and
    every score is 0.5.
    """
    ship_package(docs.sparkSession)
    usable = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    n = usable.count()
    keep = min(1.0, max_rows / max(1, n))
    n_shards = round(min(n, max_rows) / SHARD_ROWS) or 1
    chosen = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(keep * (1 << 20)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    shards = rows.select(F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(n_shards)).alias("shard"), "text", "label")
    fitted = shards.groupBy("shard").applyInPandas(fit_shard, "coordinate long, weight double")
    return fitted.groupBy("coordinate").agg((F.sum("weight") / n_shards).alias("weight")).toPandas()


def score_column(spark, model: pd.DataFrame, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of a text without words."""
    dense = np.zeros(1 << BITS, dtype=np.float32)
    inner = model[model["coordinate"] >= 0]
    dense[inner["coordinate"].to_numpy(dtype=np.int64)] = inner["weight"]
    bias = float(model.loc[model["coordinate"] < 0, "weight"].sum())
    shared = spark.sparkContext.broadcast(dense)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = shared.value
        for texts in thrifty(batches):
            totals = []
            for part in chunks(texts):
                coordinates, owners = features(part)
                live = weights[coordinates] != 0
                pairs = distinct(owners[live] << BITS | coordinates[live])
                totals.append(np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], minlength=len(part)))
            logits = np.concatenate([np.zeros(0), *totals]) + bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -35, 35))))

    return score(text)
