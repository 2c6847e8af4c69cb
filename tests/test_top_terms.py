"""Top words and word pairs of the training file against a Python count."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StopWordsRemover

from datadirs import data_dir
from triagekit.plans import corpus_reports

WORD = re.compile(r"\b[a-zA-Z][a-zA-Z-]{2,}\b")


def python_top(texts, n, k=15, min_df=5):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    total, df = Counter(), Counter()
    for text in texts:
        tokens = [t for t in WORD.findall((text or "").lower()) if t not in stop]
        terms = tokens if n == 1 else [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
        counts = Counter(terms)
        total.update(counts)
        df.update(counts.keys())
    kept = sorted((t for t in total if df[t] >= min_df), key=lambda t: (-total[t], t))[:k]
    return [(i + 1, t, total[t], df[t]) for i, t in enumerate(kept)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("n,report", [(1, "top_ngrams"), (2, "top_bigrams")])
def test_top_terms_match_python(spark, tables, n, report):
    folder = data_dir(tables)
    texts = pq.read_table(os.path.join(folder, "abstracts_train.parquet")).column("medical_abstract").to_pylist()
    got = [(r["rank"], r["term"], r["n"], r["df"]) for r in getattr(corpus_reports, report)(spark, folder).orderBy("rank").collect()]
    assert got == python_top(texts, n)
