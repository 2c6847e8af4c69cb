"""Languages of words and texts, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from triagekit.llm import languages, queries
from triagekit.llm.wordbytes import fold

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ich", "ung", "ent", "örb"], "cc": ["éa", "oux", "ille", "eau", "tio"]}


@pytest.fixture()
def made_up(rng):
    """Makes words of a made-up language."""
    return lambda lang, n: " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture()
def trained(spark, made_up):
    rows = [(i, made_up(lang, 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 80 + ["aa"] * 100)]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, made_up("aa", 5), None)]
    return languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def plain_marginals(score, fresh, step):
    """Forward and backward passes word by word."""
    n, k = score.shape
    move, emit, forward, backward, moves = np.exp(step), np.exp(score), np.zeros((n, k)), np.ones((n, k)), np.zeros((k, k))
    for t in range(n):
        forward[t] = (np.ones(k) if fresh[t] else forward[t - 1] @ move) * emit[t]
        forward[t] /= forward[t].sum()
    for t in range(n - 2, -1, -1):
        if not fresh[t + 1]:
            backward[t] = move @ (emit[t + 1] * backward[t + 1])
            backward[t] /= backward[t].sum()
    for t in range(1, n):
        if not fresh[t]:
            pair = np.outer(forward[t - 1], emit[t] * backward[t]) * move
            moves += pair / pair.sum()
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), moves


@pytest.mark.parametrize("n", [1, 2, languages.BLOCK, 5 * languages.BLOCK + 3])
def test_marginals_match_a_word_by_word_pass(n):
    made = np.random.default_rng(n)
    fresh = made.random(n) < 0.03
    fresh[0] = True
    args = made.normal(size=(n, 3)) * 4, fresh, made.normal(size=(3, 3))
    for got, want in zip(languages.marginals(*args), plain_marginals(*args)):
        assert np.allclose(got, want, atol=1e-9)


def test_scores_of_a_word_do_not_depend_on_its_neighbours():
    weights = np.random.default_rng(1).normal(size=(1 << languages.BITS, 2)).astype(np.float32)
    weights[0] = 0
    alone = languages.scores(fold(["garçon".encode()]), weights)
    among = languages.scores(fold([b"a", "le GARçON, x".encode(), b"", b"b"]), weights)
    assert np.allclose(alone[0], among[2], atol=1e-4)


def test_languages_of_unseen_texts(spark, trained, made_up):
    texts = [(i, made_up(lang, 40), lang, 1) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    odd = [(100, None, "und", 1), (101, "", "und", 1), (102, " 12 -- 7\n", "und", 1), (103, made_up("cc", 60_000), "cc", 1)]
    df = spark.createDataFrame(texts + odd, "doc_id long, text string, want string, score int")
    got = df.select("doc_id", "want", languages.language_column(spark, trained, F.col("text")).alias("found")).collect()
    assert [(r.doc_id, r.found.lang) for r in got if r.found.lang != r.want] == []
    assert all(r.found.score == 0 if r.want == "und" else 0.9 < r.found.score <= 1 for r in got)


def test_code_switched_texts_are_labelled_word_by_word(trained, made_up):
    words = fold([f"{made_up('aa', 30)} {made_up('bb', 30)} {made_up('aa', 30)}".encode()])
    found, _ = languages.marginals(languages.scores(words, trained.weights), np.arange(90) == 0, trained.step)
    want = np.repeat([0, 1, 0], 30)
    assert (found.argmax(axis=1) == want).mean() > 0.95
    assert (np.diag(trained.step) > trained.step.mean(axis=1)).all()


def test_languages_without_training_rows(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, None, "aa")], "doc_id long, text string, lang string")
    model = languages.fit_languages(df)
    assert model.languages == []
    assert {tuple(r.found)[:2] for r in df.select(languages.language_column(spark, model, F.col("text")).alias("found")).collect()} == {("und", 0.0)}
    assert df.limit(0).select(languages.language_column(spark, model, F.col("text"))).collect() == []


def test_held_out_accuracy(spark, sf001):
    got = queries.document_languages(spark, sf001)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    kept = got.where("held_out").join(docs, "doc_id")
    assert got.count() == docs.count() and kept.where("lang_pred = lang").count() > 0.98 * kept.count()
