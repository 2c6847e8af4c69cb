"""Model invariants on sf0.01: vocabulary, optimality, feature forms, backends, round trip."""

from __future__ import annotations

import os
from collections import Counter
from functools import partial

import numpy as np
import pytest
import regex
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS
from triagekit.functions.network import by_layer, loss_and_gradient, packed
from triagekit.operators import models as M
from triagekit.plans import model_reports as MR
from triagekit.plans import training_jobs as TJ
from triagekit.session import ship_package

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def python_terms(text: str, stop: set[str]) -> list[str]:
    kept = [t for t in TOKEN.findall(text.lower()) if t not in stop]
    return kept + [f"{a} {b}" for a, b in zip(kept, kept[1:])]


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return MR.fitted_model(spark, sf001)


def test_vocabulary_matches_python(spark, sf001, trained):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    train = [r["medical_abstract"] for r in MR.split_rows(spark, sf001, ("train",)).collect()]
    df, total = Counter(), Counter()
    for text in train:
        terms = Counter(python_terms(text, stop))
        df.update(terms.keys())
        total.update(terms)
    n = len(train)
    kept = [t for t in df if 2 <= df[t] <= 0.95 * n]
    top = sorted(kept, key=lambda t: (-total[t], t))[:5000]
    expected = {t: (i, df[t], total[t]) for i, t in enumerate(sorted(top))}
    got = {r["term"]: (r["term_index"], r["df"], r["total"]) for r in MR.fit_vocabulary(spark, sf001).collect()}
    assert got == expected
    idf = {r["term"]: r["idf"] for r in MR.fit_idf(spark, sf001).collect()}
    t = sorted(top)[0]
    assert idf[t] == pytest.approx(np.log((1 + n) / (1 + df[t])) + 1, rel=1e-12)


def long_form(spark, sf001, split):
    rows = MR.tfidf_vectors(spark, sf001).where(F.col("split") == split).collect()
    out = {}
    for r in rows:
        out.setdefault(r["row_no"], {})[r["term_index"]] = r["weight"]
    return out


def test_unit_norm_and_vector_form_agree(spark, sf001, trained):
    weights = long_form(spark, sf001, "validation")
    for vec in weights.values():
        assert sum(w * w for w in vec.values()) == pytest.approx(1.0, abs=1e-12)
    model = TJ.load_model(trained.model_path)
    features = model.stages[:-2]
    from pyspark.ml import PipelineModel

    rows = PipelineModel(stages=features).transform(MR.split_rows(spark, sf001, ("validation",))).select("row_no", "features").collect()
    for r in rows:
        vec = r["features"]
        dense = dict(zip(vec.indices.tolist(), vec.values.tolist()))
        expected = weights.get(r["row_no"], {})
        assert dense.keys() == expected.keys()
        for k, v in dense.items():
            assert v == pytest.approx(expected[k], abs=1e-12)


def test_logistic_regression_is_the_minimiser(spark, sf001, trained):
    """The gradient of C·Σ w·(-ln p_y) + ½‖W‖² vanishes at the reported coefficients."""
    vocab = {r["term"]: r["term_index"] for r in MR.fit_vocabulary(spark, sf001).collect()}
    coef = MR.fit_logreg_coefficients(spark, sf001).collect()
    order = list(M.CLASS_ORDER)
    W = np.zeros((3, len(vocab)))
    b = np.zeros(3)
    for r in coef:
        k = order.index(r["triage_level"])
        if r["term"] is None:
            b[k] = r["coefficient"]
        else:
            W[k, vocab[r["term"]]] = r["coefficient"]
    assert abs(b.sum()) < 1e-12
    assert np.abs(W.sum(axis=0)).max() < 1e-6
    weights = long_form(spark, sf001, "train")
    train = MR.split_rows(spark, sf001, ("train",)).select("row_no", "triage_level").collect()
    cw = {r["triage_level"]: r["weight"] for r in MR.class_weights(spark, sf001).collect()}
    X = np.zeros((len(train), len(vocab)))
    Y = np.zeros((len(train), 3))
    w = np.zeros(len(train))
    for i, r in enumerate(train):
        for j, v in weights.get(r["row_no"], {}).items():
            X[i, j] = v
        Y[i, order.index(r["triage_level"])] = 1
        w[i] = cw[r["triage_level"]]
    S = X @ W.T + b
    P = np.exp(S - S.max(axis=1, keepdims=True))
    P /= P.sum(axis=1, keepdims=True)
    R = (P - Y) * w[:, None]
    grad_w = R.T @ X + W
    grad_b = R.sum(axis=0)
    # One Newton step from the reported point gives its offset to the minimiser:
    # solve H·d = g by conjugate gradients with Hessian-vector products.
    def hess(v_w, v_b):
        ds = X @ v_w.T + v_b
        q = P * ds
        m = (q - P * q.sum(axis=1, keepdims=True)) * w[:, None]
        return m.T @ X + v_w, m.sum(axis=0)

    def project(v_b):
        return v_b - v_b.mean()

    d_w, d_b = np.zeros_like(W), np.zeros_like(b)
    r_w, r_b = grad_w.copy(), project(grad_b)
    p_w, p_b = r_w.copy(), r_b.copy()
    rr = (r_w * r_w).sum() + (r_b * r_b).sum()
    for _ in range(500):
        h_w, h_b = hess(p_w, p_b)
        h_b = project(h_b)
        alpha = rr / ((p_w * h_w).sum() + (p_b * h_b).sum())
        d_w += alpha * p_w
        d_b += alpha * p_b
        r_w -= alpha * h_w
        r_b -= alpha * h_b
        new_rr = (r_w * r_w).sum() + (r_b * r_b).sum()
        if new_rr < 1e-30:
            break
        p_w, p_b = r_w + (new_rr / rr) * p_w, r_b + (new_rr / rr) * p_b
        rr = new_rr
    allowed_w = np.maximum(1e-4 * np.abs(W), 1e-6)
    allowed_b = np.maximum(1e-4 * np.abs(b), 1e-6)
    assert np.all(np.abs(d_w) <= allowed_w), float(np.max(np.abs(d_w) / allowed_w))
    assert np.all(np.abs(d_b) <= allowed_b), float(np.max(np.abs(d_b) / allowed_b))


def test_validation_predictions_laws(spark, sf001, trained):
    preds = MR.train_triage_model(spark, sf001).collect()
    assert preds
    for r in preds:
        probs = [r["prob_normal"], r["prob_atencao"], r["prob_urgente"]]
        assert all(0.0 <= p <= 1.0 for p in probs) and sum(probs) == pytest.approx(1.0, abs=1e-6)
        assert r["predicted_level"] == LEVELS[int(np.argmax(probs))]


def macro_f1(truth, pred):
    f1s = []
    for lvl in set(truth) | set(pred):
        tp = sum(1 for t, p in zip(truth, pred) if t == p == lvl)
        prec = tp / max(1, sum(1 for p in pred if p == lvl))
        rec = tp / max(1, sum(1 for t in truth if t == lvl))
        f1s.append(0.0 if prec + rec == 0 else 2 * prec * rec / (prec + rec))
    return sum(f1s) / len(f1s)


@pytest.mark.parametrize("report", ["train_triage_model", "train_mlp"])
def test_beats_majority_baseline(spark, sf001, trained, report):
    preds = getattr(MR, report)(spark, sf001).collect()
    truth = [r["triage_level"] for r in preds]
    majority = Counter(r["triage_level"] for r in MR.split_rows(spark, sf001, ("train",)).collect()).most_common(1)[0][0]
    assert macro_f1(truth, [r["predicted_level"] for r in preds]) > macro_f1(truth, [majority] * len(truth))


def test_portable_scoring_matches_native(spark, sf001, trained):
    portable = {r["row_no"]: r for r in MR.portable_scoring(spark, sf001).collect()}
    native = {r["row_no"]: r for r in TJ.predictions_for(
        TJ.load_model(trained.model_path), MR.split_rows(spark, sf001, ("test",))).collect()}
    assert portable.keys() == native.keys()
    for k, a in portable.items():
        b = native[k]
        for c in ("prob_normal", "prob_atencao", "prob_urgente"):
            assert a[c] == pytest.approx(b[c], abs=1e-9)
        assert a["predicted_level"] == b["predicted_level"]


def test_text_without_known_terms_gets_intercept_probabilities(spark, trained):
    model = TJ.load_model(trained.model_path)
    texts = spark.createDataFrame([(1, "zzqx"), (2, "  "), (3, "qqqq wwww")], "row_no long, medical_abstract string")
    rows = M.score(model, texts).select("probabilities").collect()
    assert rows[0]["probabilities"] == rows[1]["probabilities"] == rows[2]["probabilities"]
    assert set(rows[0]["probabilities"]) == set(LEVELS)


def test_round_trip_predicts_identically(spark, sf001, trained):
    rows = MR.model_roundtrip(spark, sf001).collect()
    assert rows and all(r["level_before"] == r["level_after"] and r["max_prob_diff"] <= 1e-12 for r in rows)
    assert TJ.load_model(trained.model_path).stages[-1].getLabels() == sorted(LEVELS)


def test_score_table_is_consistent(spark, sf001, trained):
    rows = MR.score_table(spark, sf001).collect()
    cp = {r["row_no"]: r["medical_abstract"].strip() for r in MR.checkpoint(spark, sf001).collect()}
    by_text = {}
    for r in rows:
        probs = r["probabilities"]
        assert set(probs) == set(LEVELS) and sum(probs.values()) == pytest.approx(1.0, abs=1e-6)
        assert r["triage_level"] == max(probs, key=probs.get)
        by_text.setdefault(cp[r["row_no"]], set()).add((r["triage_level"], tuple(sorted(probs.items()))))
    assert all(len(v) == 1 for v in by_text.values())


def test_compare_models_never_reads_test(spark, sf001, trained):
    out = {r["model"]: r for r in MR.compare_models(spark, sf001).collect()}
    assert set(out) == {"logreg", "mlp"}
    n_validation = MR.split_rows(spark, sf001, ("validation",)).count()
    assert all(r["n_validation"] == n_validation and r["model_bytes"] > 0 for r in out.values())


def test_analyze_terms_matches_python(spark, sf001):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    cleaned = {r["row_no"]: r["medical_abstract"] for r in MR.C.clean_labeled(MR.checkpoint(spark, sf001)).collect()}
    got = {}
    for r in MR.analyze_terms(spark, sf001).collect():
        got.setdefault(r["row_no"], {})[r["term"]] = r["tf"]
    expected = {k: dict(Counter(python_terms(t, stop))) for k, t in cleaned.items()}
    assert got == {k: v for k, v in expected.items() if v}


def test_class_weights_balance_the_levels(spark, sf001, trained):
    rows = MR.class_weights(spark, sf001).collect()
    n = MR.split_rows(spark, sf001, ("train",)).count()
    assert sum(r["n"] * r["weight"] for r in rows) == pytest.approx(n, rel=1e-12)
    assert len({round(r["n"] * r["weight"], 9) for r in rows}) == 1


def test_distribution_by_split_matches_rows(spark, sf001, trained):
    rows = MR.split_rows(spark, sf001).select("split", "triage_level").collect()
    counts = Counter((r["split"], r["triage_level"]) for r in rows)
    totals = Counter(r["split"] for r in rows)
    for r in MR.distribution_by_split(spark, sf001).collect():
        assert r["n"] == counts[(r["split"], r["triage_level"])]
        assert r["share"] == pytest.approx(counts[(r["split"], r["triage_level"])] / totals[r["split"]])


def test_evaluate_saved_model_recomputes_from_predictions(spark, sf001, trained):
    got = MR.evaluate_saved_model(spark, sf001).first()
    preds = MR.train_triage_model(spark, sf001).collect()
    truth = [r["triage_level"] for r in preds]
    pred = [r["predicted_level"] for r in preds]
    assert got["n"] == len(preds) and got["split"] == "validation"
    assert got["accuracy"] == pytest.approx(sum(t == p for t, p in zip(truth, pred)) / len(preds), abs=1.01e-4)
    assert got["macro_f1"] == pytest.approx(macro_f1(truth, pred), abs=1.01e-4)
    urgent = [p for t, p in zip(truth, pred) if t == "urgente"]
    assert got["urgent_recall"] == pytest.approx(sum(p == "urgente" for p in urgent) / len(urgent))


def test_gated_retrain_agrees_with_its_gate(spark, sf001):
    row = MR.gated_retrain(spark, sf001).first()
    approved = row["validation_macro_f1"] >= 0.70 and row["validation_urgent_recall"] >= 0.70
    assert row["status"] == ("approved" if approved else "rejected")
    assert row["published"] == approved
    assert (row["test_macro_f1"] is not None) == approved


def test_rejected_retrain_raises_after_reporting(spark, sf001, scratch):
    out = os.path.join(scratch, "retrain")
    with pytest.raises(TJ.GateRejected):
        TJ.run_gated_retrain(spark, MR.checkpoint(spark, sf001), out, os.path.join(out, "published"),
                             min_macro_f1=1.01, min_urgent_recall=0.0)
    assert os.path.isdir(os.path.join(out, "gate_report")) and os.path.isdir(os.path.join(out, "validation_metrics"))
    assert not os.path.exists(os.path.join(out, "published")) and not os.path.exists(os.path.join(out, "test_metrics"))


def test_empty_vocabulary_is_an_error():
    from triagekit.operators.features import feature_stages

    with pytest.raises(ValueError, match="empty vocabulary"):
        feature_stages([])


def test_perceptron_depends_on_the_rows_alone_and_knows_its_loss(spark):
    """However the rows are stored, the same model results, and its last loss is that of its own probabilities."""
    ship_package(spark)
    rows = [(Vectors.sparse(6, {i % 5: 1.0, 5: i / 90}) if i % 9 else Vectors.sparse(6, {}), float(i % 5 % 3)) for i in range(90)]
    data = spark.createDataFrame(rows, ["features", "label"])
    estimators = [M.perceptron(6, hidden=4, max_iter=15) for _ in range(2)]
    one, other = (e.fit(data.repartition(n)) for e, n in zip(estimators, (1, 7)))
    assert one.weights == other.weights and estimators[0].losses == estimators[1].losses
    assert len(estimators[0].losses) == 16 and estimators[0].losses[-1] < estimators[0].losses[0]
    scored = one.transform(data).select("probability", "label").collect()
    assert estimators[0].losses[-1] == pytest.approx(-np.mean([np.log(r["probability"][int(r["label"])]) for r in scored]), rel=1e-5)
    assert not one.isSet(one.initialWeights)


def test_rare_terms_are_not_written_out_and_count_in_full():
    """Only columns that many rows share become full ones, and the gradient is that of the whole matrix."""
    rng, n, layers = np.random.default_rng(7), 300, [350, 5, 3]
    x = np.zeros((n, 350))
    x[:, :4] = rng.random((n, 4))
    x[np.arange(n), 4 + np.arange(n)] = 1.5
    x[:3, 310:350] = 0.5
    x[9] = 0
    labels = rng.integers(0, 3, n)
    rows = [{"features": Vectors.sparse(350, np.flatnonzero(v), v[v != 0]), "label": float(k)} for v, k in zip(x, labels)]
    blocks = list(packed(rows))
    assert [b[0].tolist() for b in blocks] == [[0, 1, 2, 3]]
    weights = rng.normal(size=350 * 5 + 5 + 5 * 3 + 3).astype(np.float32)
    w1, b1, w2, b2 = by_layer(weights.astype(float), layers)
    hidden = 1 / (1 + np.exp(-(x @ w1 + b1)))
    error = np.exp(hidden @ w2 + b2)
    error /= error.sum(axis=1, keepdims=True)
    loss = -np.log(error[np.arange(n), labels]).sum()
    error[np.arange(n), labels] -= 1
    back = error @ w2.T * hidden * (1 - hidden)
    expected = np.concatenate([[loss], (x.T @ back).ravel(), back.sum(axis=0), (hidden.T @ error).ravel(), error.sum(axis=0)])
    assert loss_and_gradient(blocks, weights, layers) == pytest.approx(expected, rel=1e-4, abs=1e-4)


def test_both_models_are_fitted_on_features_made_once(spark, tmp_path, monkeypatch):
    """The texts are turned into features by one pass, from which both fits read."""
    # Texts and scores are made up for the test.
    words = {"normal": "routine stable visit", "atenção": "persistent moderate fever", "urgente": "acute severe bleeding"}
    rows = [(i, f"{words[level]} case{i} ward{i % 4}", level, 0.5, 0.5, 0.5, "urgent", 6, False, "1", "x", "train", "m", 0.7, 512)
            for i, level in enumerate(list(words) * 20)]
    schema = (
        "row_no long, medical_abstract string, triage_level string, urgent_score double, nonurgent_score double, confidence double, "
        "binary_prediction string, n_tokens long, was_truncated boolean, original_condition_labels string, original_condition_names string, "
        "original_splits string, pseudolabel_model string, pseudolabel_threshold double, max_length long")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/pseudolabel_checkpoint.parquet")
    made, weights = [], TJ.FE.class_weights
    monkeypatch.setattr(TJ.FE, "class_weights", lambda train: made.append(train) or weights(train))
    monkeypatch.setattr(M, "perceptron", partial(M.perceptron, max_iter=3))
    summary = MR.training_summary(spark, str(tmp_path)).collect()
    assert len(made) == 1
    assert [r["model"] for r in summary] == sorted(r["model"] for r in summary) and {r["model"] for r in summary} == {"logreg", "mlp"}
    assert MR.fitted_model(spark, str(tmp_path)).n_train == MR.fitted_model(spark, str(tmp_path), "mlp").n_train == 42


def test_fits_have_one_task_a_core_until_these_get_large():
    assert [TJ.fitting_tasks(n, 12) for n in (4_000, 20_000, 900_000, 5_000_000)] == [1, 5, 12, 50]
