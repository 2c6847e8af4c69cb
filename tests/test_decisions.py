"""Thresholds, model differences, live quality and relabelling jobs, checked in plain Python.

All predictions, requests and texts that the tests build are made up.
"""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from datadirs import data_dir
from triagekit.functions.levels import LEVELS
from triagekit.operators import decisions, live, models, ordering, traffic
from triagekit.plans import model_reports, relabeling_jobs, training_jobs

PREDICTIONS = "prediction_id long, row_no long, split string, model_version string, backend string, true_level string, predicted_level string, probabilities map<string, double>"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    for model, backend in (("a", "native"), ("b", "native"), ("b", "portable"), (None, "native")):
        for i in range(300):
            true = random.Random(i).choice([*LEVELS, None])
            p = rng.choice([round(rng.random(), 1), rng.random(), None, math.nan]) if i % 3 else 0.5
            out.append((len(out), i, "validation" if i < 200 else "test", model, backend, true, true if true and rng.random() < 0.5 else rng.choice([*LEVELS, "other"]), {"urgente": p}))
    return out + [(5000, 1, "validation", "quiet", "native", "normal", "normal", {"urgente": 0.4}), (5001, 1, "test", "late", "native", "urgente", "normal", {"urgente": 0.4})]


def rates(rows, threshold):
    flagged = [true == "urgente" for true, p in rows if p >= threshold]
    urgent = sum(true == "urgente" for true, _ in rows)
    return sum(flagged) / len(flagged) if flagged else 0.0, sum(flagged) / urgent if urgent else 0.0


def test_threshold_matches_trying_every_one(spark, rows):
    got = {(r["model_version"], r["backend"]): tuple(r)[2:] for r in decisions.urgent_threshold(spark.createDataFrame(rows, PREDICTIONS)).collect()}
    groups = defaultdict(lambda: defaultdict(list))
    for _, _, split, model, backend, true, _, probabilities in rows:
        p = probabilities["urgente"]
        if p is not None and not math.isnan(p):
            groups[model, backend][split].append((true, p))
    assert set(got) == set(groups)
    for key, by_split in groups.items():
        able = [(*rates(by_split["validation"], t), t) for t in {p for _, p in by_split["validation"]}]
        able = [x for x in able if x[1] >= 0.70]
        want = (None,) * 5
        if able:
            precision, recall, t = max(able)
            want = (t, precision, recall, *rates(by_split["test"], t))
        assert got[key] == pytest.approx(want)
    assert got["quiet", "native"] == got["late", "native"] == (None,) * 5
    assert decisions.urgent_threshold(spark.createDataFrame([], PREDICTIONS)).collect() == []


def test_running_sums_over_one_large_group(spark):
    values = spark.range(0, 5000, 1, 7).select(F.when(F.col("id") % 10 == 0, F.lit("rare")).alias("g"), "id", (F.col("id") % 13).alias("v"))
    got = {r["id"]: r["v_upto"] for r in ordering.running_sums(values, ["g"], F.col("id").desc(), ["v"]).collect()}
    sums = Counter()
    for i in reversed(range(5000)):
        sums[i % 10 == 0] += i % 13
        assert got[i] == sums[i % 10 == 0]


def plain_metrics(pairs):
    """Accuracy, macro F1 and urgent recall of (true, predicted) pairs."""
    f1 = []
    for level in LEVELS:
        hit, n_true, n_predicted = (sum(x) for x in zip(*[(t == p == level, t == level, p == level) for t, p in pairs]))
        if n_true + n_predicted:
            f1.append(2 * hit / (n_true + n_predicted))
    urgent = [p == "urgente" for t, p in pairs if t == "urgente"]
    return {"accuracy": sum(t == p for t, p in pairs) / len(pairs), "macro_f1": sum(f1) / len(f1) if f1 else 0.0,
            "urgent_recall": sum(urgent) / len(urgent) if urgent else 0.0}


def test_model_differences_match_drawing_rows(spark, rows):
    # A repeated prediction with a larger id, and rows that only one model has, change nothing.
    more = [(9000, 3, "validation", "a", "native", "normal", "urgente", {}), (9001, 999, "test", "a", "native", "normal", "urgente", {}), (9002, 998, "test", "b", "native", "normal", None, {})]
    frame = spark.createDataFrame(rows + more, PREDICTIONS)
    found = decisions.model_differences(frame).where("model_a = 'a' and model_b = 'b'").collect()
    assert sorted((r["split"], r["metric"]) for r in found) == sorted((s, m) for s in ("validation", "test") for m in ("accuracy", "macro_f1", "urgent_recall"))
    rng = np.random.default_rng(1)
    for split in ("validation", "test"):
        a, b = ({r[1]: r[5:7] for r in rows if r[2:5] == (split, model, "native")} for model in "ab")
        pairs = [(a[i], b[i]) for i in sorted(a)]
        drawn = [[pairs[i] for i in rng.integers(0, len(pairs), len(pairs))] for _ in range(1500)]
        drawn = [(plain_metrics([x for x, _ in d]), plain_metrics([y for _, y in d])) for d in drawn]
        for r in (r for r in found if r["split"] == split):
            metric = r["metric"]
            assert r["n"] == len(pairs)
            assert (r["value_a"], r["value_b"]) == pytest.approx([plain_metrics([p[k] for p in pairs])[metric] for k in (0, 1)])
            low, lower, upper, high = np.quantile([y[metric] - x[metric] for x, y in drawn], [0.01, 0.04, 0.96, 0.99])
            assert low <= r["lower"] <= lower and upper <= r["upper"] <= high
    assert decisions.model_differences(frame).where("model_a = 'a' and model_b = 'b'").collect() == found


LOG = "request_id long, ts timestamp, method string, endpoint string, body string, triage_level string, model_version string"


def request(i, text, level, version):
    return i, None, "POST", "/predict", json.dumps({"text": text}), level, version


def test_live_quality_counts_a_repeated_case_once(spark, tmp_path):
    long, middling, short = "word " * 600, "word " * 200, "word"
    served = [request(0, long, "normal", "a"), request(1, long, "normal", "a"), request(2, long + "\n", "urgente", "a"), request(3, middling, "atenção", "a"),
              request(4, short, "normal", None), request(5, "Word", "other", None), request(6, " ", "normal", "a"), request(7, short, None, "a")]
    log = spark.createDataFrame(served + served[:3], LOG)
    got = {r["model_version"]: r.asDict() for r in relabeling_jobs.run_live_quality(spark, log, str(tmp_path)).collect()}
    for version, n, pairs, missed in (
            ("a", 4, [("urgente", "normal"), ("urgente", "urgente"), ("atenção", "atenção")], 1), (None, 2, [("normal", "normal"), ("normal", "other")], 0)):
        want = {"model_version": version, "n_requests": n, "n_cases": len(pairs), **plain_metrics(pairs), "missed_urgent": missed}
        assert got[version] == pytest.approx(want)
    assert [(r["model_version"], r["text"], r["n_requests"]) for r in spark.read.parquet(f"{tmp_path}/review").collect()] == [("a", long.strip(), 2)]
    assert spark.read.parquet(f"{tmp_path}/labels").count() == 4


def test_quality_without_labels(spark):
    served = traffic.served_predictions(spark.createDataFrame([request(0, "x", "normal", "a")], LOG))
    labels = spark.createDataFrame([], "text_key string, true_level string")
    assert [tuple(r) for r in live.live_quality(live.served_cases(served), labels).collect()] == [("a", 1, 0, None, None, None, 0)]


def test_label_review_scores_each_row_without_it(spark, tmp_path):
    labeled = model_reports.checkpoint(spark, data_dir("sf0.01"))
    got = relabeling_jobs.run_label_error_review(spark, labeled, str(tmp_path), folds=2, max_iter=10).collect()
    cleaned = {r["row_no"]: r["triage_level"] for r in model_reports.C.clean_labeled(labeled).collect()}
    assert {r["row_no"]: r["triage_level"] for r in got} == cleaned and len(got) == len(cleaned)
    sizes = Counter((r["triage_level"], r["fold"]) for r in got)
    assert all(abs(sizes[level, 0] - sizes[level, 1]) <= 1 for level in LEVELS)
    doubtful = sorted((r["own_probability"], r["row_no"], r["review_rank"]) for r in got if r["triage_level"] != r["predicted_level"])
    assert [rank for *_, rank in doubtful] == list(range(1, len(doubtful) + 1)) and doubtful
    assert {r["review_rank"] for r in got if r["triage_level"] == r["predicted_level"]} == {None}
    review = spark.read.parquet(f"{tmp_path}/review").orderBy("review_rank").collect()
    assert [r["row_no"] for r in review] == [row_no for _, row_no, _ in doubtful] and all(r["medical_abstract"] for r in review)
    # The first fold again, with a model fitted here on the other one.
    folds = {r["row_no"]: r["fold"] for r in got}
    frame = spark.createDataFrame(list(folds.items()), "row_no long, fold int").join(model_reports.C.clean_labeled(labeled), "row_no")
    fitted = training_jobs.train_model(spark, "", f"{tmp_path}/again", train=frame.where("fold = 1"), max_iter=10)
    again = {r["row_no"]: r["predicted_level"] for r in models.score(training_jobs.load_model(fitted.model_path), frame.where("fold = 0")).collect()}
    same = [again[r["row_no"]] == r["predicted_level"] for r in got if r["fold"] == 0]
    assert sum(same) >= 0.99 * len(same)


def test_label_review_of_a_level_that_only_one_fold_has(spark, tmp_path):
    texts = [(i, f"pain case {i % 3} word{'' if i % 2 else ' calm'}", "normal" if i % 2 else "atenção") for i in range(40)]
    texts = [(i, f"{text} number{i}", level) for i, text, level in texts] + [(99, "pain case alone", "urgente")]
    got = relabeling_jobs.run_label_error_review(
        spark, spark.createDataFrame(texts, "row_no long, medical_abstract string, triage_level string"), str(tmp_path), folds=2, max_iter=5)
    alone = got.where("row_no = 99").first()
    assert alone["own_probability"] == 0.0 and alone["review_rank"] == 1 and alone["predicted_level"] != "urgente"


def test_learning_curve_takes_growing_shares(spark, tmp_path):
    splits = model_reports.splits_path(spark, data_dir("sf0.01"))
    got = relabeling_jobs.run_learning_curve(spark, splits, str(tmp_path), shares=(0.01, 0.5, 1.0), max_iter=10).collect()
    sizes = Counter(r["triage_level"] for r in training_jobs.read_splits(spark, splits, ("train",)).collect())
    assert [r["n_train"] for r in got] == [sum(math.ceil(n * share) for n in sizes.values()) for share in (0.01, 0.5, 1.0)]
    assert got[-1]["n_terms"] == model_reports.fit_vocabulary(spark, data_dir("sf0.01")).count()
    whole = training_jobs.train_model(spark, splits, f"{tmp_path}/whole", max_iter=10)
    metrics = training_jobs.evaluate_saved(spark, whole.model_path, splits).first()
    assert [got[-1][c] for c in ("accuracy", "macro_f1", "urgent_recall")] == [metrics[c] for c in ("accuracy", "macro_f1", "urgent_recall")]
    with pytest.raises(ValueError):
        relabeling_jobs.run_learning_curve(spark, splits, str(tmp_path), shares=(0.0,))


@pytest.mark.parametrize("current_iterations, published", [(0, True), (20, False)])
def test_retraining_publishes_only_a_better_model(spark, tmp_path, current_iterations, published):
    folder = data_dir("sf0.01")
    labeled, splits = model_reports.checkpoint(spark, folder), model_reports.splits_path(spark, folder)
    known = labeled.first()["medical_abstract"]
    log = spark.createDataFrame([request(i, text, None, None) for i, text in enumerate([known, "new text", "new text ", "New text", "", "other words"])], LOG)
    current = training_jobs.train_model(spark, splits, f"{tmp_path}/current", max_iter=current_iterations)
    got = relabeling_jobs.run_retrain_with_requests(
        spark, log, labeled, splits, current.model_path, str(tmp_path), f"{tmp_path}/published", min_macro_f1=0.0, min_urgent_recall=0.0, max_iter=20 if published else 0).first()
    assert (got["n_new"], got["n_train"], got["gate_status"]) == (3, current.n_train + 3, "approved")
    assert got["published"] == (got["macro_f1"] > got["current_macro_f1"]) == published == (tmp_path / "published").exists()
    assert {r["medical_abstract"]: r["triage_level"] for r in spark.read.parquet(f"{tmp_path}/labels").collect()} == dict.fromkeys(("new text", "New text", "other words"), "normal")
