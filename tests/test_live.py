"""Served predictions against the training texts and against another model, checked in plain Python.

All requests and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS
from triagekit.operators import live, traffic
from triagekit.plans.labeling_jobs import CorpusPaths, run_label_from_outputs

LOG = "request_id long, ts timestamp, method string, endpoint string, body string, triage_level string, model_version string"
TEXTS = ["Acute PAIN now", "no pain x", "Été über 12 mg", "words unknown-here pain", "?!"]


@pytest.fixture()
def served_rows():
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1, 22, 30)
    return [(i, start + dt.timedelta(minutes=7 * i), rng.choice(TEXTS if i % 3 else TEXTS[:1]), rng.choice(LEVELS), rng.choice(["a", "b", None])) for i in range(400)]


@pytest.fixture()
def log(spark, served_rows):
    rows = [(i, ts, "POST", "/predict", json.dumps({"text": f" {text}\n"}), level, version) for i, ts, text, level, version in served_rows]
    odd = [(900, rows[0][1], "POST", "/predict", '{"text": " "}', "normal", "a"), (901, rows[0][1], "POST", "/predict", '{"text": "x"}', None, None),
           (902, rows[0][1], "GET", "/metrics", None, None, None), (903, rows[0][1], "POST", "/predict", None, "normal", "a")]
    return spark.createDataFrame(rows + rows[:50] + odd, LOG)


def words(text):
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())


def test_drift_matches_plain_python(spark, log, served_rows):
    base = [("acute pain and more", "normal"), ("über 12", "urgente"), ("", "normal"), ("No PAIN", "atenção")]
    got = {r["day"]: r for r in live.drift_report(traffic.served_predictions(log), spark.createDataFrame(base, "medical_abstract string, triage_level string")).collect()}
    known = {w for text, _ in base for w in words(text)}
    mean = sum(len(words(text)) for text, _ in base) / len(base)
    days = {}
    for _, ts, text, level, _ in served_rows:
        days.setdefault(ts.date(), []).append((text, level))
    assert set(got) == set(days)
    for day, rows in days.items():
        n, found = len(rows), [w for text, _ in rows for w in words(text)]
        apart = sum(abs(sum(x == level for _, x in rows) / n - sum(x == level for _, x in base) / len(base)) for level in LEVELS) / 2
        want = (n, apart, len(found) / n / mean, sum(w not in known for w in found) / len(found))
        assert tuple(got[day])[1:] == pytest.approx(want, abs=1e-12)


def test_drift_without_words_or_rows(spark, log):
    base = spark.createDataFrame([("pain", "normal")], "medical_abstract string, triage_level string")
    quiet = traffic.served_predictions(log).withColumn("text", F.lit("?"))
    assert {r["unseen_word_share"] for r in live.drift_report(quiet, base).collect()} == {None}
    assert live.drift_report(quiet.limit(0), base).collect() == []
    assert {r["length_ratio"] for r in live.drift_report(quiet, base.limit(0)).collect()} == {None}


def test_replay_counts_requests_and_lists_changes(spark, log, served_rows):
    served = traffic.served_predictions(log)
    texts = live.distinct_served_texts(served)
    assert texts.count() == len(TEXTS)
    answer = {text: LEVELS[len(text) % 3] for text in TEXTS}
    levels = texts.select("text_key", F.element_at(F.array(*map(F.lit, LEVELS)), F.length("medical_abstract") % 3 + 1).alias("candidate_level"))
    report, changed = live.replay(served, levels)
    want = Counter((version, level, answer[text]) for _, _, text, level, version in served_rows)
    got = report.collect()
    assert {(r["model_version"], r["served_level"]) for r in got} == {(v, s) for v, s, _ in want}
    for r in got:
        counts = [want[r["model_version"], r["served_level"], level] for level in LEVELS]
        assert [r["to_normal"], r["to_atencao"], r["to_urgente"]] == counts and r["n"] == sum(counts)
        assert r["changed_share"] == pytest.approx(1 - want[r["model_version"], r["served_level"], r["served_level"]] / r["n"])
    assert {(r["request_id"], r["served_level"], r["candidate_level"]) for r in changed.collect()} == {
        (i, level, answer[text]) for i, _, text, level, _ in served_rows if answer[text] != level}


# Bodies made up for the test; only the first two hold one object and nothing else.
BODIES = ['{"text": "x"}', ' {"text": "x", "more": [1, {"a": 2}]}\n', '{"text":"x"},0]', '{"text":"x"},0', '{"text":"x"}]', '{"text":"x"}}', '{"text":"x"} {"text":"y"}', '[{"text":"x"}]', '{"text":"x"', '{"text":"x"},0],[0']


def test_only_a_single_json_object_is_a_valid_body(spark):
    rows = spark.createDataFrame([(i, None, body) for i, body in enumerate(BODIES)], "request_id long, ts timestamp, body string")
    got = {r["request_id"]: r["reason"] for r in traffic.validate_bodies(rows).collect()}
    assert got == {i: None if i < 2 else "malformed_json" for i in range(len(BODIES))}


def test_labels_from_stored_outputs(spark, tmp_path):
    corpus = {
        "train": [(1, 1, " a text "), (2, 2, "a text"), (3, None, "a text"), (4, 9, "lost"), (5, 1, "never scored"), (6, 1, None), (7, 2, "broken")],
        "test": [(1, 2, "a text"), (2, 1, "twice\nscored")]}
    for name, rows in corpus.items():
        spark.createDataFrame(rows, "line_no long, condition_label long, medical_abstract string").write.parquet(f"{tmp_path}/{name}")
    spark.createDataFrame([(1, "one"), (2, "two")], "condition_label long, condition_name string").write.parquet(f"{tmp_path}/names")

    def scored(text, hour, urgent, other, teacher="t"):
        return text, teacher, dt.datetime(2024, 1, 1, hour), [("urgent", urgent), ("non-urgent", other)]

    outputs = spark.createDataFrame([
        scored("a text", 1, 0.9, 0.1), scored("a text", 2, 0.2, 0.8), scored("a text", 3, 0.9, 0.1, "other"), scored("A text", 4, 0.9, 0.1),
        scored("twice\nscored", 5, 0.3, 0.6), scored("twice\nscored", 5, 0.7, 0.1), scored("twice\nscored", 5, 0.7, 0.3), scored("not in the corpus", 1, 0.9, 0.1),
        scored("broken", 1, None, 0.1)], "medical_abstract string, teacher_model string, scored_at timestamp, items array<struct<label: string, score: double>>")
    paths = run_label_from_outputs(spark, CorpusPaths(f"{tmp_path}/train", f"{tmp_path}/test", f"{tmp_path}/names"), outputs, f"{tmp_path}/out", "t")
    labeled = {r["medical_abstract"]: r for r in spark.read.parquet(paths["labeled"]).collect()}
    assert {k: (r["urgent_score"], r["nonurgent_score"], r["triage_level"], r["original_condition_labels"], r["n_tokens"]) for k, r in labeled.items()} == {
        "a text": (0.2, 0.8, "normal", "1|2", 4), "twice\nscored": (0.7, 0.3, "urgente", "1", 4)}
    assert sorted(r["medical_abstract"] for r in spark.read.parquet(paths["pending"]).collect()) == ["broken", "never scored"]
    assert [(r["medical_abstract"], r["reject_reason"]) for r in spark.read.parquet(paths["score_rejects"]).collect()] == [("broken", "null_score")]
    assert sorted(r["reject_reason"] for r in spark.read.parquet(paths["rejects"]).collect()) == ["null_label", "unknown_label"]
    again = run_label_from_outputs(spark, CorpusPaths(f"{tmp_path}/train", f"{tmp_path}/test", f"{tmp_path}/names"), outputs.limit(0), f"{tmp_path}/none", "t")
    assert spark.read.parquet(again["labeled"]).count() == 0 and spark.read.parquet(again["pending"]).count() == 4
