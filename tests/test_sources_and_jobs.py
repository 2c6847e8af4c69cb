"""Readers and writers, job side effects, and reports without reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from datadirs import data_dir
from triagekit.operators import evaluation as E
from triagekit.operators import labeling as L
from triagekit.plans import corpus_reports, evaluation_reports
from triagekit.plans.labeling_jobs import CorpusPaths, run_pseudolabel, run_resume
from triagekit.session import path_exists
from triagekit.sources.corpus import read_corpus_file, write_corpus_csv
from triagekit.sources.labeled import read_labeled
from triagekit.sources.tables import RAW_CORPUS


def test_csv_round_trip_keeps_texts(spark, scratch):
    # Texts below are made up for the test: quotes, commas, newlines, padding, non-ASCII.
    rows = [(1, 2, 'He said "stop", then left.\nNext line'), (2, 10, "  padded\t"), (3, None, "NA"),
            (4, 3, "µg ≥ 5 °C naïve"), (5, 1, None)]
    df = spark.createDataFrame(rows, RAW_CORPUS)
    path = os.path.join(scratch, "corpus_csv")
    write_corpus_csv(df, path)
    back = read_corpus_file(spark, path, "csv").orderBy("line_no").collect()
    assert [(r["line_no"], r["condition_label"], r["medical_abstract"]) for r in back] == rows


def test_pseudolabel_job_outputs(spark, scratch, sf001):
    paths = run_pseudolabel(spark, corpus_reports.corpus_paths(sf001), os.path.join(scratch, "job"))
    labeled = spark.read.parquet(paths["labeled"])
    assert labeled.columns == ["medical_abstract", "triage_level", "urgent_score", "nonurgent_score", "confidence",
                               "binary_prediction", "n_tokens", "was_truncated", "original_condition_labels",
                               "original_condition_names", "original_splits", "pseudolabel_model",
                               "pseudolabel_threshold", "max_length"]
    checkpoint = spark.read.parquet(paths["checkpoint"])
    assert checkpoint.count() == labeled.count() == labeled.select("medical_abstract").distinct().count()
    assert checkpoint.select("row_no").distinct().count() == checkpoint.count()
    reasons = {r[0] for r in spark.read.parquet(paths["rejects"]).select("reject_reason").distinct().collect()}
    assert reasons <= {"null_label", "unknown_label"} and reasons
    assert spark.read.parquet(paths["score_rejects"]).count() == 0


def test_read_labeled_resolution(spark, scratch, sf001):
    cp = os.path.join(sf001, "pseudolabel_checkpoint.parquet")
    assert read_labeled(spark, None, os.path.join(scratch, "absent"), cp).count() == spark.read.parquet(cp).count()
    with pytest.raises(FileNotFoundError, match="absent"):
        read_labeled(spark, os.path.join(scratch, "absent"))
    with pytest.raises(FileNotFoundError):
        read_labeled(spark, None, None, os.path.join(scratch, "no-checkpoint"))


def test_resume_with_limit_labels_only_k_pending_and_writes_nothing(spark, sf001):
    from triagekit.session import shared_dir

    work = os.path.join(shared_dir(spark).replace("file:", "", 1), "triagekit")
    before = set(os.listdir(work)) if os.path.isdir(work) else set()
    limited = corpus_reports.resume_pseudolabel(spark, sf001, limit=5)
    assert limited.count() > 0
    after = set(os.listdir(work)) if os.path.isdir(work) else set()
    assert after == before
    full = corpus_reports.resume_pseudolabel(spark, sf001)
    reused = spark.read.parquet(os.path.join(sf001, "pseudolabel_checkpoint.parquet")).where(
        (F.col("pseudolabel_model") == "triage-teacher-v2") & (F.col("pseudolabel_threshold") == 0.70)
        & (F.col("max_length") == 512)).count()
    assert limited.count() == reused + 5
    assert full.count() > limited.count()


def test_batch_teacher_equals_column_teacher(spark, sf001):
    texts = corpus_reports.distinct_texts(spark, sf001)
    column = L.StandInTeacher().score(texts).select("medical_abstract", "items")
    batch = L.BatchTeacher(L.stand_in_scorer, name="stand-in-teacher", batch_size=7).score(texts)
    a = {r["medical_abstract"]: [(i["label"], i["score"]) for i in r["items"]] for r in column.collect()}
    b = {r["medical_abstract"]: [(i["label"], i["score"]) for i in r["items"]] for r in batch.collect()}
    assert a == b


def test_metrics_report_round_trip(spark, sf001):
    preds = evaluation_reports.predictions(spark, sf001)
    written = {(r["model_version"], r["backend"], r["split"]): r.asDict(recursive=True)
               for r in E.metrics_report(preds).collect()}
    back = {(r["model_version"], r["backend"], r["split"]): r.asDict(recursive=True)
            for r in evaluation_reports.metrics_report_json(spark, sf001).collect()}
    assert back == written
    one = next(iter(back.values()))
    assert one["labels"] == ["normal", "atenção", "urgente"] and len(one["confusion"]) == 3
    assert set(one["per_class"]) == {"normal", "atenção", "urgente", "macro avg", "weighted avg"}


@pytest.mark.parametrize("report,group,probs", [
    ("approx_length_quantiles", "origin", (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)),
    ("approx_latency_quantiles", "endpoint", (0.5, 0.95, 0.99)),
])
def test_approximate_quantiles_within_rank_error(spark, report, group, probs):
    import math

    import pyarrow.parquet as pq

    folder = data_dir("sf0.01")
    got = getattr(corpus_reports if report.startswith("approx_length") else evaluation_reports, report)(spark, folder).collect()
    if group == "origin":
        import regex

        word = regex.compile(r"[\p{L}\p{N}_]+")
        values = {}
        for origin in ("train", "test"):
            texts = pq.read_table(os.path.join(folder, f"abstracts_{origin}.parquet")).column("medical_abstract").to_pylist()
            values[origin] = sorted(len(word.findall(t or "")) for t in texts)
    else:
        log = pq.read_table(os.path.join(folder, "api_requests.parquet")).to_pylist()
        seen, values = set(), {}
        for r in log:
            if r["endpoint"] == "/metrics" or r["request_id"] in seen:
                continue
            seen.add(r["request_id"])
            values.setdefault(r["endpoint"], []).append(r["duration_s"])
        values = {k: sorted(v) for k, v in values.items()}
    assert {(r[group], r["p"]) for r in got} == {(g, p) for g in values for p in probs}
    for r in got:
        xs = values[r[group]]
        n = len(xs)
        assert r["n"] == n
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_teacher_pilot_writes_apart(spark, sf001):
    out = corpus_reports.teacher_pilot(spark, sf001).collect()
    assert sorted(r["triage_level"] for r in out) == sorted(["normal", "atenção", "urgente"])
    assert sum(r["n"] for r in out) == 200


def test_training_summary_shape(spark, sf001):
    from triagekit.plans import model_reports

    rows = model_reports.training_summary(spark, sf001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"logreg", "mlp"}
    for model_rows in by_model.values():
        assert len(model_rows) == model_rows[0]["n_iterations"] and model_rows[0]["vocabulary_size"] > 0


def test_shared_folder_is_used(spark):
    from triagekit.session import run_dir

    path = run_dir(spark, "probe")
    assert path.startswith(spark.sparkContext.getCheckpointDir().rstrip("/")) and path_exists(spark, path)


def test_supplied_tokenizer_matches_stand_in_rule(spark, sf001):
    texts = corpus_reports.distinct_texts(spark, sf001)
    a = L.token_stats(texts, 512).first().asDict()
    b = L.token_stats(texts, 512, tokenizer_factory=L.stand_in_tokenizer).first().asDict()
    assert a == b


def test_labeled_csv_round_trip(spark, scratch, sf001):
    from triagekit.sources.corpus import CSV_READ_OPTIONS
    from triagekit.sources.labeled import write_labeled
    from triagekit.sources.tables import LABELED

    labeled = spark.read.parquet(os.path.join(sf001, "pseudolabel_checkpoint.parquet")).drop("row_no")
    path = os.path.join(scratch, "labeled_csv")
    write_labeled(labeled, path, fmt="csv")
    back = spark.read.schema(LABELED).options(**CSV_READ_OPTIONS).csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, labeled.collect()), key=str)


def test_a_resumed_checkpoint_keeps_its_order(spark, sf001, tmp_path):
    old = corpus_reports.checkpoint(spark, sf001).where("pseudolabel_model = 'triage-teacher-v2' and pseudolabel_threshold = 0.7 and max_length = 512")
    run_resume(spark, corpus_reports.corpus_paths(sf001), f"{sf001}/pseudolabel_checkpoint.parquet", str(tmp_path), model_name="triage-teacher-v2")
    new = spark.read.parquet(f"{tmp_path}/checkpoint")
    assert new.select("row_no").distinct().count() == new.count() > old.count()
    kept = new.join(old.select("row_no", "medical_abstract"), ["row_no", "medical_abstract"])
    assert kept.count() == old.count() and new.agg({"row_no": "min"}).first()[0] == old.agg({"row_no": "min"}).first()[0]
    assert new.join(old, "medical_abstract", "left_anti").join(spark.read.parquet(f"{tmp_path}/scores"), "medical_abstract", "left_anti").count() == 0
