"""Options of the labelling, training and gate jobs, and what the counting reports read."""

from __future__ import annotations

import threading

import pytest
from datadirs import data_dir
from pyspark.sql import functions as F

from triagekit import session
from triagekit.__main__ import main
from triagekit.functions.levels import LEVELS
from triagekit.operators import evaluation as E
from triagekit.plans import corpus_reports, evaluation_reports, model_reports, training_jobs
from triagekit.plans.labeling_jobs import run_pseudolabel


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_reports_read_only_what_they_count(spark):
    levels = plan(corpus_reports.class_distribution(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<row_no:bigint,medical_abstract:string,triage_level:string>" in levels
    assert "confidence" not in plan(corpus_reports.threshold_sweep(spark, data_dir("sf0.001")))


def test_vocabulary_needs_no_model(spark, monkeypatch):
    def train(*args, **kwargs):
        raise AssertionError("trained a model")

    monkeypatch.setattr(training_jobs, "train_model", train)
    terms = model_reports.fit_vocabulary(spark, data_dir("sf0.01"))
    assert terms.count() == model_reports.fit_idf(spark, data_dir("sf0.01")).count() > 0


def test_limited_labelling_leaves_the_full_tables_alone(spark, tmp_path):
    corpus = corpus_reports.corpus_paths(data_dir("sf0.001"))
    paths = run_pseudolabel(spark, corpus, str(tmp_path), limit=7)
    assert spark.read.parquet(paths["labeled"]).count() == 7
    assert [p.name for p in tmp_path.iterdir()] == ["limited"]


@pytest.fixture()
def saved_metrics(spark, tmp_path):
    """Saved reports of a model without errors and of one that always says 'normal'."""
    rows = [("good", "native", "validation", level, level) for level in LEVELS]
    rows += [("poor", "native", "validation", level, LEVELS[0]) for level in LEVELS]
    preds = spark.createDataFrame(rows, "model_version string, backend string, split string, true_level string, predicted_level string")
    E.write_report_json(E.metrics_report(preds), f"{tmp_path}/metrics")
    return f"{tmp_path}/metrics"


def test_a_saved_report_is_gated_and_the_verdict_written_before_failing(spark, saved_metrics, tmp_path):
    rows = training_jobs.run_report_gate(spark, saved_metrics, f"{tmp_path}/verdict").collect()
    assert {(r["model_version"], r["check_name"]): (r["passed"], r["status"]) for r in rows} == {
        ("good", "required_classes"): (True, "approved"), ("good", "macro_f1"): (True, "approved"), ("good", "urgent_recall"): (True, "approved"),
        ("poor", "required_classes"): (True, "rejected"), ("poor", "macro_f1"): (False, "rejected"), ("poor", "urgent_recall"): (False, "rejected")}
    classes = next(r for r in rows if r["check_name"] == "required_classes")
    assert classes["expected"] == list(LEVELS) and classes["observed"] == sorted(LEVELS) and classes["value"] is None
    recall = next(r for r in rows if r["check_name"] == "urgent_recall" and r["model_version"] == "poor")
    assert (recall["value"], recall["minimum"], recall["expected"]) == (0.0, 0.7, None)
    with pytest.raises(training_jobs.GateRejected, match="poor"):
        training_jobs.run_report_gate(spark, saved_metrics, f"{tmp_path}/strict", strict=True)
    assert {r["status"] for r in spark.read.json(f"{tmp_path}/strict").collect()} == {"approved", "rejected"}
    assert "atenção" in "".join(r["value"] for r in spark.read.text(f"{tmp_path}/strict").collect())


def test_a_disabled_gate_checks_nothing(spark, saved_metrics, tmp_path):
    off = training_jobs.run_report_gate(spark, saved_metrics, f"{tmp_path}/off", strict=True, enabled=False)
    assert off.collect() == []
    assert [r["status"] for r in spark.read.json(f"{tmp_path}/off").collect()] == ["disabled"] * 2


@pytest.mark.parametrize("change", ["split = 'test'", "macro_f1 = null", "per_class = map_filter(per_class, (k, v) -> k <> 'urgente')", None])
def test_the_gate_refuses_incomplete_reports(spark, saved_metrics, tmp_path, change):
    saved = E.read_report_json(spark, saved_metrics)
    if change:
        name, _, value = change.partition(" = ")
        saved = saved.withColumn(name, F.when(F.col("model_version") == "good", F.expr(value)).otherwise(F.col(name)))
    else:
        saved = saved.limit(0)
    E.write_report_json(saved, f"{tmp_path}/changed")
    with pytest.raises(ValueError, match="complete validation reports"):
        training_jobs.run_report_gate(spark, f"{tmp_path}/changed", f"{tmp_path}/verdict")
    assert not (tmp_path / "verdict").exists()


def test_the_quality_gate_writes_its_verdict(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(evaluation_reports, "run_dir", lambda spark, job: f"{tmp_path}/{job}")
    got = evaluation_reports.quality_gate(spark, data_dir("sf0.01")).collect()
    assert sorted(r["status"] for r in spark.read.json(f"{tmp_path}/quality-gate/verdict").collect()) == sorted(r["status"] for r in got)


def test_a_rejection_ends_the_command_with_an_error(spark, monkeypatch, tmp_path):
    verdict = spark.createDataFrame([("m", "rejected")], "model_version string, status string")
    monkeypatch.setattr(evaluation_reports, "quality_gate", lambda spark, tables: verdict)
    monkeypatch.setattr(session, "build_session", lambda **kwargs: spark)
    assert main(["quality_gate", "tables", "--out", f"{tmp_path}/verdict"]) == 1
    assert spark.read.parquet(f"{tmp_path}/verdict").count() == 1
    verdict = verdict.withColumn("status", F.lit("approved"))
    assert main(["quality_gate", "tables"]) == 0


def test_retraining_writes_its_outcome_before_failing(spark, tmp_path):
    with pytest.raises(training_jobs.GateRejected):
        training_jobs.run_gated_retrain(spark, model_reports.checkpoint(spark, data_dir("sf0.01")), str(tmp_path), f"{tmp_path}/published", min_macro_f1=1.0, max_iter=5)
    outcome = spark.read.schema(training_jobs.OUTCOME).json(f"{tmp_path}/outcome").collect()
    assert [(r["status"], r["published"], r["test_macro_f1"]) for r in outcome] == [("rejected", False, None)]
    assert not (tmp_path / "published").exists()


def test_splitting_reads_rows_that_were_cleaned_once(spark, monkeypatch, tmp_path):
    seen = []
    split = training_jobs.C.stratified_split
    monkeypatch.setattr(training_jobs.C, "stratified_split", lambda cleaned, *args, **kwargs: seen.append(cleaned) or split(cleaned, *args, **kwargs))
    training_jobs.prepare_splits(spark, model_reports.checkpoint(spark, data_dir("sf0.01")), str(tmp_path))
    assert all(f"{tmp_path}/cleaned/" in path for path in seen[0].inputFiles())
    assert "Aggregate" not in plan(seen[0])


def test_a_bad_setting_fails_before_any_fit(spark, monkeypatch, tmp_path):
    def train(*args, **kwargs):
        raise AssertionError("trained a model")

    monkeypatch.setattr(training_jobs, "train_model", train)
    good = training_jobs.TrainingSettings("good")
    splits = model_reports.splits_path(spark, data_dir("sf0.01"))
    for bad in ({"c": 0}, {"max_words": 3}, {"kind": "tree"}, {"max_df": 1.5}, {"min_df": 10**6}, {"name": "good"}):
        with pytest.raises(ValueError):
            training_jobs.run_settings_search(spark, splits, str(tmp_path), [good, training_jobs.TrainingSettings(**{"name": "bad", **bad})])


def test_settings_search_agrees_with_the_saved_model(spark, tmp_path):
    settings = [training_jobs.TrainingSettings("default"), training_jobs.TrainingSettings("words", max_words=1, max_iter=20)]
    splits = model_reports.splits_path(spark, data_dir("sf0.01"))
    got = {r["setting"]: r for r in training_jobs.run_settings_search(spark, splits, str(tmp_path), settings, min_macro_f1=0.1, min_urgent_recall=0.0).collect()}
    saved = model_reports.evaluate_saved_model(spark, data_dir("sf0.01")).first()
    assert [got["default"][c] for c in ("accuracy", "macro_f1", "urgent_recall")] == [saved[c] for c in ("accuracy", "macro_f1", "urgent_recall")]
    assert got["default"]["n_terms"] == model_reports.fit_vocabulary(spark, data_dir("sf0.01")).count()
    assert [r["best"] for r in got.values()].count(True) == 1
    best = max(got.values(), key=lambda r: (r["macro_f1"], r["urgent_recall"]))
    assert best["best"] and {r["gate_status"] for r in got.values()} == {"approved"}
    vocabulary = [r["term"] for r in spark.read.parquet(f"{tmp_path}/words/vocabulary").collect()]
    assert vocabulary and not any(" " in term for term in vocabulary)
    assert '"max_words": 1' in spark.read.text(f"{tmp_path}/words/settings").first()["value"]
    preds = spark.read.parquet(f"{tmp_path}/words/predictions")
    assert preds.where("triage_level = predicted_level").count() / preds.count() == pytest.approx(got["words"]["accuracy"], abs=1e-4)


def test_fits_run_side_by_side_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)

    def fit(name: str) -> tuple[str, int]:
        both.wait()  # passes only while the other fit runs too
        return name, spark.range(3).count()

    assert training_jobs.side_by_side(spark, fit, ["b", "a"]) == [("b", 3), ("a", 3)]
