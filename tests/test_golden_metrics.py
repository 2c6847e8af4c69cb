"""Published confusion matrices, expanded into rows, give the published metrics and verdict."""

from __future__ import annotations

import pytest

from triagekit.functions.levels import LEVELS
from triagekit.operators import evaluation as E

GOLDEN = {
    "validation": ([[619, 127, 4], [129, 488, 114], [1, 52, 150]],
                   {"accuracy": 0.7464, "balanced_accuracy": 0.7439, "macro_precision": 0.7059,
                    "macro_recall": 0.7439, "macro_f1": 0.7203}),
    "test": ([[620, 126, 5], [117, 509, 105], [1, 37, 165]],
             {"accuracy": 0.768, "balanced_accuracy": 0.7782, "macro_precision": 0.7325,
              "macro_recall": 0.7782, "macro_f1": 0.7496}),
}


def expand(spark, split, matrix):
    rows = []
    for i, t in enumerate(LEVELS):
        for j, p in enumerate(LEVELS):
            rows += [("m", "native", split, t, p)] * matrix[i][j]
    return spark.createDataFrame(rows, "model_version string, backend string, split string, true_level string, predicted_level string")


@pytest.mark.parametrize("split", sorted(GOLDEN))
def test_published_metrics(spark, split):
    matrix, expected = GOLDEN[split]
    summary = E.summary_metrics(expand(spark, split, matrix)).first()
    for name, value in expected.items():
        assert abs(summary[name] - value) <= 1.01e-4, (name, summary[name], value)
    cm = {(r["true_level"], r["predicted_level"]): r["n"] for r in E.confusion_matrix(expand(spark, split, matrix)).collect()}
    assert cm == {(t, p): matrix[i][j] for i, t in enumerate(LEVELS) for j, p in enumerate(LEVELS)}


def test_published_validation_is_approved(spark):
    matrix, _ = GOLDEN["validation"]
    preds = expand(spark, "validation", matrix)
    verdict = E.quality_gate(E.summary_metrics(preds), E.class_report(preds)).first()
    assert verdict["status"] == "approved" and verdict["failures"] == []
    assert verdict["urgent_recall"] == pytest.approx(150 / 203)


SUMMARY = "model_version string, backend string, split string, macro_f1 double, urgent_recall double"
REPORT = "model_version string, backend string, class_name string, support long"


def test_metrics_with_errors_in_every_class(spark):
    """Eight rows of each level; the expected values are fractions of the rows and columns."""
    preds = expand(spark, "test", [[5, 2, 1], [1, 4, 3], [2, 0, 6]])
    want = {"normal": (5 / 8, 5 / 8), "atenção": (4 / 6, 4 / 8), "urgente": (6 / 10, 6 / 8)}
    report = {r["class_name"]: r for r in E.class_report(preds).collect()}
    for level, (precision, recall) in want.items():
        f1 = 2 / (1 / precision + 1 / recall)
        assert [report[level][c] for c in ("precision", "recall", "f1", "support")] == pytest.approx([precision, recall, f1, 8])
    summary = E.summary_metrics(preds).first()
    assert (summary["n"], summary["accuracy"], summary["balanced_accuracy"], summary["urgent_recall"]) == (24, 0.625, 0.625, 0.75)
    assert summary["macro_f1"] == pytest.approx(sum(2 / (1 / p + 1 / r) for p, r in want.values()) / 3, abs=1.01e-4)


def test_gate_verdicts_on_both_sides_of_each_minimum(spark):
    """One gate call over many models; each name says what must fail."""
    metrics = {"": (0.55, 0.35), "macro_f1": (0.5499, 1.0), "urgent_recall": (1.0, 0.3499999), "macro_f1,urgent_recall": (0.0, 0.0),
               "required_classes": (0.9, 0.9), "required_classes,macro_f1": (None, 0.9)}
    summary = spark.createDataFrame([(k, "portable", "validation", *v) for k, v in metrics.items()], SUMMARY)
    report = spark.createDataFrame([(k, "portable", c, 4) for k in metrics for c in LEVELS if c != "atenção" or "required" not in k], REPORT)
    for r in E.quality_gate(summary, report, min_macro_f1=0.55, min_urgent_recall=0.35).collect():
        assert ",".join(r["failures"]) == r["model_version"]
        assert (r["status"], r["passed"]) == (("rejected", False) if r["failures"] else ("approved", True))


def test_strict_gate_wants_rows_of_every_class(spark):
    summary = spark.createDataFrame([("m", "native", "validation", 0.8, 0.8)], SUMMARY)
    report = spark.createDataFrame([("m", "native", c, int(c != "urgente")) for c in LEVELS], REPORT)
    assert E.quality_gate(summary, report).first()["passed"]
    assert E.quality_gate(summary, report, strict_classes=True).first()["failures"] == ["required_classes"]


def test_disabled_gate_passes_anything(spark):
    summary = spark.createDataFrame([("m", "native", "test", None, 0.0)], SUMMARY)
    verdict = E.quality_gate(summary, summary, min_macro_f1=None, min_urgent_recall=None, enabled=False).first()
    assert (verdict["status"], verdict["passed"], verdict["failures"]) == ("disabled", True, [])
    with pytest.raises(ValueError, match="validation"):
        E.quality_gate(summary, summary)
