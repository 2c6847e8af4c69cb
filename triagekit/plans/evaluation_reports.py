"""Named reports over the held-out prediction table and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.operators import decisions as D
from triagekit.operators import evaluation as E
from triagekit.operators import traffic as TR
from triagekit.plans.relabeling_jobs import run_live_quality
from triagekit.plans.training_jobs import run_report_gate, write_verdict
from triagekit.session import run_dir
from triagekit.sources.tables import read_table

FLAGSHIP_MODEL = "logreg-tfidf-2024.03"


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backend_predictions")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_requests")


# ---------------------------------------------------------------- evaluation

def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_matrix(predictions(spark, tables_dir))


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.class_report(predictions(spark, tables_dir))


def summary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.summary_metrics(predictions(spark, tables_dir))


def metrics_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = predictions(spark, tables_dir).where(
        (F.col("model_version") == FLAGSHIP_MODEL) & (F.col("backend") == "native"))
    return E.metrics_by_split(E.summary_metrics(preds))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release verdict per model and backend from the validation rows, written as JSON before it is returned."""
    validation = predictions(spark, tables_dir).where(F.col("split") == "validation")
    return write_verdict(E.quality_gate(E.summary_metrics(validation), E.class_report(validation)), f"{run_dir(spark, 'quality-gate')}/verdict")


def gate_saved_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gate check of the saved validation reports; the gate reads only those files."""
    out = run_dir(spark, "gate-saved-report")
    validation = predictions(spark, tables_dir).where(F.col("split") == "validation")
    E.write_report_json(E.metrics_report(validation), f"{out}/metrics")
    return run_report_gate(spark, f"{out}/metrics", f"{out}/gate")


def slice_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each model fails: quality per condition, source file and truncation."""
    return E.slice_report(predictions(spark, tables_dir), read_table(spark, tables_dir, "pseudolabel_checkpoint"))


def urgent_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability from which each model should call a text urgent, chosen on validation and checked on test."""
    return D.urgent_threshold(predictions(spark, tables_dir))


def model_difference_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether two models differ by more than chance on the rows that both have predicted."""
    return D.model_differences(predictions(spark, tables_dir))


def prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.prediction_agreement(predictions(spark, tables_dir))


def divergence_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.divergence_analysis(predictions(spark, tables_dir))


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.latency_summary(predictions(spark, tables_dir))


def backend_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.backend_benchmark(predictions(spark, tables_dir), FLAGSHIP_MODEL, "test")


def metrics_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the nested report as UTF-8 JSON and return it read back."""
    path = f"{run_dir(spark, 'metrics-report')}/report"
    E.write_report_json(E.metrics_report(predictions(spark, tables_dir)), path)
    return E.read_report_json(spark, path)


# ---------------------------------------------------------------- traffic

def live_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each served model version on live requests, with the teacher's levels as truth."""
    return run_live_quality(spark, requests(spark, tables_dir), run_dir(spark, "live-quality"))


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.request_counts(requests(spark, tables_dir))


def latency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.latency_buckets(requests(spark, tables_dir))


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.prediction_counts(requests(spark, tables_dir))


def total_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.total_requests(requests(spark, tables_dir))


def requests_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.requests_by_endpoint(requests(spark, tables_dir))


def mean_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.mean_latency(requests(spark, tables_dir))


def errors_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.errors_by_status(requests(spark, tables_dir))


def counter_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.counter_series(requests(spark, tables_dir))


def http_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.http_latency_percentiles(requests(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.approx_latency_quantiles(requests(spark, tables_dir))


def served_level_mix_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.served_level_mix_by_hour(requests(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every prediction request; rejects are also written with reasons."""
    checked = TR.validate_requests(requests(spark, tables_dir))
    out = run_dir(spark, "validate-requests")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    written = spark.read.parquet(f"{out}/checked")
    written.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/rejects")
    return written
