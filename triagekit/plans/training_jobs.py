"""Training, evaluation and release jobs.

The flow is: clean the labelled table, split it exactly, write the splits
partitioned by ``split`` (so later reads of train or validation prune the
test files), choose the vocabulary and IDF on train, fit, and save one model.
Every intermediate that several steps read is written once and read back,
so no plan (and no global ranking) is recomputed per action.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.operators import corpus as C
from triagekit.operators import evaluation as E
from triagekit.operators import features as FE
from triagekit.operators import live as LV
from triagekit.operators import models as M
from triagekit.operators import traffic as TR
from triagekit.session import path_size, ship_package

SPLIT_NAMES = ("train", "validation", "test")
_LOADED: dict[str, PipelineModel] = {}
DEFAULT_VERSION = "logreg-tfidf"
MLP_VERSION = "mlp-tfidf"
ROWS_A_TASK = 5_000
MOST_ROWS_A_TASK = 100_000
FITS_AT_ONCE = 4


class GateRejected(RuntimeError):
    """Raised after a rejected model's reports are written."""

    def __init__(self, message: str, result: dict):
        super().__init__(message)
        self.result = result


@dataclass
class FittedModel:
    """Where a fitted model and its inputs live, and facts about the fit."""

    kind: str
    model_path: str
    splits_path: str
    vocabulary_path: str
    n_train: int
    fit_seconds: float
    vocabulary_size: int
    objective: list[float] = field(default_factory=list)
    coefficients_path: str | None = None


def prepare_splits(
    spark: SparkSession,
    labeled: DataFrame,
    out_dir: str,
    shares: tuple[float, float, float] = (0.70, 0.15, 0.15),
    seed: int = 42,
) -> str:
    """Clean, split exactly, write partitioned by split, and check for leaks.

    The cleaned rows are written first: counting the classes, finding the
    border rows and writing the splits all read them from there.
    """
    C.check_shares(*shares)
    cleaned_path = f"{out_dir}/cleaned"
    C.clean_labeled(labeled).write.mode("overwrite").parquet(cleaned_path)
    splits = C.stratified_split(spark.read.schema(labeled.schema).parquet(cleaned_path), *shares, seed=seed)
    path = f"{out_dir}/splits"
    C.write_splits(splits, path)
    C.assert_no_leakage(C.leakage_check(read_splits(spark, path)))
    return path


def read_splits(spark: SparkSession, path: str, which: tuple[str, ...] | None = None) -> DataFrame:
    """Read split rows; a ``which`` filter prunes the other split folders."""
    df = spark.read.parquet(path)
    if which is not None:
        df = df.where(F.col("split").isin(*which))
    cols = ["split"] + [c for c in df.columns if c != "split"]
    return df.select(*cols)


def fit_vocabulary_table(
    spark: SparkSession,
    train: DataFrame,
    out_path: str,
    stop_words: list[str] | None = None,
    min_df: int = FE.DEFAULT_MIN_DF,
    max_df: float = FE.DEFAULT_MAX_DF,
    max_features: int = FE.DEFAULT_MAX_FEATURES,
    max_words: int = 2,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Vocabulary with df, total count and IDF from the training rows; written once.

    ``counts`` are the rows' term counts if they are known already.  An empty
    vocabulary is reported when the feature stages are built from it.
    """
    n_docs = train.count()
    if counts is None:
        counts = FE.analyze_terms(train, "row_no", stop_words=stop_words, n_docs=n_docs)
    if max_words == 1:
        counts = FE.single_words(counts)
    vocab = FE.with_idf(FE.fit_vocabulary(counts, n_docs, min_df, max_df, max_features), n_docs)
    vocab.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _featurize(spark: SparkSession, vocab: DataFrame, stop_words=None, max_words: int = 2):
    rows = vocab.select("term", "term_index", "idf").collect()
    stages = FE.feature_stages(rows, stop_words=stop_words, max_words=max_words)
    return PipelineModel(stages=stages), [r["term"] for r in sorted(rows, key=lambda r: r["term_index"])]


def training_rows(train: DataFrame, features: PipelineModel) -> DataFrame:
    """What a classifier learns from: features, label index and balanced weight of every row."""
    weights = F.broadcast(FE.class_weights(train).select("triage_level", "weight"))
    return M.with_label_index(features.transform(train).join(weights, "triage_level")).select("features", "label", "weight")


def write_training_rows(spark: SparkSession, splits_path: str, vocabulary_path: str, out_path: str) -> str:
    """Write the :func:`training_rows` of the train split, so that several models can be fitted on them."""
    ship_package(spark)
    features, _ = _featurize(spark, spark.read.parquet(vocabulary_path))
    training_rows(read_splits(spark, splits_path, ("train",)), features).write.mode("overwrite").parquet(out_path)
    return out_path


def fitting_tasks(n_rows: int, cores: int) -> int:
    """In how many tasks to fit on ``n_rows``.

    Every optimiser step is a job over all rows, and most of a short task is its
    start.  So small data is kept in few tasks, and larger data in one a core
    until a task would have more than ``MOST_ROWS_A_TASK``.
    """
    return max(min(1 + n_rows // ROWS_A_TASK, cores), -(-n_rows // MOST_ROWS_A_TASK))


def train_model(
    spark: SparkSession,
    splits_path: str,
    out_dir: str,
    kind: str = "logreg",
    model_version: str | None = None,
    c: float = 1.0,
    stop_words: list[str] | None = None,
    seed: int = 42,
    min_df: int = FE.DEFAULT_MIN_DF,
    max_df: float = FE.DEFAULT_MAX_DF,
    max_features: int = FE.DEFAULT_MAX_FEATURES,
    max_iter: int | None = None,
    hidden: int = 64,
    vocabulary_path: str | None = None,
    max_words: int = 2,
    train: DataFrame | None = None,
    rows_path: str | None = None,
) -> FittedModel:
    """Fit on the train split only and save vectoriser and classifier as one model.

    The train split is validated first (columns, no nulls, all three levels).
    Logistic regression uses balanced class weights; the perceptron is seeded
    and has ``hidden`` units.  Terms have up to ``max_words`` (1 or 2) words.
    ``vocabulary_path`` names a vocabulary fitted
    before (see :func:`fit_vocabulary_table`); without it one is fitted here,
    within ``min_df``, ``max_df`` and ``max_features``.  ``train`` holds other
    rows to fit on than the train split; they may lack a level.  ``rows_path``
    names what :func:`write_training_rows` wrote for the same split and vocabulary.
    """
    ship_package(spark)
    if train is None:
        train = read_splits(spark, splits_path, ("train",))
        C.require_valid(train, "train")
    if vocabulary_path is None:
        vocabulary_path = f"{out_dir}/vocabulary"
        fit_vocabulary_table(spark, train, vocabulary_path, stop_words, min_df, max_df, max_features, max_words)
    features, terms = _featurize(spark, spark.read.parquet(vocabulary_path), stop_words, max_words)
    iterations = {} if max_iter is None else {"max_iter": max_iter}
    prepared = training_rows(train, features).cache() if rows_path is None else spark.read.parquet(rows_path)
    n_train = prepared.count()
    fitting = prepared.coalesce(fitting_tasks(n_train, spark.sparkContext.defaultParallelism))
    if kind == "logreg":
        estimator = M.logistic_regression(float(n_train), c, **iterations)
        version = model_version or DEFAULT_VERSION
    elif kind == "mlp":
        estimator = M.perceptron(len(terms), hidden, seed, **iterations)
        version = model_version or MLP_VERSION
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    classifier, seconds = M.timed_fit(estimator, fitting)
    if rows_path is None:
        prepared.unpersist()
    model = M.assemble(features.stages, classifier, version)
    model_path = f"{out_dir}/model"
    model.write().overwrite().save(model_path)
    _LOADED[model_path] = model
    fitted = FittedModel(kind, model_path, splits_path, vocabulary_path, n_train, seconds, len(terms))
    if kind == "logreg":
        fitted.objective = M.objective_history(classifier)
        coef_path = f"{out_dir}/coefficients"
        spark.createDataFrame(M.coefficient_rows(classifier, terms), "triage_level string, term string, coefficient double") \
            .write.mode("overwrite").parquet(coef_path)
        fitted.coefficients_path = coef_path
    else:
        fitted.objective = estimator.losses
    return fitted


def side_by_side(spark: SparkSession, fit: Callable, candidates: Iterable) -> list:
    """The results of ``fit`` for each of the ``candidates``, ``FITS_AT_ONCE`` at a time.

    A fit is hundreds of short jobs one after another, and each leaves cores
    idle at its end, which another fit can use.
    """
    ship_package(spark)  # two fits must not send it at the same time
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(fit), candidates))


def load_model(path: str) -> PipelineModel:
    """Load a saved model once per process; later calls reuse it.

    A saved model never changes in place (every save goes to a new run
    folder), and loading costs one small job per stage.
    """
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(path)
    return _LOADED[path]


def predictions_for(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per row: id, true level, predicted level and the three probabilities."""
    scored = M.score(model, rows)
    return scored.select("row_no", "triage_level", "predicted_level", "prob_normal", "prob_atencao", "prob_urgente")


def evaluate_saved(
    spark: SparkSession,
    model_path: str,
    splits_path: str,
    split: str = "validation",
    model_name: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Score one split with a saved model (never refitting) and compute headline metrics.

    The split table is validated in evaluate mode first.  Writes the nested
    metrics report as JSON when ``report_path`` is given.
    """
    rows = read_splits(spark, splits_path, (split,))
    C.require_valid(rows, "evaluate")
    model = load_model(model_path)
    name = model_name or model.stages[-1].getModelVersion()
    preds = predictions_for(model, rows).select(
        F.lit(name).alias("model_version"), F.lit("native").alias("backend"), F.lit(split).alias("split"),
        F.col("triage_level").alias("true_level"), "predicted_level",
    )
    if report_path:
        E.write_report_json(E.metrics_report(preds), report_path)
        summary = E.read_report_json(spark, report_path)
    else:
        summary = E.summary_metrics(preds)
    return summary.select(
        F.col("model_version").alias("model"), "split", "n", "accuracy", "balanced_accuracy", "macro_f1", "urgent_recall",
    )


def write_verdict(verdict: DataFrame, path: str) -> DataFrame:
    """Write a gate's verdict as UTF-8 JSON and return it read back."""
    E.write_report_json(verdict, path)
    return verdict.sparkSession.read.schema(verdict.schema).option("encoding", "UTF-8").json(path)


def run_report_gate(spark: SparkSession, report_path: str, gate_path: str, strict: bool = False, **gate) -> DataFrame:
    """Gate saved metrics reports without their predictions; one row per report and check.

    Only the files at ``report_path`` are read.  The gate report (a line per
    metrics report, with status and checks) is written to ``gate_path`` before
    anything fails.  ``gate`` takes the minimums and the switch of
    :func:`triagekit.operators.evaluation.gate_saved_metrics`; with ``strict``,
    a rejected model then raises :class:`GateRejected`.
    """
    written = write_verdict(E.gate_saved_metrics(E.read_report_json(spark, report_path), **gate), gate_path)
    rejected = written.where("status = 'rejected'").first() if strict else None
    if rejected:
        failed = [check["check_name"] for check in rejected["checks"] if not check["passed"]]
        raise GateRejected(f"model {rejected['model_version']} rejected by the quality gate: {failed}", rejected.asDict(recursive=True))
    return written.select("model_version", "backend", F.inline("checks"), "status")


def gate_report(spark: SparkSession, model_path: str, splits_path: str, out_dir: str,
                min_macro_f1: float = 0.70, min_urgent_recall: float = 0.70, enabled: bool = True) -> dict:
    """Validation metrics and the gate verdict, both written before returning."""
    rows = read_splits(spark, splits_path, ("validation",))
    C.require_valid(rows, "evaluate")
    model = load_model(model_path)
    name = model.stages[-1].getModelVersion()
    preds = predictions_for(model, rows).select(
        F.lit(name).alias("model_version"), F.lit("native").alias("backend"), F.lit("validation").alias("split"),
        F.col("triage_level").alias("true_level"), "predicted_level",
    )
    preds.write.mode("overwrite").parquet(f"{out_dir}/validation_predictions")
    preds = spark.read.parquet(f"{out_dir}/validation_predictions")
    E.write_report_json(E.metrics_report(preds), f"{out_dir}/validation_metrics")
    verdict = E.quality_gate(E.summary_metrics(preds), E.class_report(preds), min_macro_f1, min_urgent_recall, enabled)
    rows = verdict.collect()
    spark.createDataFrame(rows, verdict.schema).write.mode("overwrite").json(f"{out_dir}/gate_report")
    return rows[0].asDict()


def run_gated_retrain(
    spark: SparkSession,
    labeled: DataFrame,
    out_dir: str,
    publish_dir: str,
    min_macro_f1: float = 0.70,
    min_urgent_recall: float = 0.70,
    model_version: str | None = None,
    shares: tuple[float, float, float] = (0.70, 0.15, 0.15),
    seed: int = 42,
    gate_enabled: bool = True,
    **training,
) -> dict:
    """Clean, split, train, evaluate validation, gate; test and publish only if the gate lets it pass.

    A rejected model is neither tested nor published; the job raises
    :class:`GateRejected` after its reports and the outcome (the returned
    values, as one row in ``outcome``) are written.  ``shares`` are those
    of train, validation and test; ``training`` takes further settings of
    :func:`train_model`.
    """
    splits_path = prepare_splits(spark, labeled, out_dir, shares, seed)
    fitted = train_model(spark, splits_path, out_dir, "logreg", model_version, seed=seed, **training)
    verdict = gate_report(spark, fitted.model_path, splits_path, out_dir, min_macro_f1, min_urgent_recall, gate_enabled)
    result = {
        "status": verdict["status"],
        "validation_macro_f1": verdict["macro_f1"],
        "validation_urgent_recall": verdict["urgent_recall"],
        "test_macro_f1": None,
        "published": False,
    }
    if not verdict["passed"]:
        write_outcome(spark, result, f"{out_dir}/outcome")
        raise GateRejected(f"model rejected by the quality gate: {verdict['failures']}", result)
    test = evaluate_saved(spark, fitted.model_path, splits_path, "test", report_path=f"{out_dir}/test_metrics")
    result["test_macro_f1"] = test.first()["macro_f1"]
    load_model(fitted.model_path).write().overwrite().save(publish_dir)
    result["published"] = True
    write_outcome(spark, result, f"{out_dir}/outcome")
    return result


OUTCOME = "status string, validation_macro_f1 double, validation_urgent_recall double, test_macro_f1 double, published boolean"


def write_outcome(spark: SparkSession, result: dict, path: str) -> None:
    """Write the outcome of a retraining run as one row."""
    spark.createDataFrame([tuple(result.values())], OUTCOME).write.mode("overwrite").json(path)


@dataclass(frozen=True)
class TrainingSettings:
    """One candidate of a settings search; the defaults are those of :func:`train_model`."""

    name: str
    kind: str = "logreg"
    max_words: int = 2
    min_df: int = FE.DEFAULT_MIN_DF
    max_df: float = FE.DEFAULT_MAX_DF
    max_features: int = FE.DEFAULT_MAX_FEATURES
    c: float = 1.0
    hidden: int = 64
    max_iter: int | None = None

    def check(self) -> None:
        """Raise unless every value can be trained with."""
        wrong = {
            "name": not re.fullmatch(r"[\w.-]+", self.name),
            "kind": self.kind not in ("logreg", "mlp"),
            "max_words": self.max_words not in (1, 2),
            "min_df": self.min_df < 1,
            "max_df": not 0 < self.max_df <= 1,
            "max_features": self.max_features < 1,
            "c": not 0 < self.c < float("inf"),
            "hidden": self.hidden < 1,
            "max_iter": self.max_iter is not None and self.max_iter < 1,
        }
        for name in (name for name, is_wrong in wrong.items() if is_wrong):
            raise ValueError(f"setting {self.name!r}: {name} can't be {getattr(self, name)!r}")


def run_settings_search(
    spark: SparkSession,
    splits_path: str,
    out_dir: str,
    settings: list[TrainingSettings],
    seed: int = 42,
    min_macro_f1: float = 0.70,
    min_urgent_recall: float = 0.70,
    gate_enabled: bool = True,
) -> DataFrame:
    """Train a model under each of the ``settings``, compare them on validation and name the best that passes the gate.

    All settings are checked, and their vocabularies chosen, before the first
    fit; the term counts behind the vocabularies are made once.  The test split
    is never read.  Each model is saved below ``out_dir/<name>`` with its
    settings and validation predictions, the comparison in ``out_dir/comparison``.

    Returns setting, n_terms, accuracy, macro_f1, urgent_recall, gate_status and
    ``best``: true for the passing setting with the highest macro F1, ties by
    urgent recall, then by name.
    """
    for one in settings:
        one.check()
    if len({one.name for one in settings}) < len(settings) or not settings:
        raise ValueError("settings need different names, and at least one is needed")
    train = read_splits(spark, splits_path, ("train",))
    C.require_valid(train, "train")
    counts_path = f"{out_dir}/term_counts"
    FE.analyze_terms(train, "row_no", n_docs=train.count()).write.mode("overwrite").parquet(counts_path)
    counts, n_terms = spark.read.parquet(counts_path), {}
    for one in settings:
        vocabulary = fit_vocabulary_table(spark, train, f"{out_dir}/{one.name}/vocabulary", None, one.min_df, one.max_df, one.max_features, one.max_words, counts)
        n_terms[one.name] = vocabulary.count()
        if not n_terms[one.name]:
            raise ValueError(f"setting {one.name!r}: no term is left within its limits")

    def fit(one: TrainingSettings) -> None:
        folder = f"{out_dir}/{one.name}"
        fitted = train_model(
            spark, splits_path, folder, one.kind, one.name, one.c, seed=seed, max_iter=one.max_iter, hidden=one.hidden,
            vocabulary_path=f"{folder}/vocabulary", max_words=one.max_words)
        spark.createDataFrame([json.dumps(asdict(one))], "string").write.mode("overwrite").text(f"{folder}/settings")
        predictions_for(load_model(fitted.model_path), read_splits(spark, splits_path, ("validation",))).write.mode("overwrite").parquet(f"{folder}/predictions")

    side_by_side(spark, fit, settings)

    predictions = reduce(DataFrame.unionByName, (
        spark.read.parquet(f"{out_dir}/{one.name}/predictions").select(
            F.lit(one.name).alias("model_version"), F.lit("native").alias("backend"), F.lit("validation").alias("split"),
            F.col("triage_level").alias("true_level"), "predicted_level") for one in settings))
    summary = E.summary_metrics(predictions)
    verdicts = E.quality_gate(summary, E.class_report(predictions), min_macro_f1, min_urgent_recall, gate_enabled)
    rows = summary.select("model_version", "accuracy").join(verdicts, "model_version").collect()
    passed = [r for r in rows if r["passed"]]
    best = min(passed, key=lambda r: (-r["macro_f1"], -r["urgent_recall"], r["model_version"]), default=None)
    comparison = spark.createDataFrame(
        [(r["model_version"], n_terms[r["model_version"]], r["accuracy"], r["macro_f1"], r["urgent_recall"], r["status"], r == best) for r in rows],
        "setting string, n_terms long, accuracy double, macro_f1 double, urgent_recall double, gate_status string, best boolean")
    comparison.coalesce(1).write.mode("overwrite").json(f"{out_dir}/comparison")
    return spark.read.schema(comparison.schema).json(f"{out_dir}/comparison")


def run_release_replay(spark: SparkSession, log: DataFrame, model: PipelineModel, out_dir: str) -> DataFrame:
    """Replay all logged predictions through ``model``: which served levels would change.

    Requests with their texts, and the level the model gives each distinct text,
    are written once; requests whose level changes go to ``review`` with both
    levels.  Returns the report of :func:`triagekit.operators.live.replay`.
    """
    TR.served_predictions(log).write.mode("overwrite").parquet(f"{out_dir}/served")
    served = spark.read.parquet(f"{out_dir}/served")
    scored = M.score(model, LV.distinct_served_texts(served)).select("text_key", F.col("predicted_level").alias("candidate_level"))
    scored.write.mode("overwrite").parquet(f"{out_dir}/levels")
    report, changed = LV.replay(served, spark.read.parquet(f"{out_dir}/levels"))
    changed.write.mode("overwrite").parquet(f"{out_dir}/review")
    return report


def model_bytes(spark: SparkSession, path: str) -> int:
    return path_size(spark, path)

