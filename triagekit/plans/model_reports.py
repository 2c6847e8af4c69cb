"""Named reports for features, training, scoring and release over a folder of tables.

Reports that need "the saved triage model" share one training run per
session and table folder: the first report trains and saves it under the
session's shared folder, later ones load it from there.
"""

from __future__ import annotations

import contextlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.operators import corpus as C
from triagekit.operators import evaluation as E
from triagekit.operators import features as FE
from triagekit.operators import live as LV
from triagekit.operators import models as M
from triagekit.operators import review as R
from triagekit.operators.portable import score_with_weights
from triagekit.operators.traffic import served_predictions
from triagekit.plans import relabeling_jobs as RJ
from triagekit.plans import training_jobs as TJ
from triagekit.session import path_version, run_dir
from triagekit.sources.tables import read_table, table_path

MODEL_VERSION = "logreg-tfidf"

_SPLITS: dict[tuple, str] = {}
_VOCABULARIES: dict[tuple, str] = {}
_TRAINING_ROWS: dict[tuple, str] = {}
_MODELS: dict[tuple, TJ.FittedModel] = {}


def _key(spark: SparkSession, tables_dir: str, *extra) -> tuple:
    """Session and input; a table written again in place gets new splits and models."""
    path = table_path(tables_dir, "pseudolabel_checkpoint")
    return (spark.sparkContext.applicationId, path, path_version(spark, path), *extra)


def checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pseudolabel_checkpoint")


def splits_path(spark: SparkSession, tables_dir: str) -> str:
    """The written default split of the cleaned checkpoint (made once per session)."""
    key = _key(spark, tables_dir)
    if key not in _SPLITS:
        _SPLITS[key] = TJ.prepare_splits(spark, checkpoint(spark, tables_dir), run_dir(spark, "splits"))
    return _SPLITS[key]


def vocabulary_path(spark: SparkSession, tables_dir: str) -> str:
    """The written vocabulary of the train split, which all models share (made once per session)."""
    key = _key(spark, tables_dir)
    if key not in _VOCABULARIES:
        path = f"{run_dir(spark, 'vocabulary')}/terms"
        TJ.fit_vocabulary_table(spark, split_rows(spark, tables_dir, ("train",)), path)
        _VOCABULARIES[key] = path
    return _VOCABULARIES[key]


def training_rows_path(spark: SparkSession, tables_dir: str) -> str:
    """The written features of the train split, which all models are fitted on (made once per session)."""
    key = _key(spark, tables_dir)
    if key not in _TRAINING_ROWS:
        _TRAINING_ROWS[key] = TJ.write_training_rows(
            spark, splits_path(spark, tables_dir), vocabulary_path(spark, tables_dir), f"{run_dir(spark, 'features')}/rows")
    return _TRAINING_ROWS[key]


def fitted_model(spark: SparkSession, tables_dir: str, kind: str = "logreg") -> TJ.FittedModel:
    """The model trained on the default split (trained once per session)."""
    key = _key(spark, tables_dir, kind)
    if key not in _MODELS:
        version = MODEL_VERSION if kind == "logreg" else TJ.MLP_VERSION
        _MODELS[key] = TJ.train_model(spark, splits_path(spark, tables_dir), run_dir(spark, f"train-{kind}"), kind, version,
                                      vocabulary_path=vocabulary_path(spark, tables_dir), rows_path=training_rows_path(spark, tables_dir))
    return _MODELS[key]


def split_rows(spark: SparkSession, tables_dir: str, which=None) -> DataFrame:
    return TJ.read_splits(spark, splits_path(spark, tables_dir), which)


# ---------------------------------------------------------------- splits

def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 70/15/15 split of the cleaned rows, written partitioned by split."""
    return split_rows(spark, tables_dir)


def leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.leakage_check(split_rows(spark, tables_dir))


def distribution_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distribution_by_split(split_rows(spark, tables_dir))


# ---------------------------------------------------------------- features

def analyze_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms and counts of every cleaned labelled document."""
    rows = checkpoint(spark, tables_dir)
    return FE.analyze_terms(C.clean_labeled(rows), "row_no", n_docs=rows.count())


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = spark.read.parquet(vocabulary_path(spark, tables_dir))
    return vocab.select("term", "term_index", "df", "total")


def fit_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = spark.read.parquet(vocabulary_path(spark, tables_dir))
    return vocab.select("term", "term_index", "idf")


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form unit-length sublinear TF-IDF of every split row over the train vocabulary."""
    rows = split_rows(spark, tables_dir)
    vocab = spark.read.parquet(vocabulary_path(spark, tables_dir))
    weights = FE.tfidf_long(FE.analyze_terms(rows, "row_no", n_docs=rows.count()), vocab, "row_no")
    return weights.join(rows.select("row_no", "split"), "row_no").select("row_no", "split", "term", "term_index", "weight")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.class_weights(split_rows(spark, tables_dir, ("train",)))


# ---------------------------------------------------------------- models

def fit_logreg_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(fitted_model(spark, tables_dir).coefficients_path)


def train_triage_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation predictions of the saved logistic-regression model."""
    fitted = fitted_model(spark, tables_dir, "logreg")
    return TJ.predictions_for(TJ.load_model(fitted.model_path), split_rows(spark, tables_dir, ("validation",)))


def train_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation predictions of the seeded one-hidden-layer network."""
    fitted = fitted_model(spark, tables_dir, "mlp")
    return TJ.predictions_for(TJ.load_model(fitted.model_path), split_rows(spark, tables_dir, ("validation",)))


def training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective per optimiser iteration, iteration count and vocabulary size of each fit."""
    rows, kinds = [], ("logreg", "mlp")
    training_rows_path(spark, tables_dir)  # two fits must not both make what they share
    for kind, fitted in zip(kinds, TJ.side_by_side(spark, lambda kind: fitted_model(spark, tables_dir, kind), kinds)):
        for i, loss in enumerate(fitted.objective):
            rows.append((kind, i, float(loss), len(fitted.objective), fitted.vocabulary_size))
    return spark.createDataFrame(rows, "model string, iteration int, loss double, n_iterations int, vocabulary_size int")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both candidates on the same split: sizes, validation metrics, fit time, model size.

    Only the train and validation partitions of the split table are read.
    """
    out = []
    for kind in ("logreg", "mlp"):
        fitted = fitted_model(spark, tables_dir, kind)
        validation = split_rows(spark, tables_dir, ("validation",))
        preds = TJ.predictions_for(TJ.load_model(fitted.model_path), validation).select(
            F.lit(kind).alias("model_version"), F.lit("native").alias("backend"), F.lit("validation").alias("split"),
            F.col("triage_level").alias("true_level"), "predicted_level")
        m = E.summary_metrics(preds).first()
        out.append((kind, fitted.n_train, int(m["n"]), float(m["accuracy"]), float(m["balanced_accuracy"]),
                    float(m["macro_f1"]), float(m["urgent_recall"]), float(fitted.fit_seconds),
                    TJ.model_bytes(spark, fitted.model_path)))
    return spark.createDataFrame(out, (
        "model string, n_train bigint, n_validation bigint, accuracy double, balanced_accuracy double, "
        "macro_f1 double, urgent_recall double, fit_seconds double, model_bytes bigint"))


def evaluate_saved_model(spark: SparkSession, tables_dir: str, split: str = "validation") -> DataFrame:
    """Headline metrics of the saved model on one split, with its report written."""
    fitted = fitted_model(spark, tables_dir)
    report = f"{run_dir(spark, 'evaluate')}/metrics"
    return TJ.evaluate_saved(spark, fitted.model_path, fitted.splits_path, split, MODEL_VERSION, report)


def gated_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole retraining job; a rejection still returns the reported outcome row."""
    out = run_dir(spark, "retrain")
    with contextlib.suppress(TJ.GateRejected):
        TJ.run_gated_retrain(spark, checkpoint(spark, tables_dir), out, f"{out}/published", model_version=MODEL_VERSION)
    return spark.read.schema(TJ.OUTCOME).json(f"{out}/outcome")


SEARCHED_SETTINGS = [
    TJ.TrainingSettings("default"),
    TJ.TrainingSettings("single_words", max_words=1),
    TJ.TrainingSettings("min_df_5", min_df=5),
    TJ.TrainingSettings("max_features_1000", max_features=1000),
    TJ.TrainingSettings("c_0.1", c=0.1),
    TJ.TrainingSettings("c_10", c=10.0),
    TJ.TrainingSettings("mlp_32", kind="mlp", hidden=32),
]


def training_settings_search(spark: SparkSession, tables_dir: str, settings: list[TJ.TrainingSettings] | None = None) -> DataFrame:
    """Models trained under several settings, compared on validation, with the best that passes the gate."""
    return TJ.run_settings_search(spark, splits_path(spark, tables_dir), run_dir(spark, "settings-search"), settings or SEARCHED_SETTINGS)


def release_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which served levels the saved model would change, by served model version and level."""
    model = TJ.load_model(fitted_model(spark, tables_dir).model_path)
    return TJ.run_release_replay(spark, read_table(spark, tables_dir, "api_requests"), model, run_dir(spark, "release-replay"))


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's served requests are from the training texts, in levels, length and words."""
    served = served_predictions(read_table(spark, tables_dir, "api_requests"))
    return LV.drift_report(served, split_rows(spark, tables_dir, ("train",)))


def label_error_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled text scored by a model that never saw it; likely labelling mistakes are ranked."""
    return RJ.run_label_error_review(spark, checkpoint(spark, tables_dir), run_dir(spark, "label-review"))


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation metrics of models trained on growing shares of the training rows."""
    return RJ.run_learning_curve(spark, splits_path(spark, tables_dir), run_dir(spark, "learning-curve"))


def retrain_with_request_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain with newly requested texts; the new model is published only if it beats the saved one."""
    out = run_dir(spark, "retrain-with-requests")
    return RJ.run_retrain_with_requests(
        spark, read_table(spark, tables_dir, "api_requests"), checkpoint(spark, tables_dir), splits_path(spark, tables_dir),
        fitted_model(spark, tables_dir).model_path, out, f"{out}/published")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted versus reloaded model on every validation row."""
    fitted = fitted_model(spark, tables_dir)
    validation = split_rows(spark, tables_dir, ("validation",))
    original = TJ.load_model(fitted.model_path)
    copy_path = f"{run_dir(spark, 'roundtrip')}/model"
    original.write().overwrite().save(copy_path)
    reloaded = PipelineModel.load(copy_path)
    a = TJ.predictions_for(original, validation).select(
        "row_no", F.col("predicted_level").alias("level_before"),
        F.array("prob_normal", "prob_atencao", "prob_urgente").alias("_pa"))
    b = TJ.predictions_for(reloaded, validation).select(
        "row_no", F.col("predicted_level").alias("level_after"),
        F.array("prob_normal", "prob_atencao", "prob_urgente").alias("_pb"))
    return a.join(b, "row_no").select(
        "row_no", "level_before", "level_after",
        F.array_max(F.zip_with("_pa", "_pb", lambda x, y: F.abs(x - y))).alias("max_prob_diff"),
    )


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every checkpoint row scored by the saved model."""
    model = TJ.load_model(fitted_model(spark, tables_dir).model_path)
    scored = M.score(model, checkpoint(spark, tables_dir).select("row_no", "medical_abstract"))
    return scored.select("row_no", F.col("predicted_level").alias("triage_level"), "probabilities", "model_version")


def export_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported scoring table: vocabulary with idf, and weights per level and term."""
    fitted = fitted_model(spark, tables_dir)
    vocab = spark.read.parquet(fitted.vocabulary_path).select("term", "term_index", "idf")
    coef = spark.read.parquet(fitted.coefficients_path)
    return coef.join(F.broadcast(vocab), "term", "left")


def portable_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored from the exported weight table alone."""
    out = f"{run_dir(spark, 'portable')}/weights"
    export_weights(spark, tables_dir).write.mode("overwrite").parquet(out)
    exported = spark.read.parquet(out)
    return score_with_weights(split_rows(spark, tables_dir, ("test",)).select("row_no", "medical_abstract"), exported)

