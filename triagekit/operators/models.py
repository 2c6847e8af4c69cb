"""Triage classifiers on TF-IDF features, saved and scored as one model.

The saved model is a single ``PipelineModel``: term stages, count vector,
sublinear TF, IDF, unit norm, the classifier, and :class:`LevelOutputs`, which
turns class indexes into level names, a probability map by level name and a
model version.  Classes are indexed in sorted order (``atenção, normal,
urgente``); reports address probabilities by name, never by position.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS
from triagekit.functions.text import strip_text
from triagekit.operators.perceptron import SparsePerceptron

# Class index order used by the classifiers: levels sorted by code point.
CLASS_ORDER = tuple(sorted(LEVELS))

# Column names for the probability of each level.
PROB_COLUMNS = {"normal": "prob_normal", "atenção": "prob_atencao", "urgente": "prob_urgente"}


class LevelOutputs(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Name the classifier's outputs: level, probability map, per-level columns, version."""

    labels = Param(Params._dummy(), "labels", "class names in index order", typeConverter=TypeConverters.toListString)
    modelVersion = Param(Params._dummy(), "modelVersion", "version stamped on predictions", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, labels: list[str] | None = None, modelVersion: str | None = None):
        super().__init__()
        self._setDefault(labels=list(CLASS_ORDER), modelVersion="unversioned")
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def getLabels(self) -> list[str]:
        return self.getOrDefault(self.labels)

    def getModelVersion(self) -> str:
        return self.getOrDefault(self.modelVersion)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels = self.getLabels()
        names = F.array(*[F.lit(x) for x in labels])
        probs = vector_to_array(F.col("probability"))
        out = dataset.withColumn("_probs", probs).withColumn(
            "predicted_level", F.element_at(names, F.col("prediction").cast("int") + 1)
        ).withColumn("probabilities", F.map_from_arrays(names, F.col("_probs")))
        for i, name in enumerate(labels):
            out = out.withColumn(PROB_COLUMNS.get(name, f"prob_{i}"), F.col("_probs")[i])
        return out.drop("_probs").withColumn("model_version", F.lit(self.getModelVersion()))


def with_label_index(df: DataFrame, label_col: str = "triage_level") -> DataFrame:
    """Add ``label``: the level's index in :data:`CLASS_ORDER`.

    The column names all levels, so a model knows of those that no row has.
    """
    names = F.array(*[F.lit(x) for x in CLASS_ORDER])
    index = (F.array_position(names, F.col(label_col)) - 1).cast("double")
    return df.withColumn("label", index.alias("label", metadata={"ml_attr": {"type": "nominal", "vals": list(CLASS_ORDER)}}))


def logistic_regression(n_weight_total: float, c: float = 1.0, max_iter: int = 2000, tol: float = 1e-12) -> LogisticRegression:
    """Weighted multinomial logistic regression with a ridge penalty.

    Minimises C·Σ w_i·loss_i + ½‖W‖²; Spark scales the data term by 1/Σw,
    so the equivalent ``regParam`` is 1 / (C·Σw).  Features are not
    standardised, so the penalty acts on the raw coefficients.
    """
    return LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight",
        family="multinomial", regParam=1.0 / (c * n_weight_total), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    )


def perceptron(n_features: int, hidden: int = 64, seed: int = 42, max_iter: int = 200) -> SparsePerceptron:
    """One hidden layer of ``hidden`` sigmoid units, softmax output, L-BFGS, seeded."""
    return SparsePerceptron(
        featuresCol="features", labelCol="label", layers=[n_features, hidden, len(CLASS_ORDER)],
        seed=seed, maxIter=max_iter, solver="l-bfgs",
    )


def assemble(feature_stages: list, classifier_model, model_version: str) -> PipelineModel:
    """One model: features, classifier and named outputs."""
    return PipelineModel(stages=list(feature_stages) + [classifier_model, LevelOutputs(labels=list(CLASS_ORDER), modelVersion=model_version)])


def timed_fit(estimator, data: DataFrame):
    start = time.perf_counter()
    model = estimator.fit(data)
    return model, time.perf_counter() - start


def score(model: PipelineModel, texts: DataFrame, text_col: str = "medical_abstract") -> DataFrame:
    """Score texts (stripped of outer whitespace first) with a saved model."""
    return model.transform(texts.withColumn(text_col, strip_text(text_col)))


def coefficient_rows(lr_model, vocab_terms: list[str]) -> list[tuple]:
    """(level, term, coefficient) rows; term None for the intercept.

    Intercepts are shifted to sum to zero over levels (probabilities do not
    change); the ridge penalty already makes each term's coefficients sum to
    zero.  At most classes × vocabulary values, bounded by ``max_features``.
    """
    matrix = np.asarray(lr_model.coefficientMatrix.toArray())
    intercepts = np.asarray(lr_model.interceptVector.toArray())
    intercepts = intercepts - intercepts.mean()
    rows = []
    for k, level in enumerate(CLASS_ORDER):
        rows.append((level, None, float(intercepts[k])))
        for j, term in enumerate(vocab_terms):
            rows.append((level, term, float(matrix[k, j])))
    return rows


def objective_history(lr_model) -> list[float]:
    return [float(x) for x in lr_model.summary.objectiveHistory]
