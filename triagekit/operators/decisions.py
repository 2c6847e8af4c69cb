"""Decisions between models and thresholds, from stored predictions.

Both reports first count equal rows.  What follows works on the counts, so its
cost depends on how many different values there are, not on how many rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS, URGENT_LEVEL
from triagekit.operators.ordering import running_sums
from triagekit.session import run_dir, ship_package

MODEL = ["model_version", "backend"]


def _share(part: Column, whole: Column) -> Column:
    """``part / whole``; 0 if both are 0 or there are none."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def _same_model(prefix: str) -> Column:
    return reduce(and_, (F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in MODEL))


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in MODEL})


def urgent_threshold(preds: DataFrame, min_recall: float = 0.70) -> DataFrame:
    """Per model and backend, the probability from which a text should count as urgent.

    Of all probabilities that validation rows have for 'urgente', this is the
    one with the highest validation precision among those that catch at least
    ``min_recall`` of the urgent rows; ties go to the higher recall.  Precision
    and recall are given on validation and, at the same threshold, on test,
    whose rows never change it.  All five values are null if no threshold
    catches enough.  Rows without a probability for 'urgente' are left out.
    """
    spark = preds.sparkSession
    out = run_dir(spark, "urgent-threshold")
    p = F.try_element_at("probabilities", F.lit(URGENT_LEVEL))
    preds.select(*MODEL, "split", "true_level", p.alias("p")).where(F.col("p").isNotNull() & ~F.isnan("p")).groupBy(*MODEL, "split", "p").agg(
        F.count(F.lit(1)).alias("flagged"), F.count_if(F.col("true_level") == URGENT_LEVEL).alias("caught")).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")

    def urgent_rows(split: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("split") == split, F.col("caught"))), F.lit(0))

    models = counts.groupBy(*MODEL).agg(urgent_rows("validation").alias("n_validation"), urgent_rows("test").alias("n_test"))
    upto = running_sums(counts.where("split = 'validation'"), MODEL, F.col("p").desc(), ["flagged", "caught"])
    rated = upto.join(F.broadcast(_renamed(models, "_")), _same_model("_")).select(
        *MODEL, _share(F.col("caught_upto"), F.col("flagged_upto")).alias("precision"),
        _share(F.col("caught_upto"), F.col("n_validation")).alias("recall"), "p")
    best = rated.where(F.col("recall") >= float(min_recall)).groupBy(*MODEL).agg(F.max(F.struct("precision", "recall", "p")).alias("best"))
    # One row per model, read by both joins below.
    models.join(_renamed(best, "_"), _same_model("_"), "left").select(*MODEL, "n_test", "best").write.parquet(f"{out}/chosen")
    chosen = spark.read.parquet(f"{out}/chosen")
    tested = counts.where("split = 'test'").join(F.broadcast(_renamed(chosen, "_")), _same_model("_") & (F.col("p") >= F.col("best.p"))).groupBy(*MODEL).agg(
        F.sum("flagged").alias("flagged"), F.sum("caught").alias("caught"))
    known = F.col("best").isNotNull()
    return chosen.join(F.broadcast(_renamed(tested, "_")), _same_model("_"), "left").select(
        *MODEL, F.col("best.p").alias("threshold"), F.col("best.precision").alias("validation_precision"), F.col("best.recall").alias("validation_recall"),
        F.when(known, _share(F.col("caught"), F.col("flagged"))).alias("test_precision"), F.when(known, _share(F.col("caught"), F.col("n_test"))).alias("test_recall"))


# ---------------------------------------------------------------- differences between models

DIFFERENCES = "model_a string, model_b string, split string, metric string, n long, value_a double, value_b double, lower double, upper double"
DRAWS = 10_000


def model_metrics(counts: np.ndarray, true: np.ndarray, predicted: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Accuracy, macro F1 and urgent recall of each row of ``counts``.

    A column counts the texts of one kind: their true and predicted level (as
    positions in ``LEVELS``, -1 for any other) and whether the two are equal.
    """

    def ratio(part, whole):
        return np.divide(part, whole, out=np.zeros(len(counts)), where=whole > 0)

    f1, seen = np.zeros(len(counts)), np.zeros(len(counts))
    for level in range(len(LEVELS)):
        both = counts @ ((true == level) & (predicted == level))
        either = counts @ (true == level).astype(int) + counts @ (predicted == level).astype(int)
        f1 += ratio(2 * both, either)
        seen += either > 0
    urgent = LEVELS.index(URGENT_LEVEL)
    return {
        "accuracy": ratio(counts @ right, counts.sum(axis=1)),
        "macro_f1": ratio(f1, seen),
        "urgent_recall": ratio(counts @ ((true == urgent) & (predicted == urgent)), counts @ (true == urgent).astype(int)),
    }


def model_differences(preds: DataFrame, backend: str = "native", coverage: float = 0.95, draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """Whether two models differ by more than chance, on the rows that both have predicted.

    Per pair of model versions, split and metric: the metric of each, and the
    interval that holds ``coverage`` of the differences (b less a) when the
    common rows are drawn again with replacement.  Of repeated predictions of a
    row, that with the smallest prediction_id counts.

    Drawing rows is the same as drawing how many there are of each kind, so the
    rows are counted by their true and predicted levels under both models (a few
    hundred kinds at most) and only these counts are drawn.
    """
    ship_package(preds.sparkSession)
    levels = F.array(*[F.lit(x) for x in LEVELS])

    def index(level: str) -> Column:
        return (F.coalesce(F.array_position(levels, F.col(level)), F.lit(0)) - 1).cast("int")

    first = F.min(F.struct(F.col("prediction_id").isNull(), "prediction_id", index("true_level").alias("true"), index("predicted_level").alias("predicted"),
                           F.coalesce(F.col("true_level") == F.col("predicted_level"), F.lit(False)).cast("int").alias("right")))
    own = preds.where((F.col("backend") == backend) & F.col("predicted_level").isNotNull()).dropna(subset=["model_version", "split", "row_no"]).groupBy(
        "split", "row_no", "model_version").agg(first.alias("x"))
    kind = F.struct("model_version", "x.true", "x.predicted", "x.right")
    # One entry per model version, so these lists stay short however many rows there are.
    per_row = own.groupBy("split", "row_no").agg(F.array_sort(F.collect_list(kind)).alias("models"))
    pairs = F.flatten(F.transform("models", lambda a, i: F.transform(F.slice("models", i + 2, F.size("models")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    kinds = per_row.select("split", F.inline(pairs)).groupBy("split", "a", "b").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("a.model_version").alias("model_a"), F.col("b.model_version").alias("model_b"), "split", "n",
        *[F.col(f"{m}.{c}").alias(f"{c}_{m}") for m in "ab" for c in ("true", "predicted", "right")])

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        columns = [f"{c}_{m}" for m in "ab" for c in ("true", "predicted", "right")]
        rows = rows.sort_values(columns)
        n = rows["n"].to_numpy()
        drawn = np.random.default_rng(seed).multinomial(n.sum(), n / n.sum(), size=draws)
        a, b = ([rows[c].to_numpy() for c in half] for half in (columns[:3], columns[3:]))
        value_a, value_b = model_metrics(n[None, :], *a), model_metrics(n[None, :], *b)
        drawn_a, drawn_b = model_metrics(drawn, *a), model_metrics(drawn, *b)
        tail = (1 - coverage) / 2
        return pd.DataFrame([
            (*key, metric, n.sum(), value_a[metric][0], value_b[metric][0], *np.quantile(drawn_b[metric] - drawn_a[metric], [tail, 1 - tail]))
            for metric in value_a], columns=[c.split()[0] for c in DIFFERENCES.split(", ")])

    return kinds.groupBy("model_a", "model_b", "split").applyInPandas(compare, DIFFERENCES)
