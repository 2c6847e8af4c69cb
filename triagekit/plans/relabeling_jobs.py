"""Jobs that tell whether labels, training data and the served model are good enough, and grow the training data.

The teacher's levels serve as truth for texts that nobody has labelled.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.levels import DEFAULT_THRESHOLD, NORMAL_LEVEL, URGENT_LEVEL
from triagekit.functions.text import seeded_key, text_key
from triagekit.operators import corpus as C
from triagekit.operators import live as LV
from triagekit.operators import models as M
from triagekit.operators import traffic as TR
from triagekit.operators.labeling import StandInTeacher, parse_scores
from triagekit.operators.ordering import comes_before, global_position, rows_at
from triagekit.plans import training_jobs as TJ

TEXT = "medical_abstract"


def label_once(texts: DataFrame, teacher, threshold: float, out_dir: str) -> DataFrame:
    """Write the teacher's scores and level of each text to ``labels``; outputs that can't be parsed go to ``label_rejects``."""
    scored = (teacher or StandInTeacher()).score(texts, TEXT)
    scored.write.mode("overwrite").parquet(f"{out_dir}/teacher_outputs")
    parsed, rejects = parse_scores(texts.sparkSession.read.parquet(f"{out_dir}/teacher_outputs"), threshold)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/label_rejects")
    parsed.drop("items").write.mode("overwrite").parquet(f"{out_dir}/labels")
    return texts.sparkSession.read.parquet(f"{out_dir}/labels")


def run_live_quality(spark: SparkSession, log: DataFrame, out_dir: str, teacher=None, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Label each served text once and report the quality of every served model version.

    Urgent cases that were served as normal go to ``review``, with their text,
    number of requests and urgent score.
    """
    TR.served_predictions(log).write.mode("overwrite").parquet(f"{out_dir}/served")
    served = spark.read.parquet(f"{out_dir}/served")
    labels = label_once(LV.distinct_served_texts(served), teacher, threshold, out_dir).withColumnRenamed("triage_level", "true_level")
    LV.served_cases(served).write.mode("overwrite").parquet(f"{out_dir}/cases")
    cases = spark.read.parquet(f"{out_dir}/cases")
    cases.where(F.col("served_level") == NORMAL_LEVEL).join(labels.where(F.col("true_level") == URGENT_LEVEL), "text_key").select(
        "model_version", F.col(TEXT).alias("text"), "n_requests", "urgent_score").write.mode("overwrite").parquet(f"{out_dir}/review")
    return LV.live_quality(cases, labels)


def run_label_error_review(spark: SparkSession, labeled: DataFrame, out_dir: str, folds: int = 5, seed: int = 42, **training) -> DataFrame:
    """Score every cleaned row with a model that never saw it, and rank its disagreements with the stored level.

    Rows are dealt into ``folds`` in seeded order within each level, so fold
    sizes differ by one at most and a rerun gives the same folds.  Each fold is
    scored by a model fitted on the others (``training`` takes further settings
    of ``train_model``).  The most doubtful label, with the smallest
    probability, has ``review_rank`` 1; ``review`` gets these rows with their text.
    """
    if folds < 2:
        raise ValueError(f"at least two folds are needed, got {folds!r}")
    keyed = C.clean_labeled(labeled, columns=["row_no", TEXT, "triage_level"]).withColumn("_key", seeded_key(TEXT, seed, ":fold"))
    dealt = global_position(keyed, [F.col("triage_level"), F.col("_key"), F.col(TEXT)])
    dealt.select("row_no", TEXT, "triage_level", (F.col("position") % folds).cast("int").alias("fold")).write.mode("overwrite").partitionBy("fold").parquet(f"{out_dir}/folds")
    rows = spark.read.parquet(f"{out_dir}/folds")
    for fold in range(folds):
        others = rows.where(F.col("fold") != fold)
        known = [r["triage_level"] for r in others.select("triage_level").distinct().collect()]
        fitted = TJ.train_model(spark, f"{out_dir}/folds", f"{out_dir}/fit-{fold}", model_version=f"without-fold-{fold}", seed=seed, train=others, **training)
        own = F.when(F.col("triage_level").isin(known), F.try_element_at("probabilities", F.col("triage_level"))).otherwise(0.0)
        M.score(TJ.load_model(fitted.model_path), rows.where(F.col("fold") == fold)).select(
            "row_no", TEXT, "fold", "triage_level", "predicted_level", own.alias("own_probability")).write.mode("overwrite").parquet(f"{out_dir}/scored/of={fold}")
    scored = spark.read.parquet(f"{out_dir}/scored").drop("of")
    doubtful = global_position(scored.where("triage_level <> predicted_level"), [F.col("own_probability"), F.col("row_no")], "_before")
    doubtful.withColumn("review_rank", F.col("_before") + 1).drop("_before").orderBy("review_rank").write.mode("overwrite").parquet(f"{out_dir}/review")
    ranks = spark.read.parquet(f"{out_dir}/review").select("row_no", "review_rank")
    return scored.drop(TEXT).join(ranks, "row_no", "left")


CURVE = "share double, n_train long, n_terms long, accuracy double, macro_f1 double, urgent_recall double"
SHARES = (0.125, 0.25, 0.5, 1.0)


def run_learning_curve(spark: SparkSession, splits_path: str, out_dir: str, shares: tuple[float, ...] = SHARES, seed: int = 42, **training) -> DataFrame:
    """Train on growing shares of the train split and measure each model on all validation rows.

    A share takes the first rows of each level in seeded order, rounded up, so
    it contains every smaller one.  One without any term within the vocabulary's
    limits has no metrics.  Test rows are never read.
    """
    for share in shares:
        if not 0 < share <= 1:
            raise ValueError(f"a share lies above 0 and is at most 1, got {share!r}")
    train = TJ.read_splits(spark, splits_path, ("train",)).withColumn("_key", seeded_key(TEXT, seed, ":curve"))
    counts = {r["triage_level"]: r["count"] for r in train.groupBy("triage_level").count().collect()}
    sizes = {share: {level: math.ceil(Fraction(str(share)) * n) for level, n in counts.items()} for share in shares}
    borders = rows_at(train, "triage_level", "_key", TEXT, {level: sorted({sizes[s][level] for s in shares}) for level in counts})

    def measured(share: float) -> tuple:
        folder = f"{out_dir}/share-{share}"
        within = reduce(or_, (
            (F.col("triage_level") == level) & comes_before("_key", TEXT, borders.get((level, n))) for level, n in sizes[share].items()), F.lit(False))
        part = train.where(within).drop("_key")
        n_terms = TJ.fit_vocabulary_table(spark, part, f"{folder}/vocabulary").count()
        metrics = (None, None, None)
        if n_terms:
            fitted = TJ.train_model(spark, splits_path, folder, seed=seed, vocabulary_path=f"{folder}/vocabulary", train=part, **training)
            found = TJ.evaluate_saved(spark, fitted.model_path, splits_path, "validation", report_path=f"{folder}/metrics").first()
            metrics = (found["accuracy"], found["macro_f1"], found["urgent_recall"])
        return float(share), sum(sizes[share].values()), n_terms, *metrics

    curve = TJ.side_by_side(spark, measured, shares)
    return spark.createDataFrame(curve, CURVE)


GROWTH = "n_new long, n_train long, current_macro_f1 double, macro_f1 double, urgent_recall double, gate_status string, published boolean"


def run_retrain_with_requests(
    spark: SparkSession, log: DataFrame, labeled: DataFrame, splits_path: str, current_model: str, out_dir: str, publish_dir: str,
    teacher=None, threshold: float = DEFAULT_THRESHOLD, seed: int = 42, min_macro_f1: float = 0.70, min_urgent_recall: float = 0.70, **training,
) -> DataFrame:
    """Add newly requested texts to the train split, with the teacher's levels, and train on both.

    A text is new if no cleaned row of ``labeled`` has it; it counts once,
    however often it was requested.  The new model goes to ``publish_dir`` only
    if it passes the gate and has a higher macro F1 on validation than the one at
    ``current_model``; otherwise that folder is left as it is.  The new texts
    with their scores and levels are in ``labels``.  Test rows are never scored.
    """
    known = C.clean_labeled(labeled, columns=["row_no", TEXT]).select(text_key(TEXT).alias("text_key"))
    # Written first: grouping whole requests and grouping their texts in one task would take the memory of both.
    TR.validate_requests(log).where("valid").select("text").write.mode("overwrite").parquet(f"{out_dir}/requested")
    asked = spark.read.parquet(f"{out_dir}/requested").groupBy(text_key("text").alias("text_key")).agg(F.first("text").alias(TEXT))
    after = labeled.agg(F.max("row_no")).first()[0] or 0
    fresh = label_once(asked.join(known, "text_key", "left_anti").withColumn("row_no", F.monotonically_increasing_id() + after + 1), teacher, threshold, out_dir)
    columns = ["row_no", TEXT, "triage_level"]
    train = TJ.read_splits(spark, splits_path, ("train",)).select(*columns).unionByName(fresh.select(*columns))
    fitted = TJ.train_model(spark, splits_path, out_dir, seed=seed, train=train, **training)
    verdict = TJ.gate_report(spark, fitted.model_path, splits_path, out_dir, min_macro_f1, min_urgent_recall)
    current = TJ.evaluate_saved(spark, current_model, splits_path, "validation").first()["macro_f1"]
    published = verdict["status"] == "approved" and verdict["macro_f1"] > current
    if published:
        TJ.load_model(fitted.model_path).write().overwrite().save(publish_dir)
    outcome = spark.createDataFrame(
        [(fresh.count(), fitted.n_train, current, verdict["macro_f1"], verdict["urgent_recall"], verdict["status"], published)], GROWTH)
    outcome.write.mode("overwrite").json(f"{out_dir}/outcome")
    return outcome
