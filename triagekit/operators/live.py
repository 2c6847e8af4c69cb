"""Served predictions compared with the training data and with another model.

Both reports take the rows of :func:`triagekit.operators.traffic.served_predictions`.
Texts that clients send again and again are first counted, then looked at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS
from triagekit.functions.text import TERM_PATTERN, text_key
from triagekit.operators.evaluation import case_quality
from triagekit.operators.features import explode_terms
from triagekit.session import run_dir

TEXT = "medical_abstract"
SECONDS_A_DAY = 86_400


def words_of(text: str):
    """Lower-cased runs of two or more letters, digits or '_', repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def drift_report(served: DataFrame, baseline: DataFrame) -> DataFrame:
    """One row per UTC day with served predictions: how far they are from the baseline texts.

    ``baseline`` holds medical_abstract and triage_level.  Returns day, n,
    ``level_distance`` (half the summed differences between the shares of the
    levels), ``length_ratio`` (mean words per request over mean words per
    baseline text) and ``unseen_word_share`` (word occurrences whose word is in
    no baseline text; null without words).

    Words are counted per day before they are looked up in the distinct
    baseline words, which stay a distributed table.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("ts") / SECONDS_A_DAY).cast("int"))
    texts = served.groupBy(day.alias("day"), "served_level", "text").agg(F.count(F.lit(1)).alias("n"))
    path = f"{run_dir(served.sparkSession, 'drift')}/words"
    texts.select("day", "served_level", "n", words_of("text").alias("words")).write.parquet(path)
    texts = served.sparkSession.read.parquet(path)

    levels = [F.count_if(F.col("triage_level") == level) for level in LEVELS]
    length = F.avg(F.regexp_count("medical_abstract", F.lit(TERM_PATTERN)))
    n_texts, mean_length, *level_counts = baseline.agg(F.count(F.lit(1)), length, *levels).first()
    days = texts.groupBy("day").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.size("words")).alias("n_words"),
        *[F.coalesce(F.sum(F.when(F.col("served_level") == level, F.col("n"))), F.lit(0)).alias(f"_n{i}") for i, level in enumerate(LEVELS)])

    known = explode_terms(baseline.select(words_of(TEXT).alias("words")), [], "words").distinct()
    counts = explode_terms(texts, ["day", "n"], "words").groupBy("day", "term").agg(F.sum("n").alias("n"))
    unseen = counts.join(known, "term", "left_anti").groupBy("day").agg(F.sum("n").alias("n_unseen"))

    apart = sum((F.abs(F.col(f"_n{i}") / F.col("n") - F.try_divide(F.lit(count), F.lit(n_texts))) for i, count in enumerate(level_counts)), F.lit(0.0))
    return days.join(unseen, "day", "left").select(
        "day", "n", (apart / 2).alias("level_distance"),
        F.try_divide(F.col("n_words") / F.col("n"), F.lit(mean_length)).alias("length_ratio"),
        F.try_divide(F.coalesce("n_unseen", F.lit(0)), F.col("n_words")).alias("unseen_word_share"))


def replay(served: DataFrame, levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What another model would have answered: a report, and the requests whose level changes.

    ``levels`` holds that model's ``candidate_level`` for each ``text_key`` (see
    :func:`distinct_served_texts`).  The report has a row per served
    model_version (null is one of its own) and served_level: n, to_normal,
    to_atencao, to_urgente and changed_share.
    """
    keyed = served.withColumn("text_key", text_key("text"))
    names = dict(zip(LEVELS, ("to_normal", "to_atencao", "to_urgente")))
    counted = keyed.groupBy("model_version", "served_level", "text_key").agg(F.count(F.lit(1)).alias("n")).join(levels, "text_key")
    report = counted.groupBy("model_version", "served_level").agg(
        F.sum("n").alias("n"),
        *[F.coalesce(F.sum(F.when(F.col("candidate_level") == level, F.col("n"))), F.lit(0)).alias(name) for level, name in names.items()],
        (F.coalesce(F.sum(F.when(F.col("candidate_level") != F.col("served_level"), F.col("n"))), F.lit(0)) / F.sum("n")).alias("changed_share"))
    changed = keyed.join(levels, "text_key").where(F.col("candidate_level") != F.col("served_level")).select(
        "request_id", "ts", "model_version", "served_level", "candidate_level", "text")
    return report, changed


def distinct_served_texts(served: DataFrame) -> DataFrame:
    """Each served text once, as ``text_key`` and medical_abstract, for a model to score."""
    return served.groupBy(text_key("text").alias("text_key")).agg(F.first("text").alias(TEXT))


def served_cases(served: DataFrame) -> DataFrame:
    """Each combination of model_version, text (as ``text_key``) and served_level once, with its requests counted."""
    return served.groupBy("model_version", text_key("text").alias("text_key"), "served_level").agg(F.count(F.lit(1)).alias("n_requests"))


def live_quality(cases: DataFrame, labels: DataFrame) -> DataFrame:
    """Per served model_version (null is one of its own): requests, cases, and quality over the cases.

    ``cases`` come from :func:`served_cases`; ``labels`` holds the ``true_level``
    of each ``text_key``.  Cases without one count as requests only.  Repeating a
    request never changes the quality, as a case counts once.
    """
    requests = cases.groupBy("model_version").agg(F.sum("n_requests").alias("n_requests"))
    judged = cases.join(labels.select("text_key", "true_level"), "text_key").select(
        F.col("model_version").alias("_version"), "true_level", F.col("served_level").alias("predicted_level"))
    quality = case_quality(judged, ["_version"])
    # One row per model version.
    return requests.join(F.broadcast(quality), F.col("model_version").eqNullSafe(F.col("_version")), "left").select(
        "model_version", "n_requests", F.coalesce("n_cases", F.lit(0)).alias("n_cases"), "accuracy", "macro_f1", "urgent_recall",
        F.coalesce("missed_urgent", F.lit(0)).alias("missed_urgent"))
