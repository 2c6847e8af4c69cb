"""Labelling jobs: pseudo-label a corpus, resume after a stop, score a pilot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.text import word_count
from triagekit.operators.corpus import consolidate_texts, distinct_texts, seeded_sample
from triagekit.operators.labeling import (
    DEFAULT_MAX_LENGTH,
    DEFAULT_MODEL_NAME,
    WORDS,
    StandInTeacher,
    first_texts,
    label_texts,
    labeled_columns,
    latest_scores,
    matching_settings,
    parse_scores,
    pending_texts,
    per_text_inputs,
    resume_labeling,
    token_count,
)
from triagekit.sources.corpus import read_raw_corpus
from triagekit.sources.labeled import write_labeled
from triagekit.sources.tables import CHECKPOINT, LABELED, LABELED_COLUMNS


@dataclass(frozen=True)
class CorpusPaths:
    """Locations of the raw corpus files and the condition dictionary."""

    train: str
    test: str
    names: str
    fmt: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_raw_corpus(spark, self.train, self.test, self.names, self.fmt)


def run_pseudolabel(
    spark: SparkSession,
    corpus: CorpusPaths,
    out_dir: str,
    teacher=None,
    threshold: float = 0.70,
    max_length: int = DEFAULT_MAX_LENGTH,
    model_name: str | None = None,
    limit: int | None = None,
    seed: int = 42,
) -> dict[str, str]:
    """Label every distinct corpus text once and write the results.

    With a ``limit``, only the first texts in seeded order are labelled, and
    all outputs go below ``limited``, apart from those of a full run.

    The teacher's raw items are written first (``scores``), so the teacher
    runs exactly once per text however many outputs read them.  Then writes
    ``labeled`` (14 columns, fixed order), the same rows as ``checkpoint``
    (with an append order), ``rejects`` (raw rows with a null or unknown
    label, with the reason) and ``score_rejects`` (unparseable outputs).
    """
    teacher = teacher or StandInTeacher()
    named = corpus.read(spark)
    consolidated, rejects = consolidate_texts(named, per_text_inputs(teacher))
    if limit is not None:
        consolidated, out_dir = first_texts(consolidated, limit, seed), f"{out_dir}/limited"
    paths = {name: f"{out_dir}/{name}" for name in ("scores", "labeled", "checkpoint", "rejects", "score_rejects")}
    teacher.score(consolidated).write.mode("overwrite").parquet(paths["scores"])
    scores = spark.read.parquet(paths["scores"])
    labeled, score_rejects = label_texts(scores, teacher, threshold, max_length, model_name)
    write_labeled(labeled, paths["labeled"])
    written = spark.read.schema(LABELED).parquet(paths["labeled"])
    _write_checkpoint(written, paths["checkpoint"], start=0)
    rejects.write.mode("overwrite").parquet(paths["rejects"])
    score_rejects.write.mode("overwrite").parquet(paths["score_rejects"])
    return paths


def run_label_from_outputs(
    spark: SparkSession,
    corpus: CorpusPaths,
    outputs: DataFrame,
    out_dir: str,
    model_name: str,
    threshold: float = 0.70,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> dict[str, str]:
    """Label the corpus from teacher outputs stored earlier; nothing is scored.

    ``outputs`` holds medical_abstract, teacher_model, items and scored_at; only
    those of ``model_name`` count, and of several for one text the latest.

    Writes ``labeled`` (14 columns, fixed order), ``pending`` (consolidated
    corpus texts without a usable score, for the teacher to score next),
    ``score_rejects`` (outputs that can't be parsed, with the reason) and
    ``rejects`` (raw corpus rows with a null or unknown label).  Corpus and
    scores are both grouped by text, so joining them moves no text again; the
    joined rows are written once and both tables read from there.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("matched", "labeled", "pending", "rejects", "score_rejects")}
    consolidated, rejects = consolidate_texts(corpus.read(spark), {WORDS: word_count("medical_abstract")})
    parsed, score_rejects = parse_scores(outputs.where(F.col("teacher_model") == model_name), threshold)
    matched = consolidated.join(latest_scores(parsed), "medical_abstract", "left").withColumn("scored", F.col("confidence").isNotNull())
    matched.write.mode("overwrite").partitionBy("scored").parquet(paths["matched"])
    # The declared schema also reads an empty table, which has no files.
    written = spark.read.schema(matched.schema).parquet(paths["matched"])
    write_labeled(labeled_columns(written.where("scored"), model_name, threshold, max_length), paths["labeled"])
    pending = written.where("not scored").select(*[c for c in consolidated.columns if c != WORDS])
    pending.write.mode("overwrite").parquet(paths["pending"])
    rejects.write.mode("overwrite").parquet(paths["rejects"])
    score_rejects.write.mode("overwrite").parquet(paths["score_rejects"])
    return paths


def _write_checkpoint(labeled: DataFrame, path: str, start: int = 0, mode: str = "overwrite") -> None:
    """Write labelled rows with a unique append order ``row_no``."""
    numbered = labeled.select(
        (F.monotonically_increasing_id() + F.lit(start)).alias("row_no"), *LABELED_COLUMNS
    )
    numbered.write.mode(mode).parquet(path)


def run_resume(
    spark: SparkSession,
    corpus: CorpusPaths,
    checkpoint_path: str,
    out_dir: str | None,
    teacher=None,
    model_name: str = DEFAULT_MODEL_NAME,
    threshold: float = 0.70,
    max_length: int = DEFAULT_MAX_LENGTH,
    limit: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Resume labelling from a checkpoint.

    Without a limit the full result replaces the final table and the
    checkpoint (written to new locations under ``out_dir``, so the input
    checkpoint is never overwritten while it is read).  In the new checkpoint
    reused rows keep their ``row_no`` and new rows follow, so the first row of a
    text stays the first.  With a limit nothing is written and the result is
    returned as a lazy plan over the inputs.
    """
    teacher = teacher or StandInTeacher()
    checkpoint = spark.read.schema(CHECKPOINT).parquet(checkpoint_path)
    if limit is not None:
        return resume_labeling(corpus.read(spark), checkpoint, teacher, model_name, threshold, max_length, limit, seed)[0]
    reused = matching_settings(checkpoint, model_name, threshold, max_length)
    teacher.score(pending_texts(corpus.read(spark), reused, teacher)).write.mode("overwrite").parquet(f"{out_dir}/scores")
    new_rows, _ = label_texts(spark.read.parquet(f"{out_dir}/scores"), teacher, threshold, max_length, model_name)
    last = reused.agg(F.max("row_no")).first()[0]
    reused.select("row_no", *LABELED_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/checkpoint")
    _write_checkpoint(new_rows, f"{out_dir}/checkpoint", start=0 if last is None else last + 1, mode="append")
    write_labeled(spark.read.schema(CHECKPOINT).parquet(f"{out_dir}/checkpoint").drop("row_no"), f"{out_dir}/labeled")
    return spark.read.schema(LABELED).parquet(f"{out_dir}/labeled")


def run_teacher_scores(spark: SparkSession, corpus: CorpusPaths, out_path: str, teacher) -> DataFrame:
    """Score every distinct stripped text once and persist the raw items.

    Reports read the written table, so re-running a report never re-runs
    the teacher.
    """
    texts = distinct_texts(corpus.read(spark))
    scored = teacher.score(texts)
    scored.select("medical_abstract", "items").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_pilot(
    spark: SparkSession,
    corpus: CorpusPaths,
    out_path: str,
    teacher=None,
    k: int = 200,
    seed: int = 42,
    threshold: float = 0.70,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Label a seeded sample of distinct texts and write it apart from the full table."""
    teacher = teacher or StandInTeacher()
    sample = seeded_sample(distinct_texts(corpus.read(spark)), k, seed)
    scored = teacher.score(sample)
    parsed, _ = parse_scores(scored, threshold)
    pilot = parsed.withColumn("n_tokens", token_count(F.col("medical_abstract"))).withColumn(
        "was_truncated", F.col("n_tokens") > F.lit(int(max_length))
    )
    pilot.drop("items").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
