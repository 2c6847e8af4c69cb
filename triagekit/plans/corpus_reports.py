"""Named reports over a folder of tables: corpus, labelling and review.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns a DataFrame.  Reports that run a job write
its outputs below a fresh run folder in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.operators import corpus as C
from triagekit.operators import labeling as L
from triagekit.operators import profile as P
from triagekit.operators import review as R
from triagekit.plans.labeling_jobs import (
    CorpusPaths,
    run_label_from_outputs,
    run_pilot,
    run_pseudolabel,
    run_resume,
    run_teacher_scores,
)
from triagekit.session import run_dir
from triagekit.sources.labeled import read_labeled
from triagekit.sources.tables import LABELED, read_table, table_path

RESUME_MODEL = "triage-teacher-v2"


def corpus_paths(tables_dir: str) -> CorpusPaths:
    return CorpusPaths(
        train=table_path(tables_dir, "abstracts_train"),
        test=table_path(tables_dir, "abstracts_test"),
        names=table_path(tables_dir, "condition_names"),
    )


def raw_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_paths(tables_dir).read(spark)


def checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pseudolabel_checkpoint")


# ---------------------------------------------------------------- corpus

def read_raw_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw files with origin and condition name, texts untouched."""
    return raw_corpus(spark, tables_dir)


def consolidate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct stripped text with sorted ids, names and origins."""
    kept, _ = C.consolidate_texts(raw_corpus(spark, tables_dir))
    return kept


def corpus_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows set aside by consolidation (null or unknown label), with the reason."""
    _, rejects = C.consolidate_texts(raw_corpus(spark, tables_dir))
    return rejects


def distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stripped texts, the unit the teacher scores."""
    return C.distinct_texts(raw_corpus(spark, tables_dir))


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded permutation of the distinct texts."""
    return C.seeded_shuffle(C.distinct_texts(raw_corpus(spark, tables_dir)), seed)


def seeded_sample(spark: SparkSession, tables_dir: str, k: int = 200, seed: int = 42) -> DataFrame:
    """Exactly k distinct texts (or all), repeatably."""
    return C.seeded_sample(C.distinct_texts(raw_corpus(spark, tables_dir)), k, seed)


# ---------------------------------------------------------------- profiling

def text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters and words of every raw row."""
    return P.text_lengths(raw_corpus(spark, tables_dir))


def _train_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.text_lengths(raw_corpus(spark, tables_dir).where(F.col("origin") == "train"))


def describe_text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of characters and words in the training file."""
    return P.describe_lengths(_train_lengths(spark, tables_dir))


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per training abstract, clipped at p99, in 45 bins."""
    return P.length_histogram(_train_lengths(spark, tables_dir), "n_words", 45, 0.99)


def length_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of words per abstract for each training condition."""
    rows = raw_corpus(spark, tables_dir).where((F.col("origin") == "train") & F.col("condition_name").isNotNull())
    words = rows.select("condition_name", P.word_count("medical_abstract").alias("n_words"))
    return P.box_stats(words, "condition_name", "n_words")


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality profile of both raw files and the labelled checkpoint."""
    parts = []
    for name in ("abstracts_train", "abstracts_test"):
        df = read_table(spark, tables_dir, name)
        parts.append(P.quality_profile(df, name, "medical_abstract", "condition_label",
                                       ["condition_label", "medical_abstract"]))
    cp = checkpoint(spark, tables_dir)
    parts.append(P.quality_profile(cp, "pseudolabel_checkpoint", "medical_abstract", "triage_level",
                                   [c for c in cp.columns if c != "row_no"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def imbalance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest and smallest training condition and their ratio."""
    return P.imbalance_ratio(raw_corpus(spark, tables_dir).where(F.col("origin") == "train"))


def label_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw texts by number of distinct labels."""
    return P.label_multiplicity(raw_corpus(spark, tables_dir))


def corpus_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw texts only in train, in both files, only in test."""
    return P.corpus_overlap(raw_corpus(spark, tables_dir))


def condition_distribution_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each condition per file."""
    corpus = raw_corpus(spark, tables_dir).drop("condition_name")
    names = read_table(spark, tables_dir, "condition_names")
    return P.condition_distribution_by_file(corpus, names)


def _train_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "abstracts_train")


def top_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15 most frequent training words in at least five documents."""
    return P.top_terms(_train_docs(spark, tables_dir), ["line_no"], n=1, k=15, min_df=5)


def top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15 most frequent training word pairs in at least five documents."""
    return P.top_terms(_train_docs(spark, tables_dir), ["line_no"], n=2, k=15, min_df=5)


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate word-count quantiles per file, bounded memory."""
    lengths = P.text_lengths(raw_corpus(spark, tables_dir))
    out = P.approx_quantiles(lengths, "origin", "n_words")
    return out.select("origin", "p", F.col("value").cast("bigint").alias("value"), "n")


# ---------------------------------------------------------------- labelling

def pseudolabel_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole labelling job with the stand-in teacher; returns the written table."""
    paths = run_pseudolabel(spark, corpus_paths(tables_dir), run_dir(spark, "pseudolabel"))
    return spark.read.schema(LABELED).parquet(paths["labeled"])


def level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts per level and teacher confidence after deduplication and labelling."""
    labeled, _, _ = L.pseudolabel(raw_corpus(spark, tables_dir))
    return R.level_summary(labeled)


def resume_pseudolabel(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Reuse matching checkpoint rows and label the remaining corpus texts."""
    out = run_dir(spark, "resume") if limit is None else None
    return run_resume(
        spark, corpus_paths(tables_dir), table_path(tables_dir, "pseudolabel_checkpoint"), out,
        model_name=RESUME_MODEL, threshold=0.70, max_length=512, limit=limit,
    )


def teacher_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributed teacher inference over every distinct text, persisted."""
    teacher = L.BatchTeacher(L.stand_in_scorer, name=L.DEFAULT_MODEL_NAME, batch_size=32, max_length=512)
    return run_teacher_scores(spark, corpus_paths(tables_dir), f"{run_dir(spark, 'teacher')}/scores", teacher)


def token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per distinct text and how many exceed the maximum length."""
    return L.token_stats(C.distinct_texts(raw_corpus(spark, tables_dir)), 512)


def teacher_pilot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level counts, truncation and confidence of a seeded 200-text pilot."""
    pilot = run_pilot(spark, corpus_paths(tables_dir), f"{run_dir(spark, 'pilot')}/pilot", k=200, seed=42)
    return R.teacher_pilot(pilot, 512)


def parse_teacher_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores, prediction, confidence and level from raw teacher outputs."""
    parsed, _ = L.parse_scores(read_table(spark, tables_dir, "teacher_outputs"), 0.70)
    return parsed.select("medical_abstract", "teacher_model", "scored_at", "urgent_score", "nonurgent_score",
                         "binary_prediction", "confidence", "triage_level")


def teacher_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw teacher outputs that cannot be parsed into two scores, with the reason."""
    _, rejects = L.parse_scores(read_table(spark, tables_dir, "teacher_outputs"), 0.70)
    return rejects.select("medical_abstract", "teacher_model", "scored_at", "reject_reason")


def label_from_teacher_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table made from stored teacher outputs; texts without a score are written as pending."""
    outputs = read_table(spark, tables_dir, "teacher_outputs")
    paths = run_label_from_outputs(spark, corpus_paths(tables_dir), outputs, run_dir(spark, "label-from-outputs"), RESUME_MODEL)
    return spark.read.schema(LABELED).parquet(paths["labeled"])


def normalize_teacher_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw teacher label spelling and its class."""
    return L.normalize_teacher_labels(read_table(spark, tables_dir, "teacher_outputs"))


# ---------------------------------------------------------------- labelled table

def read_labeled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table resolved as given, final, or checkpoint."""
    return read_labeled(
        spark, None,
        final=table_path(tables_dir, "labeled"),
        checkpoint=table_path(tables_dir, "pseudolabel_checkpoint"),
    )


def clean_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned training rows: stripped, valid, first row per text."""
    return C.clean_labeled(checkpoint(spark, tables_dir))


def audit_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.audit_labels(checkpoint(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.class_distribution(C.clean_labeled(checkpoint(spark, tables_dir), columns=["triage_level"]))


def confidence_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.confidence_by_class(checkpoint(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level counts per candidate threshold over the teacher's texts."""
    rows = checkpoint(spark, tables_dir).where(
        (F.col("pseudolabel_model") == RESUME_MODEL) & (F.col("max_length") == 512)
    )
    return R.threshold_sweep(R.first_per_text(rows, ["urgent_score", "nonurgent_score"]))


def three_level_labels(spark: SparkSession, tables_dir: str, threshold: float = 0.70) -> DataFrame:
    return L.three_level_labels(checkpoint(spark, tables_dir), threshold)


def extreme_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.extreme_cases(checkpoint(spark, tables_dir), 10)


def examples_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.examples_per_class(checkpoint(spark, tables_dir), 5)


def review_queue_low_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.review_queue_low_confidence(checkpoint(spark, tables_dir), 15)


def review_queue_borderline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.review_queue_borderline(checkpoint(spark, tables_dir), 15)


def category_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_crosstab(checkpoint(spark, tables_dir))


def score_rank_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.score_rank_curve(checkpoint(spark, tables_dir))


def validate_training_table(spark: SparkSession, tables_dir: str, mode: str = "train") -> DataFrame:
    return C.validate_table(checkpoint(spark, tables_dir), mode=mode)



def checkpoint_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and texts per labelling setting in the checkpoint."""
    return R.checkpoint_settings(checkpoint(spark, tables_dir))


def rescoring_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether texts scored more than once by the teacher always got the same level."""
    parsed, _ = L.parse_scores(read_table(spark, tables_dir, "teacher_outputs"), 0.70)
    return R.rescoring_consistency(parsed)
