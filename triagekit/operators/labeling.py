"""Weak labelling: teacher scoring, score parsing, triage levels, resume.

A teacher turns each distinct text into a list of ``{label, score}`` items.
Two kinds are supported:

* :class:`StandInTeacher` is a column expression (JVM side).  It counts words
  and has no clinical meaning; it exists to exercise the plumbing.
* :class:`BatchTeacher` runs any caller-supplied scorer through
  ``mapInPandas``: each Python worker builds the scorer once per partition
  and feeds it batches of ``batch_size`` texts, each cut at ``max_length``
  tokens by the scorer.

Scores are then parsed into urgent and non-urgent scores (unparseable
outputs are set aside with a reason) and mapped to three levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions.levels import NON_URGENT, URGENT, check_threshold, normalize_label, three_level
from triagekit.functions.text import WORD_PATTERN, seeded_key, strip_text, word_count
from triagekit.operators.corpus import TEXT, consolidate_texts
from triagekit.session import ship_package
from triagekit.sources.tables import LABELED_COLUMNS, TEACHER_ITEM

ITEMS = T.ArrayType(TEACHER_ITEM)
DEFAULT_MODEL_NAME = "stand-in-teacher"
DEFAULT_MAX_LENGTH = 512
SPECIAL_TOKENS = 2
STAND_IN_PRIOR = 200.0
WORDS = "_words"


# ---------------------------------------------------------------- teachers

class StandInTeacher:
    """Word-count teacher: with n words, urgent = n/(n+200), non-urgent = 200/(n+200).

    Items come as ``LABEL_1`` (urgent) then ``LABEL_0`` (non-urgent).  It looks
    at the whole text; truncation is reported by :func:`token_count` only.
    When the texts carry a precomputed word count (``WORDS``), it is used
    instead of scanning the text again.
    """

    name = DEFAULT_MODEL_NAME

    def __init__(self, prior: float = STAND_IN_PRIOR):
        self.prior = float(prior)

    def per_text(self, text: Column) -> dict[str, Column]:
        """Inputs the teacher needs per text, for computing inside an aggregation."""
        return {WORDS: word_count(text)}

    def items_from_count(self, n_words: Column) -> Column:
        n = n_words.cast("double")
        prior = F.lit(self.prior)
        return F.array(
            F.struct(F.lit("LABEL_1").alias("label"), (n / (n + prior)).alias("score")),
            F.struct(F.lit("LABEL_0").alias("label"), (prior / (n + prior)).alias("score")),
        )

    def items(self, text: Column) -> Column:
        return self.items_from_count(word_count(text))

    def score(self, texts: DataFrame, text_col: str = TEXT) -> DataFrame:
        if WORDS in texts.columns:
            return texts.withColumn("items", self.items_from_count(F.col(WORDS)))
        return texts.withColumn("items", self.items(F.col(text_col)))


def stand_in_scorer(max_length: int) -> Callable[[Sequence[str]], list[list[dict]]]:
    """The stand-in teacher as a plain batch scorer (for :class:`BatchTeacher`)."""
    import regex

    word = regex.compile(WORD_PATTERN)

    def score(texts: Sequence[str]) -> list[list[dict]]:
        out = []
        for text in texts:
            n = float(sum(1 for _ in word.finditer(text)))
            out.append([
                {"label": "LABEL_1", "score": n / (n + STAND_IN_PRIOR)},
                {"label": "LABEL_0", "score": STAND_IN_PRIOR / (n + STAND_IN_PRIOR)},
            ])
        return out

    return score


class BatchTeacher:
    """A caller-supplied scorer applied in Arrow batches on the executors.

    ``scorer_factory(max_length)`` is called once per partition on the
    executor (load the model there, not on the driver) and returns a function
    from a list of texts to one list of ``{label, score}`` dicts per text.
    """

    def __init__(
        self,
        scorer_factory: Callable[[int], Callable[[Sequence[str]], list[list[dict]]]],
        name: str,
        batch_size: int = 32,
        max_length: int = DEFAULT_MAX_LENGTH,
    ):
        self.scorer_factory = scorer_factory
        self.name = name
        self.batch_size = int(batch_size)
        self.max_length = int(max_length)

    def score(self, texts: DataFrame, text_col: str = TEXT) -> DataFrame:
        ship_package(texts.sparkSession)
        factory, batch_size, max_length = self.scorer_factory, self.batch_size, self.max_length
        schema = T.StructType(texts.schema.fields + [T.StructField("items", ITEMS)])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            scorer = factory(max_length)
            for pdf in batches:
                values = pdf[text_col].tolist()
                items: list = []
                for start in range(0, len(values), batch_size):
                    items.extend(scorer(values[start:start + batch_size]))
                yield pdf.assign(items=items)

        return texts.mapInPandas(run, schema)


def token_count(text: Column) -> Column:
    """Stand-in tokenizer: words plus the two special tokens, untruncated."""
    return word_count(text) + F.lit(SPECIAL_TOKENS)


# ---------------------------------------------------------------- parsing

def _last_score(norm_items: Column, cls: str) -> Column:
    matches = F.filter(norm_items, lambda x: x["cls"] == F.lit(cls))
    return F.try_element_at(matches, F.lit(-1))


def parse_scores(scored: DataFrame, threshold: float = 0.70, items_col: str = "items") -> tuple[DataFrame, DataFrame]:
    """Parse teacher items into scores, prediction, confidence and level.

    Labels are normalised; other labels are ignored; a class given twice
    keeps its last occurrence.  A row parses when both classes carry a
    non-null, non-NaN score; the rest go to the rejects with a reason.
    Returns ``(parsed, rejects)``; ``parsed`` adds urgent_score,
    nonurgent_score, binary_prediction, confidence and triage_level.
    """
    t = check_threshold(threshold)
    norm = F.transform(items_col, lambda x: F.struct(normalize_label(x["label"]).alias("cls"), x["score"].alias("score")))
    with_norm = scored.withColumn("_norm", norm)
    u_item = _last_score(F.col("_norm"), URGENT)
    n_item = _last_score(F.col("_norm"), NON_URGENT)
    staged = with_norm.withColumn("_u", u_item).withColumn("_n", n_item)
    u, n = F.col("_u.score"), F.col("_n.score")
    reason = (
        F.when(F.col(items_col).isNull(), F.lit("null_items"))
        .when(F.size(items_col) == 0, F.lit("empty_items"))
        .when(F.col("_u").isNull(), F.lit("missing_urgent"))
        .when(F.col("_n").isNull(), F.lit("missing_nonurgent"))
        .when(u.isNull() | n.isNull(), F.lit("null_score"))
        .when(F.isnan(u) | F.isnan(n), F.lit("nan_score"))
    )
    flagged = staged.withColumn("reject_reason", reason)
    base = [c for c in scored.columns]
    rejects = flagged.where(F.col("reject_reason").isNotNull()).select(*base, "reject_reason")
    ok = flagged.where(F.col("reject_reason").isNull())
    parsed = ok.select(
        *base,
        u.alias("urgent_score"),
        n.alias("nonurgent_score"),
        F.when(u >= n, F.lit(URGENT)).otherwise(F.lit(NON_URGENT)).alias("binary_prediction"),
        F.greatest(u, n).alias("confidence"),
        three_level(u, n, t).alias("triage_level"),
    )
    return parsed, rejects


def normalize_teacher_labels(outputs: DataFrame) -> DataFrame:
    """Every raw label spelling with its normalised class and item count."""
    items = outputs.select(F.explode("items").alias("item"))
    return (
        items.groupBy(F.col("item.label").alias("raw_label"))
        .agg(F.count(F.lit(1)).alias("n_items"))
        .select("raw_label", normalize_label("raw_label").alias("normalized"), "n_items")
    )


def three_level_labels(labeled: DataFrame, threshold: float = 0.70) -> DataFrame:
    """Re-derive levels from stored scores at ``threshold`` and flag changes."""
    t = check_threshold(threshold)
    new_level = three_level("urgent_score", "nonurgent_score", t)
    return labeled.select(
        "row_no", "urgent_score", "nonurgent_score", "triage_level",
        new_level.alias("new_level"),
        F.when(new_level.isNull(), F.lit(None).cast("boolean"))
        .otherwise(~F.equal_null(new_level, F.col("triage_level"))).alias("changed"),
    )


# ---------------------------------------------------------------- labelling

def label_texts(
    texts: DataFrame,
    teacher,
    threshold: float = 0.70,
    max_length: int = DEFAULT_MAX_LENGTH,
    model_name: str | None = None,
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Score consolidated texts once each and stamp the labelling settings.

    Input: one row per text with its provenance columns.  Returns the 14
    labelled columns (plus the ``keep`` columns, carried through) and the
    teacher outputs that could not be parsed.
    """
    scored = texts if "items" in texts.columns else teacher.score(texts, TEXT)
    parsed, rejects = parse_scores(scored, threshold)
    return labeled_columns(parsed, model_name or teacher.name, threshold, max_length, keep), rejects


def labeled_columns(parsed: DataFrame, model_name: str, threshold: float, max_length: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 14 labelled columns of parsed texts with their provenance, stamped with the settings, plus the ``keep`` columns."""
    words = F.col(WORDS) if WORDS in parsed.columns else word_count(F.col(TEXT))
    n_tokens = words + F.lit(SPECIAL_TOKENS)
    return parsed.select(
        TEXT, "triage_level", "urgent_score", "nonurgent_score", "confidence", "binary_prediction",
        n_tokens.alias("n_tokens"),
        (n_tokens > F.lit(int(max_length))).alias("was_truncated"),
        "original_condition_labels", "original_condition_names", "original_splits",
        F.lit(model_name).alias("pseudolabel_model"),
        F.lit(check_threshold(threshold)).alias("pseudolabel_threshold"),
        F.lit(int(max_length)).cast("bigint").alias("max_length"),
        *keep,
    )


SCORE_COLUMNS = ("urgent_score", "nonurgent_score", "binary_prediction", "confidence", "triage_level")


def latest_scores(parsed: DataFrame, text_col: str = TEXT) -> DataFrame:
    """One row of scores per stripped text: the latest; at equal times the most urgent, then the most non-urgent.

    The choice aggregates partially on each task, so a text scored very often
    is no burden to the task that gets it.
    """
    last = F.max(F.struct("scored_at", *SCORE_COLUMNS))
    return parsed.groupBy(strip_text(text_col).alias(text_col)).agg(last.alias("_last")).select(
        text_col, *[F.col(f"_last.{c}").alias(c) for c in SCORE_COLUMNS])


def pseudolabel(
    named_corpus: DataFrame,
    teacher=None,
    threshold: float = 0.70,
    max_length: int = DEFAULT_MAX_LENGTH,
    model_name: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Consolidate the corpus and label each distinct text once.

    Returns ``(labeled, corpus_rejects, score_rejects)``.  One lazy plan: the
    teacher runs after deduplication, never per raw row.
    """
    teacher = teacher or StandInTeacher()
    consolidated, corpus_rejects = consolidate_texts(named_corpus, per_text_inputs(teacher))
    labeled, score_rejects = label_texts(consolidated, teacher, threshold, max_length, model_name)
    return labeled, corpus_rejects, score_rejects


def per_text_inputs(teacher) -> dict[str, Column]:
    """Per-text columns to compute during consolidation: the word count (for the
    token count) plus whatever an expression teacher needs."""
    inputs = {WORDS: word_count(F.col(TEXT))}
    if hasattr(teacher, "per_text"):
        inputs.update(teacher.per_text(F.col(TEXT)))
    return inputs


def matching_settings(checkpoint: DataFrame, model_name: str, threshold: float, max_length: int) -> DataFrame:
    """Checkpoint rows made with exactly these settings."""
    return checkpoint.where(
        (F.col("pseudolabel_model") == F.lit(model_name))
        & (F.col("pseudolabel_threshold") == F.lit(float(threshold)))
        & (F.col("max_length") == F.lit(int(max_length)))
    )


def first_texts(texts: DataFrame, limit: int, seed: int = 42) -> DataFrame:
    """The first ``limit`` texts in seeded-shuffle order."""
    return texts.withColumn("_key", seeded_key(TEXT, seed)).orderBy("_key", TEXT).limit(int(limit)).drop("_key")


def pending_texts(named_corpus: DataFrame, reused: DataFrame, teacher, limit: int | None = None, seed: int = 42) -> DataFrame:
    """Consolidated corpus texts that no ``reused`` row carries, with the teacher's inputs.

    Texts are compared before their words are counted, so a resumed run does no
    work on texts it has labelled already.  With a ``limit``, only the first in
    seeded-shuffle order are returned.
    """
    consolidated, _ = consolidate_texts(named_corpus)
    pending = consolidated.join(reused.select(TEXT).distinct(), TEXT, "left_anti")
    if limit is not None:
        pending = first_texts(pending, limit, seed)
    return pending.select("*", *[expr.alias(name) for name, expr in per_text_inputs(teacher).items()])


def resume_labeling(
    named_corpus: DataFrame,
    checkpoint: DataFrame,
    teacher=None,
    model_name: str = DEFAULT_MODEL_NAME,
    threshold: float = 0.70,
    max_length: int = DEFAULT_MAX_LENGTH,
    limit: int | None = None,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Reuse checkpoint rows with the same settings; label only the rest.

    Reused rows stay as they are (repeats included), even when their text
    has left the corpus.  The others are labelled, see :func:`pending_texts`.
    Returns ``(done_plus_new, pending_labeled)``.
    """
    t = check_threshold(threshold)
    teacher = teacher or StandInTeacher()
    reused = matching_settings(checkpoint, model_name, t, max_length).select(*LABELED_COLUMNS)
    new_rows, _ = label_texts(pending_texts(named_corpus, reused, teacher, limit, seed), teacher, t, max_length, model_name)
    return reused.unionByName(new_rows), new_rows


def tokenizer_count(text: Column, tokenizer_factory: Callable[[], Callable[[str], Sequence]],
                    special_tokens: int = SPECIAL_TOKENS) -> Column:
    """Untruncated token count from a caller-supplied tokenizer, plus special tokens.

    An iterator pandas UDF: each Python worker builds the tokenizer once and
    counts tokens for whole Arrow batches of texts.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenize = tokenizer_factory()
        for texts in batches:
            yield texts.map(lambda t: len(tokenize(t or "")) + special_tokens).astype("int64")

    return count(text)


def stand_in_tokenizer() -> Callable[[str], list]:
    """The stand-in tokenizer as a plain function: runs of letters, digits or '_'."""
    import regex

    word = regex.compile(WORD_PATTERN)
    return word.findall


def token_stats(texts: DataFrame, max_length: int = DEFAULT_MAX_LENGTH,
                tokenizer_factory: Callable[[], Callable[[str], Sequence]] | None = None) -> DataFrame:
    """Texts, truncated texts and their share, mean and largest token count.

    Tokens come from the stand-in rule (a column expression) unless a
    tokenizer factory is given.
    """
    if tokenizer_factory is None:
        n_tokens = token_count(F.col(TEXT))
    else:
        ship_package(texts.sparkSession)
        n_tokens = tokenizer_count(F.col(TEXT), tokenizer_factory)
    per_text = texts.select(n_tokens.alias("n_tokens"))
    return per_text.agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if(F.col("n_tokens") > F.lit(int(max_length))).alias("n_truncated"),
        F.try_divide(F.count_if(F.col("n_tokens") > F.lit(int(max_length))), F.count(F.lit(1))).cast("double").alias("truncated_share"),
        F.avg("n_tokens").alias("mean_tokens"),
        F.max("n_tokens").cast("bigint").alias("max_tokens"),
    )


def strip_column(df: DataFrame, col: str = TEXT) -> DataFrame:
    return df.withColumn(col, strip_text(col))
