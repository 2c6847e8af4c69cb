"""Corpus preparation: consolidation, cleaning, seeded order, exact splits, checks."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS, valid_level
from triagekit.functions.text import join_ids, seeded_key, strip_text, text_key
from triagekit.operators.ordering import comes_before, global_position, rows_at

TEXT = "medical_abstract"


# ---------------------------------------------------------------- consolidation

def consolidate_texts(named_corpus: DataFrame, per_text: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """One row per distinct stripped text, with provenance; plus the rejects.

    Input: rows with origin, line_no, condition_label, condition_name and
    medical_abstract (as from ``read_raw_corpus``).  Texts are stripped; null
    texts are dropped; rows whose label is null or missing from the dictionary
    are rejected with a reason.  Per text: distinct ids ascending joined by
    '|', their names in id order, distinct origins sorted, and the kept row
    count.  The grouping aggregates partially before the shuffle, so a text
    repeated across a large share of rows still merges cheaply.

    ``per_text`` maps column names to expressions of the stripped text that
    are computed inside the aggregation (once per text and task) and kept as
    columns, so later steps reuse them instead of re-evaluating them.
    """
    stripped = named_corpus.withColumn(TEXT, strip_text(TEXT)).where(F.col(TEXT).isNotNull())
    reason = (
        F.when(F.col("condition_label").isNull(), F.lit("null_label"))
        .when(F.col("condition_name").isNull(), F.lit("unknown_label"))
    )
    flagged = stripped.withColumn("reject_reason", reason)
    rejects = flagged.where(F.col("reject_reason").isNotNull()).select(
        "origin", "line_no", "condition_label", TEXT, "reject_reason"
    )
    kept = flagged.where(F.col("reject_reason").isNull())
    grouped = kept.groupBy(TEXT).agg(
        F.array_sort(F.collect_set(F.struct("condition_label", "condition_name"))).alias("_labels"),
        F.array_sort(F.collect_set("origin")).alias("_origins"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.first(expr).alias(name) for name, expr in (per_text or {}).items()],
    )
    consolidated = grouped.select(
        TEXT,
        join_ids(F.transform("_labels", lambda x: x["condition_label"])).alias("original_condition_labels"),
        F.array_join(F.transform("_labels", lambda x: x["condition_name"]), "|").alias("original_condition_names"),
        F.array_join("_origins", "|").alias("original_splits"),
        "n_rows",
        *list(per_text or {}),
    )
    return consolidated, rejects


def distinct_texts(corpus: DataFrame) -> DataFrame:
    """Distinct stripped non-null texts; the empty text counts."""
    return (
        corpus.select(strip_text(TEXT).alias(TEXT))
        .where(F.col(TEXT).isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------- cleaning

def clean_labeled(labeled: DataFrame, text_col: str = TEXT, order_col: str = "row_no",
                  columns: list[str] | None = None) -> DataFrame:
    """Strip texts, drop empty texts and invalid levels, keep the first valid row per text.

    "First" is the smallest ``order_col``.  Invalid rows are removed before
    deduplication, so they never win.  ``min_by`` aggregates partially on
    each task before the shuffle, unlike a window over the text.

    ``columns`` names those to return, all by default.  Without the text among
    them, rows are grouped by its key and no text is shuffled.
    """
    columns = columns or labeled.columns
    valid = (
        labeled.withColumn(text_col, strip_text(text_col))
        .where(F.col(text_col).isNotNull() & (F.length(text_col) > 0))
        .where(valid_level("triage_level"))
    )
    others = [c for c in columns if c != text_col]
    key = F.col(text_col) if text_col in columns else text_key(text_col)
    first = valid.groupBy(key.alias("_text")).agg(
        F.min_by(F.struct(*others), F.col(order_col)).alias("_first")
    )
    return first.select(*[F.col("_text" if c == text_col else f"_first.{c}").alias(c) for c in columns])


# ---------------------------------------------------------------- seeded order

def seeded_shuffle(texts: DataFrame, seed: int = 42, text_col: str = TEXT) -> DataFrame:
    """Repeatable permutation: position by (MD5 of seed ':' text, text)."""
    keyed = texts.withColumn("_key", seeded_key(text_col, seed))
    return global_position(keyed, [F.col("_key"), F.col(text_col)]).select("position", text_col)


def seeded_sample(texts: DataFrame, k: int = 200, seed: int = 42, text_col: str = TEXT) -> DataFrame:
    """Exactly min(k, n) texts, first by (MD5 of seed ':sample:' text, text).

    The salt keeps the sample independent of the shuffle and split orders.
    The first row left out is found by counting digests; only the rows before
    it are sorted.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    keyed = texts.withColumn("_key", seeded_key(text_col, seed, ":sample")).withColumn("_all", F.lit(0))
    first_out = rows_at(keyed, "_all", "_key", text_col, {0: [k]}).get((0, k))
    chosen = keyed.where(comes_before("_key", text_col, first_out))
    return global_position(chosen, [F.col("_key"), F.col(text_col)]).select("position", text_col)


# ---------------------------------------------------------------- exact split

def check_shares(train: float, validation: float, test: float) -> None:
    """Shares lie in (0, 1) and sum to 1 within 1e-9."""
    for name, share in (("train", train), ("validation", validation), ("test", test)):
        if not 0.0 < share < 1.0:
            raise ValueError(f"{name} share must lie in (0, 1), got {share!r}")
    if abs(train + validation + test - 1.0) > 1e-9:
        raise ValueError(f"shares must sum to 1, got {train + validation + test!r}")


def allocate(counts: dict[str, int], k: int) -> dict[str, int]:
    """Split ``k`` draws over classes in proportion to ``counts``.

    Each class gets the floor of its share; the leftover go one each to the
    classes with the largest fractional parts, ties by class name.  A class
    with fewer than two rows is an error.
    """
    total = sum(counts.values())
    for cls, m in counts.items():
        if m < 2:
            raise ValueError(f"class {cls!r} has {m} row(s); at least 2 are needed to split")
    quota = {c: m * k // total for c, m in counts.items()}
    leftover = k - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(counts[c] * k % total), c))
    for c in order[:leftover]:
        quota[c] += 1
    return quota


def split_quotas(counts: dict[str, int], validation: float, test: float) -> tuple[dict[str, int], dict[str, int]]:
    """Per-class held-out and test quotas of the two-stage split; shares count as the decimals they are written as."""
    v, t = Fraction(str(validation)), Fraction(str(test))
    held = math.ceil((v + t) * sum(counts.values()))
    held_quota = allocate(counts, held)
    n_test = math.ceil(t / (v + t) * held)
    test_quota = allocate(held_quota, n_test)
    return held_quota, test_quota


def stratified_split(
    cleaned: DataFrame,
    train: float = 0.70,
    validation: float = 0.15,
    test: float = 0.15,
    seed: int = 42,
    label_col: str = "triage_level",
    text_col: str = TEXT,
) -> DataFrame:
    """Exact two-stage stratified split into train, validation and test.

    Per class, rows are ordered by (MD5 of seed ':split:' text, text); the first
    held-out quota leave train, and of those the first test quota go to test.
    The two border rows of each class are found by counting digests, so no
    table of texts is sorted, and a class that holds most rows does not fall on
    one task.
    """
    check_shares(train, validation, test)
    counts = {r[0]: int(r[1]) for r in cleaned.groupBy(label_col).count().collect()}
    if not counts:
        raise ValueError("nothing to split: the cleaned table is empty")
    held_quota, test_quota = split_quotas(counts, validation, test)
    keyed = cleaned.withColumn("_key", seeded_key(text_col, seed, ":split"))
    borders = rows_at(keyed, label_col, "_key", text_col, {c: [test_quota[c], held_quota[c]] for c in counts})
    split = F.lit("train")
    for quota, name in ((held_quota, "validation"), (test_quota, "test")):
        within = F.lit(False)
        for c in counts:
            within = within | ((F.col(label_col) == F.lit(c)) & comes_before("_key", text_col, borders.get((c, quota[c]))))
        split = F.when(within, F.lit(name)).otherwise(split)
    return keyed.select(split.alias("split"), *cleaned.columns)


def write_splits(splits: DataFrame, path: str) -> None:
    """Store the splits as one table partitioned by ``split``."""
    splits.write.mode("overwrite").partitionBy("split").parquet(path)


SPLIT_PAIRS = (("train", "validation"), ("train", "test"), ("validation", "test"))


def leakage_check(splits: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Distinct texts shared by each pair of splits; any overlap fails."""
    per_text = splits.groupBy(text_key(text_col).alias("_text")).agg(F.collect_set("split").alias("_splits"))
    counts = per_text.agg(*[
        F.count_if(F.array_contains("_splits", a) & F.array_contains("_splits", b)).alias(f"{a}|{b}")
        for a, b in SPLIT_PAIRS
    ])
    pairs = F.array(*[
        F.struct(F.lit(a).alias("split_a"), F.lit(b).alias("split_b"), F.col(f"`{a}|{b}`").alias("n_shared"))
        for a, b in SPLIT_PAIRS
    ])
    return (
        counts.select(F.inline(pairs))
        .withColumn("passed", F.col("n_shared") == 0)
    )


def assert_no_leakage(report: DataFrame) -> None:
    """Fail when any pair of splits shares a text."""
    bad = [r for r in report.collect() if not r["passed"]]
    if bad:
        raise ValueError("splits share texts: " + ", ".join(f"{r['split_a']}/{r['split_b']}={r['n_shared']}" for r in bad))


# ---------------------------------------------------------------- validation

def validate_table(
    df: DataFrame,
    mode: str = "train",
    strict: bool = False,
    text_col: str = TEXT,
    label_col: str = "triage_level",
) -> DataFrame:
    """Checks that a table can train ('train') or evaluate ('evaluate') a model.

    One row per check: columns, rows, null_text, null_level, unknown_level,
    missing_class.  Evaluation accepts a subset of the classes.  All counts
    come from one aggregation pass.  Strict mode raises when a check fails.
    """
    if mode not in ("train", "evaluate"):
        raise ValueError(f"mode must be 'train' or 'evaluate', got {mode!r}")
    missing = [c for c in (text_col, label_col) if c not in df.columns]
    text = F.col(text_col) if text_col in df.columns else F.lit(None).cast("string")
    label = F.col(label_col) if label_col in df.columns else F.lit(None).cast("string")
    present = [F.max(F.when(label == F.lit(lvl), 1).otherwise(0)) for lvl in LEVELS]
    missing_class = sum(F.lit(1) - F.coalesce(p, F.lit(0)) for p in present) if mode == "train" else F.lit(0)
    stats = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(label.isNull()).alias("null_level"),
        F.count_if(label.isNotNull() & ~valid_level(label)).alias("unknown_level"),
        missing_class.cast("bigint").alias("missing_class"),
    )
    checks = F.array(
        F.struct(F.lit("columns").alias("check_name"), F.lit(len(missing)).cast("bigint").alias("violations")),
        F.struct(F.lit("rows").alias("check_name"), F.when(F.col("_n") == 0, 1).otherwise(0).cast("bigint").alias("violations")),
        F.struct(F.lit("null_text").alias("check_name"), F.col("null_text").cast("bigint").alias("violations")),
        F.struct(F.lit("null_level").alias("check_name"), F.col("null_level").cast("bigint").alias("violations")),
        F.struct(F.lit("unknown_level").alias("check_name"), F.col("unknown_level").cast("bigint").alias("violations")),
        F.struct(F.lit("missing_class").alias("check_name"), F.col("missing_class").cast("bigint").alias("violations")),
    )
    report = (
        stats.select(F.inline(checks))
        .select("check_name", F.lit(mode).alias("mode"), "violations", (F.col("violations") == 0).alias("passed"))
    )
    if strict:
        failed = [r["check_name"] for r in report.collect() if not r["passed"]]
        if failed:
            raise ValueError(f"table failed validation ({mode}): {', '.join(failed)}")
    return report


def require_valid(df: DataFrame, mode: str) -> None:
    """Raise unless ``df`` passes :func:`validate_table` in ``mode``."""
    validate_table(df, mode=mode, strict=True)

