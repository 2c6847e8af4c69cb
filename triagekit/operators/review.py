"""Reports over a labelled table: audits, distributions, review queues.

Top-k reports use ``row_number`` over a window partitioned by the group, which
Spark plans with a per-task group limit before the shuffle, so only k rows
per group and task move.  The score-rank curve needs a position for every row
and uses the distributed global ranking instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS, check_threshold, three_level, valid_level
from triagekit.functions.text import text_key
from triagekit.operators.ordering import exact_quantiles, global_position


def _bad(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def audit_labels(labeled: DataFrame) -> DataFrame:
    """Rows, null or NaN scores, levels outside the domain; passed when all are 0."""
    stats = labeled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_bad("urgent_score")).alias("null_urgent"),
        F.count_if(_bad("nonurgent_score")).alias("null_nonurgent"),
        F.count_if(_bad("confidence")).alias("null_confidence"),
        F.count_if(~valid_level("triage_level")).alias("invalid_level"),
    )
    checks = ["null_urgent", "null_nonurgent", "null_confidence", "invalid_level"]
    passed = F.lit(True)
    for c in checks:
        passed = passed & (F.col(c) == 0)
    return stats.withColumn("passed", passed)


def level_counts(df: DataFrame, level_col: str = "triage_level") -> DataFrame:
    """Count and share of each of the three levels, zeros included.

    The per-level counts come from one aggregation with a filter per level,
    so no join with a level list is needed.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(level_col) == F.lit(lvl)).alias(f"_n{i}") for i, lvl in enumerate(LEVELS)],
    )
    rows = F.array(*[
        F.struct(F.lit(lvl).alias("triage_level"), F.col(f"_n{i}").alias("n")) for i, lvl in enumerate(LEVELS)
    ])
    return counts.select("_total", F.inline(rows)).select(
        "triage_level", "n",
        F.coalesce(F.try_divide(F.col("n"), F.col("_total")), F.lit(0.0)).cast("double").alias("share"),
    )


def class_distribution(cleaned: DataFrame) -> DataFrame:
    return level_counts(cleaned)


def distribution_by_split(splits: DataFrame) -> DataFrame:
    """Counts and shares of each level within each split, all nine cells."""
    counts = splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("triage_level") == F.lit(lvl)).alias(f"_n{i}") for i, lvl in enumerate(LEVELS)],
    )
    all_splits = splits.sparkSession.createDataFrame([("train",), ("validation",), ("test",)], "split string")
    filled = all_splits.join(F.broadcast(counts), "split", "left").fillna(0)
    rows = F.array(*[
        F.struct(F.lit(lvl).alias("triage_level"), F.col(f"_n{i}").alias("n")) for i, lvl in enumerate(LEVELS)
    ])
    return filled.select("split", "_total", F.inline(rows)).select(
        "split", "triage_level", F.col("n").cast("bigint").alias("n"),
        F.coalesce(F.try_divide(F.col("n"), F.col("_total")), F.lit(0.0)).cast("double").alias("share"),
    )


def confidence_by_class(labeled: DataFrame) -> DataFrame:
    """Count, mean, median, min and max confidence per level value.

    Confidences are continuous, so an exact median held per group would keep
    every distinct value of a level in one task; the median comes from the
    distributed ranking instead.
    """
    stats = labeled.groupBy("triage_level").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )
    medians = exact_quantiles(labeled, ["triage_level"], "confidence", [0.5]).select(
        "triage_level", F.col("confidence").alias("median_confidence"))
    return stats.join(medians, stats["triage_level"].eqNullSafe(medians["triage_level"]), "left").select(
        stats["triage_level"], "n", "mean_confidence", "median_confidence", "min_confidence", "max_confidence")


def level_summary(labeled: DataFrame) -> DataFrame:
    """Texts per level with at least one text, and their confidence spread."""
    return labeled.where(valid_level("triage_level")).groupBy("triage_level").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.avg("confidence").alias("mean_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def first_per_text(labeled: DataFrame, columns: list[str], text_col: str = "medical_abstract", order_col: str = "row_no") -> DataFrame:
    """``columns`` of one row per text: the one with the smallest ``order_col``.  Only they and a text key are shuffled."""
    first = labeled.groupBy(text_key(text_col)).agg(F.min_by(F.struct(*columns), F.col(order_col)).alias("_r"))
    return first.select("_r.*")


DEFAULT_SWEEP = (0.60, 0.65, 0.70, 0.75, 0.80, 0.85)


def threshold_sweep(texts: DataFrame, thresholds=DEFAULT_SWEEP) -> DataFrame:
    """Texts per level at each threshold, in one scan.

    Each (threshold, level) count is its own conditional count in a single
    aggregation; the result is reshaped into 3 rows per threshold.
    """
    ts = [check_threshold(t) for t in thresholds]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, t in enumerate(ts):
        lvl = three_level("urgent_score", "nonurgent_score", t)
        for j, name in enumerate(LEVELS):
            aggs.append(F.count_if(lvl == F.lit(name)).alias(f"_t{i}_{j}"))
    counts = texts.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.lit(name).alias("triage_level"), F.col(f"_t{i}_{j}").alias("n"))
        for i, t in enumerate(ts) for j, name in enumerate(LEVELS)
    ])
    return counts.select("_total", F.inline(rows)).select(
        "threshold", "triage_level", "n",
        F.coalesce(F.try_divide(F.col("n"), F.col("_total")), F.lit(0.0)).cast("double").alias("share"),
    )


def top_k(df: DataFrame, k: int, order, partition=None, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` (per ``partition`` if given), with 1-based rank."""
    w = Window.orderBy(*order) if partition is None else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def extreme_cases(labeled: DataFrame, k: int = 10) -> DataFrame:
    """The k highest and k lowest urgent scores, ties by row_no."""
    eligible = labeled.where(F.col("urgent_score").isNotNull())
    cols = ["row_no", "medical_abstract", "urgent_score", "nonurgent_score", "triage_level"]
    high = top_k(eligible, k, [F.col("urgent_score").desc(), F.col("row_no").asc()]).select(
        F.lit("highest").alias("side"), "rank", *cols)
    low = top_k(eligible, k, [F.col("urgent_score").asc(), F.col("row_no").asc()]).select(
        F.lit("lowest").alias("side"), "rank", *cols)
    return high.unionByName(low)


def examples_per_class(labeled: DataFrame, k: int = 5) -> DataFrame:
    """The k most confident rows of each level value, ties by row_no."""
    eligible = labeled.where(F.col("confidence").isNotNull())
    ranked = top_k(eligible, k, [F.col("confidence").desc(), F.col("row_no").asc()], partition=["triage_level"])
    return ranked.select("triage_level", "rank", "row_no", "medical_abstract", "confidence", "urgent_score")


def review_queue_low_confidence(labeled: DataFrame, k: int = 15) -> DataFrame:
    """The k least confident rows, ties by row_no."""
    eligible = labeled.where(F.col("confidence").isNotNull())
    ranked = top_k(eligible, k, [F.col("confidence").asc(), F.col("row_no").asc()])
    return ranked.select("rank", "row_no", "medical_abstract", "binary_prediction", "urgent_score",
                         "nonurgent_score", "confidence", "n_tokens")


def review_queue_borderline(labeled: DataFrame, k: int = 15, level: str = "atenção") -> DataFrame:
    """The k middle-band rows whose urgent score is nearest 0.5."""
    eligible = (
        labeled.where((F.col("triage_level") == F.lit(level)) & F.col("urgent_score").isNotNull())
        .withColumn("distance", F.abs(F.col("urgent_score") - F.lit(0.5)))
    )
    ranked = top_k(eligible, k, [F.col("distance").asc(), F.col("row_no").asc()])
    return ranked.select("rank", "row_no", "medical_abstract", "urgent_score", "nonurgent_score", "confidence", "distance")


def category_crosstab(labeled: DataFrame) -> DataFrame:
    """Share of each level within each condition category, zeros included.

    A row counts once in each distinct category its '|'-joined names list.
    """
    exploded = (
        labeled.where(F.col("original_condition_names").isNotNull())
        .select(
            F.explode(F.array_distinct(F.split("original_condition_names", r"\|"))).alias("category"),
            "triage_level",
        )
    )
    counts = exploded.groupBy("category").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("triage_level") == F.lit(lvl)).alias(f"_n{i}") for i, lvl in enumerate(LEVELS)],
    )
    rows = F.array(*[
        F.struct(F.lit(lvl).alias("triage_level"), F.col(f"_n{i}").alias("n")) for i, lvl in enumerate(LEVELS)
    ])
    return counts.select("category", "_total", F.inline(rows)).select(
        "category", "triage_level", "n",
        F.try_divide(F.col("n"), F.col("_total")).cast("double").alias("share"),
    )


def score_rank_curve(labeled: DataFrame) -> DataFrame:
    """Zero-based position of every scored row by (urgent_score, row_no)."""
    eligible = labeled.where(F.col("urgent_score").isNotNull()).select("row_no", "urgent_score", "triage_level")
    out = global_position(eligible, [F.col("urgent_score").asc(), F.col("row_no").asc()])
    return out.select("position", "row_no", "urgent_score", "triage_level")


def teacher_pilot(labeled_sample: DataFrame, max_length: int = 512) -> DataFrame:
    """Level counts, shares, mean confidence and truncation in a pilot sample."""
    counts = labeled_sample.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("triage_level") == F.lit(lvl)).alias(f"_n{i}") for i, lvl in enumerate(LEVELS)],
        *[F.avg(F.when(F.col("triage_level") == F.lit(lvl), F.col("confidence"))).alias(f"_c{i}") for i, lvl in enumerate(LEVELS)],
        *[F.count_if((F.col("triage_level") == F.lit(lvl)) & (F.col("n_tokens") > F.lit(int(max_length)))).alias(f"_t{i}")
          for i, lvl in enumerate(LEVELS)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(lvl).alias("triage_level"), F.col(f"_n{i}").alias("n"),
            F.col(f"_c{i}").alias("mean_confidence"), F.col(f"_t{i}").alias("n_truncated"),
        )
        for i, lvl in enumerate(LEVELS)
    ])
    return counts.select("_total", F.inline(rows)).select(
        "triage_level", "n",
        F.coalesce(F.try_divide(F.col("n"), F.col("_total")), F.lit(0.0)).cast("double").alias("share"),
        "mean_confidence", "n_truncated",
    )


def checkpoint_settings(labeled: DataFrame) -> DataFrame:
    """Rows and texts per labelling setting, and texts also labelled under another setting.

    Tells a resumed run how much of the checkpoint it can reuse: only rows
    whose teacher, threshold and maximum length all match are reused.
    """
    settings = ["pseudolabel_model", "pseudolabel_threshold", "max_length"]
    # One row per setting and text first, so that a text repeated in many rows is joined only once.
    pairs = labeled.groupBy(*settings, text_key("medical_abstract").alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    per_text = pairs.groupBy("_text").agg(F.count(F.lit(1)).alias("_n_settings"))
    return pairs.join(per_text, "_text").groupBy(*settings).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if(F.col("_n_settings") > 1).alias("n_texts_other_settings"),
    )


def rescoring_consistency(parsed: DataFrame) -> DataFrame:
    """Texts the teacher scored more than once, and how many got one level every time."""
    per_text = parsed.groupBy(text_key("medical_abstract").alias("_text")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("triage_level").alias("_levels"))
    repeated = per_text.where(F.col("_n") > 1)
    return repeated.agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if(F.col("_levels") == 1).alias("n_consistent"),
    ).withColumn("consistency", F.try_divide(F.col("n_consistent"), F.col("n_texts")).cast("double"))
