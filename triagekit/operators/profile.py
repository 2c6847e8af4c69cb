"""Corpus profiling: the tables behind the exploratory charts.

Exact percentiles of word and character counts use Spark's ``percentile``,
whose state is one counter per distinct value; lengths are small integers, so
that state stays small however many rows there are.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.text import NGRAM_PATTERN, char_count, is_blank, row_key, text_key, word_count
from triagekit.operators.features import explode_terms


def text_lengths(corpus: DataFrame) -> DataFrame:
    """Characters and words of every raw row; null text counts as empty."""
    return corpus.select(
        "origin", "line_no",
        char_count("medical_abstract").alias("n_chars"),
        word_count("medical_abstract").alias("n_words"),
    )


DESCRIBE_PERCENTILES = (0.05, 0.50, 0.95, 0.99)


def describe_lengths(lengths: DataFrame, measures=("n_chars", "n_words"), percentiles=DESCRIBE_PERCENTILES) -> DataFrame:
    """Count, mean, sample deviation, min, linear percentiles and max per measure.

    Percentile columns are named ``p`` plus the two-digit percent (``p05``).
    """
    long = lengths.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])))
    stats = long.groupBy("measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", [float(p) for p in percentiles]).alias("_p"),
        F.max("value").alias("max"),
    )
    return stats.select(
        "measure", "count", "mean", "std", "min",
        *[F.col("_p")[i].alias(f"p{round(p * 100):02d}") for i, p in enumerate(percentiles)],
        "max",
    )


def length_histogram(values: DataFrame, column: str = "n_words", bins: int = 45, clip_percentile: float | None = 0.99) -> DataFrame:
    """Equal-width histogram, values clipped at the integer part of a percentile.

    The bounds (one aggregate row) reach the driver; bin i holds
    lo+i·w <= v < lo+(i+1)·w and the last bin also holds the maximum.
    All bins are present.
    """
    v = F.col(column).cast("double")
    aggs = [F.min(v).alias("lo"), F.max(v).alias("hi")]
    if clip_percentile is not None:
        aggs.append(F.percentile(v, clip_percentile).alias("pct"))
    stats = values.agg(*aggs).first()
    spark = values.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([(i, None, None, 0) for i in range(bins)], "bin int, lower double, upper double, n bigint")
    upper_clip = math.floor(stats["pct"]) if clip_percentile is not None else None
    lo = float(stats["lo"]) if upper_clip is None else float(min(stats["lo"], upper_clip))
    hi = float(stats["hi"]) if upper_clip is None else float(min(stats["hi"], upper_clip))
    clipped = v if upper_clip is None else F.least(v, F.lit(float(upper_clip)))
    width = (hi - lo) / bins
    if hi == lo:
        bin_expr = F.lit(0)
    else:
        raw = F.floor((clipped - F.lit(lo)) / F.lit(width)).cast("int")
        raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
        # Correct the float division so the bin agrees with the bound comparisons.
        low_edge = F.lit(lo) + raw.cast("double") * F.lit(width)
        high_edge = F.lit(lo) + (raw + 1).cast("double") * F.lit(width)
        bin_expr = (
            F.when((clipped < low_edge) & (raw > 0), raw - 1)
            .when((clipped >= high_edge) & (raw < bins - 1), raw + 1)
            .otherwise(raw)
        )
    counts = values.where(v.isNotNull()).groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if hi == lo:
        bounds = grid.select("bin", F.lit(lo).alias("lower"), F.lit(lo).alias("upper"))
    else:
        bounds = grid.select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        )
    return bounds.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def box_stats(values: DataFrame, group: str, column: str = "n_words") -> DataFrame:
    """Quartiles, IQR, whiskers within 1.5 IQR and outlier count per group."""
    v = F.col(column).cast("double")
    quartiles = values.groupBy(group).agg(
        F.count(v).alias("n"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
    ).select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    quartiles = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    # One row per group, so the broadcast side is bounded by the number of groups.
    joined = values.select(group, v.alias("_v")).join(F.broadcast(quartiles), group)
    fences = joined.groupBy(group).agg(
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < low_fence) | (F.col("_v") > high_fence)).alias("n_outliers"),
    )
    return quartiles.join(fences, group).select(
        group, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers"
    )


def quality_profile(df: DataFrame, table_name: str, text_col: str, label_col: str, content_cols: list[str]) -> DataFrame:
    """Rows, distinct/blank/duplicate texts, null cells, duplicate rows, null labels, classes.

    Distinct texts and rows are counted on identity keys, so the distinct
    aggregations shuffle 32 bytes per row rather than the texts.
    """
    null_cells = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in df.columns)
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(text_key(text_col)).alias("distinct_texts"),
        F.sum(null_cells).alias("null_cells"),
        F.count_if(is_blank(text_col)).alias("blank_texts"),
        F.count_distinct(row_key(content_cols)).alias("_distinct_rows"),
        F.count(text_col).alias("_texts"),
        F.count_if(F.col(label_col).isNull()).alias("null_labels"),
        F.count_distinct(label_col).alias("distinct_classes"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        "n_rows", "distinct_texts",
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
        "blank_texts",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("duplicate_rows"),
        (F.col("_texts") - F.col("distinct_texts")).alias("duplicate_texts"),
        "null_labels", "distinct_classes",
    )


def imbalance_ratio(named_rows: DataFrame) -> DataFrame:
    """Largest and smallest class (ties by name) and the ratio of their sizes."""
    counts = named_rows.where(F.col("condition_name").isNotNull()).groupBy("condition_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.min_by("condition_name", F.struct(-F.col("n"), F.col("condition_name"))).alias("largest"),
        F.max("n").alias("n_largest"),
        F.min_by("condition_name", F.struct(F.col("n"), F.col("condition_name"))).alias("smallest"),
        F.min("n").alias("n_smallest"),
    ).withColumn("ratio", F.try_divide(F.col("n_largest"), F.col("n_smallest")).cast("double"))


def label_multiplicity(corpus: DataFrame) -> DataFrame:
    """Texts (as stored) by their number of distinct non-null labels, with shares."""
    per_text = (
        corpus.where(F.col("medical_abstract").isNotNull())
        .groupBy(text_key("medical_abstract").alias("_text")).agg(F.count_distinct("condition_label").alias("n_labels"))
    )
    counts = per_text.groupBy("n_labels").agg(F.count(F.lit(1)).alias("n_texts"))
    total = F.sum("n_texts").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        F.col("n_labels").cast("bigint").alias("n_labels"), "n_texts",
        (F.col("n_texts") / total).cast("double").alias("share"),
    )


def corpus_overlap(corpus: DataFrame) -> DataFrame:
    """Distinct texts (as stored) only in train, in both, only in test."""
    flags = (
        corpus.where(F.col("medical_abstract").isNotNull())
        .groupBy(text_key("medical_abstract").alias("_text")).agg(
            F.max(F.col("origin") == F.lit("train")).alias("in_train"),
            F.max(F.col("origin") == F.lit("test")).alias("in_test"),
        )
    )
    return flags.agg(
        F.count_if(F.col("in_train") & ~F.col("in_test")).alias("train_only"),
        F.count_if(F.col("in_train") & F.col("in_test")).alias("in_both"),
        F.count_if(~F.col("in_train") & F.col("in_test")).alias("test_only"),
    )


def condition_distribution_by_file(corpus: DataFrame, names: DataFrame, origins=("train", "test")) -> DataFrame:
    """Count and share of each known condition per file, zeros included."""
    known = corpus.join(names, "condition_label")
    counts = known.groupBy("origin", "condition_name").agg(F.count(F.lit(1)).alias("n"))
    grid = names.select("condition_name").withColumn("origin", F.explode(F.array(*[F.lit(o) for o in origins])))
    filled = grid.join(counts, ["origin", "condition_name"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("origin"))
    return filled.select(
        "origin", "condition_name", "n",
        F.coalesce(F.try_divide(F.col("n"), total), F.lit(0.0)).cast("double").alias("share"),
    )


def ngram_tokens(docs: DataFrame, text_col: str = "medical_abstract", stop_words: list[str] | None = None) -> DataFrame:
    """Lower-cased profiling tokens with stop words removed, as ``tokens``."""
    raw = docs.withColumn(
        "_raw_tokens",
        F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(NGRAM_PATTERN), 0),
    )
    remover = StopWordsRemover(inputCol="_raw_tokens", outputCol="tokens")
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return remover.transform(raw).drop("_raw_tokens")


def top_terms(docs: DataFrame, doc_key: list[str], n: int = 1, k: int = 15, min_df: int = 5,
              stop_words: list[str] | None = None, text_col: str = "medical_abstract") -> DataFrame:
    """The k most frequent words (n=1) or word pairs (n=2) with df >= min_df.

    Documents are shuffled by key once before tokenising, so the per
    (document, term) counts need no further exchange; the per-term totals
    aggregate partially before their shuffle; the top k is a bounded top-k.
    """
    tokens = ngram_tokens(docs.select(*doc_key, text_col).repartition(*doc_key), text_col, stop_words)
    if n == 1:
        terms = explode_terms(tokens, doc_key, "tokens")
    else:
        grams = NGram(n=n, inputCol="tokens", outputCol="grams").transform(tokens)
        terms = explode_terms(grams, doc_key, "grams")
    per_doc = terms.groupBy(*doc_key, "term").agg(F.count(F.lit(1)).alias("tf"))
    per_term = per_doc.groupBy("term").agg(F.sum("tf").alias("n"), F.count(F.lit(1)).alias("df"))
    ranked = per_term.where(F.col("df") >= min_df).orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("term").asc())).alias("rank"),
        "term", F.col("n").cast("bigint").alias("n"), F.col("df").cast("bigint").alias("df"),
    )


APPROX_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(values: DataFrame, group: str, column: str, probs=APPROX_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group in one bounded-memory pass.

    ``percentile_approx`` keeps a fixed-size summary per group and task, so
    memory does not grow with rows; the rank error is about n/accuracy.
    """
    stats = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, list(probs), accuracy).alias("_q"),
    )
    return stats.select(
        group,
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))),
        "n",
    )
