"""Evaluation and release: confusion counts, class reports, metrics, gate, backends.

Every operator takes grouping columns, so one pass over a prediction table
evaluates every model, backend and split at once.  All per-level statistics
come from a single aggregation with one conditional count per level and
statistic; the level grid is a literal array, never a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions.levels import LEVELS, NORMAL_LEVEL, URGENT_LEVEL
from triagekit.operators.ordering import exact_quantiles

GROUPS = ["model_version", "backend", "split"]


def _safe_div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _cells() -> Column:
    return F.array(*[
        F.struct(F.lit(t).alias("true_level"), F.lit(p).alias("predicted_level"), F.col(f"_c{i}{j}").alias("n"))
        for i, t in enumerate(LEVELS) for j, p in enumerate(LEVELS)
    ])


def confusion_matrix(preds: DataFrame, groups=GROUPS, true_col: str = "true_level", pred_col: str = "predicted_level") -> DataFrame:
    """Counts per group, true level and predicted level; all nine cells per group."""
    return level_stats(preds, groups, true_col, pred_col).select(*groups, F.inline(_cells()))


def level_stats(preds: DataFrame, groups=GROUPS, true_col: str = "true_level", pred_col: str = "predicted_level") -> DataFrame:
    """Per group, in one aggregation: rows, correct rows, the nine confusion
    cells, and per level tp, true count and predicted count.

    Every report here is a projection of this one row per group.
    """
    rows = preds.where(F.col(pred_col).isNotNull())
    t, p = F.col(true_col), F.col(pred_col)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(t == p).alias("_correct")]
    for i, lvl in enumerate(LEVELS):
        aggs += [
            F.count_if(t == F.lit(lvl)).alias(f"_true{i}"),
            F.count_if(p == F.lit(lvl)).alias(f"_pred{i}"),
        ]
        for j, other in enumerate(LEVELS):
            aggs.append(F.count_if((t == F.lit(lvl)) & (p == F.lit(other))).alias(f"_c{i}{j}"))
    stats = rows.groupBy(*groups).agg(*aggs)
    for i in range(len(LEVELS)):
        stats = stats.withColumn(f"_tp{i}", F.col(f"_c{i}{i}"))
    return stats


def _per_level(i: int) -> dict[str, Column]:
    tp, true_n, pred_n = F.col(f"_tp{i}"), F.col(f"_true{i}"), F.col(f"_pred{i}")
    precision = _safe_div(tp, pred_n)
    recall = _safe_div(tp, true_n)
    f1 = F.when(precision + recall > 0, F.lit(2.0) * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return {"precision": precision, "recall": recall, "f1": f1, "support": true_n}


def class_report(preds: DataFrame, groups=GROUPS) -> DataFrame:
    """Precision, recall, F1 and support per level, plus macro and weighted averages."""
    return level_stats(preds, groups).select(*groups, F.inline(_report_rows()))


def _report_rows() -> Column:
    """The five class-report rows of a ``level_stats`` row, as an array of structs."""
    per = [_per_level(i) for i in range(len(LEVELS))]
    total = sum((F.col(f"_true{i}") for i in range(len(LEVELS))), F.lit(0))
    rows = []
    for lvl, m in zip(LEVELS, per):
        rows.append(F.struct(F.lit(lvl).alias("class_name"), m["precision"].alias("precision"),
                             m["recall"].alias("recall"), m["f1"].alias("f1"), m["support"].cast("bigint").alias("support")))
    k = float(len(LEVELS))
    rows.append(F.struct(
        F.lit("macro avg").alias("class_name"),
        (sum(m["precision"] for m in per) / k).alias("precision"),
        (sum(m["recall"] for m in per) / k).alias("recall"),
        (sum(m["f1"] for m in per) / k).alias("f1"),
        total.cast("bigint").alias("support"),
    ))
    rows.append(F.struct(
        F.lit("weighted avg").alias("class_name"),
        _safe_div(sum(m["precision"] * m["support"] for m in per), total).alias("precision"),
        _safe_div(sum(m["recall"] * m["support"] for m in per), total).alias("recall"),
        _safe_div(sum(m["f1"] * m["support"] for m in per), total).alias("f1"),
        total.cast("bigint").alias("support"),
    ))
    return F.array(*rows)


def _mean_where(values: list[Column], conds: list[Column]) -> Column:
    num = sum((F.when(c, v).otherwise(F.lit(0.0)) for v, c in zip(values, conds)), F.lit(0.0))
    den = sum((F.when(c, F.lit(1.0)).otherwise(F.lit(0.0)) for c in conds), F.lit(0.0))
    return _safe_div(num, den)


def summary_metrics(preds: DataFrame, groups=GROUPS) -> DataFrame:
    """Accuracy, balanced accuracy, macro precision/recall/F1 (4 places), urgent recall.

    Balanced accuracy averages recall over levels present in truth; the macro
    averages run over levels present in truth or prediction.
    """
    return level_stats(preds, groups).select(*groups, "n", *_summary_columns())


def _summary_exprs(places: int | None = 4) -> dict[str, Column]:
    """Headline metrics of a ``level_stats`` row, by name; all but urgent recall rounded to ``places``."""

    def rounded(value: Column) -> Column:
        return value if places is None else F.round(value, places)

    per = [_per_level(i) for i in range(len(LEVELS))]
    in_truth = [F.col(f"_true{i}") > 0 for i in range(len(LEVELS))]
    seen = [(F.col(f"_true{i}") > 0) | (F.col(f"_pred{i}") > 0) for i in range(len(LEVELS))]
    return {
        "accuracy": rounded(_safe_div(F.col("_correct"), F.col("n"))),
        "balanced_accuracy": rounded(_mean_where([m["recall"] for m in per], in_truth)),
        "macro_precision": rounded(_mean_where([m["precision"] for m in per], seen)),
        "macro_recall": rounded(_mean_where([m["recall"] for m in per], seen)),
        "macro_f1": rounded(_mean_where([m["f1"] for m in per], seen)),
        "urgent_recall": per[LEVELS.index(URGENT_LEVEL)]["recall"],
    }


def _summary_columns() -> list[Column]:
    return [expr.alias(name) for name, expr in _summary_exprs().items()]


def case_quality(cases: DataFrame, groups: list[str]) -> DataFrame:
    """Unrounded accuracy, macro F1 and urgent recall per group, with its cases and the urgent ones predicted as normal."""
    metrics = _summary_exprs(places=None)
    missed = F.col(f"_c{LEVELS.index(URGENT_LEVEL)}{LEVELS.index(NORMAL_LEVEL)}")
    return level_stats(cases, groups).select(
        *groups, F.col("n").alias("n_cases"), *(metrics[m].alias(m) for m in ("accuracy", "macro_f1", "urgent_recall")), missed.alias("missed_urgent"))


def slices_of(names: Column) -> Column:
    """The distinct non-empty names in a string that joins them with '|'; none for a null."""
    return F.array_distinct(F.filter(F.split(F.coalesce(names, F.lit("")), r"\|"), lambda x: x != ""))


def slice_report(preds: DataFrame, labeled: DataFrame, groups=GROUPS) -> DataFrame:
    """Quality per condition, source file and truncation, with urgent rows predicted as normal.

    ``preds`` are matched to their labelled row by ``row_no`` (those without one
    are left out).  A row counts once in each of its slices; all slices are
    counted in one pass, with partial sums before the shuffle.
    """
    about = labeled.select("row_no", "original_condition_names", "original_splits", "was_truncated")

    def typed(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("slice_type"), v.alias("slice_value")))

    slices = F.concat(
        typed("condition", slices_of(F.col("original_condition_names"))),
        typed("source", slices_of(F.col("original_splits"))),
        typed("truncated", F.filter(F.array(F.col("was_truncated").cast("string")), lambda x: x.isNotNull())))
    rows = preds.where(F.col("predicted_level").isNotNull()).join(about, "row_no").select(
        *groups, "true_level", "predicted_level", F.inline(slices))
    by = [*groups, "slice_type", "slice_value"]
    metrics = _summary_exprs()
    urgent, normal = LEVELS.index(URGENT_LEVEL), LEVELS.index(NORMAL_LEVEL)
    return level_stats(rows, by).select(
        *by, "n", *(metrics[m].alias(m) for m in ("accuracy", "macro_f1", "urgent_recall")),
        F.col(f"_true{urgent}").alias("n_urgent"), F.col(f"_c{urgent}{normal}").alias("missed_urgent"))


METRIC_NAMES = ("accuracy", "balanced_accuracy", "macro_precision", "macro_recall", "macro_f1", "urgent_recall")


def metrics_by_split(summary: DataFrame, splits=("validation", "test")) -> DataFrame:
    """One row per metric with its value on each split side by side."""
    long = summary.select("split", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_NAMES
    ])))
    metrics = summary.sparkSession.createDataFrame([(m,) for m in METRIC_NAMES], "metric string")
    wide = long.groupBy("metric").pivot("split", list(splits)).agg(F.first("value"))
    for s in splits:
        if s not in wide.columns:
            wide = wide.withColumn(s, F.lit(None).cast("double"))
    return metrics.join(F.broadcast(wide), "metric", "left").select("metric", *splits)


GATE_CHECKS = ("required_classes", "macro_f1", "urgent_recall")


def quality_gate(
    summary: DataFrame,
    report: DataFrame,
    min_macro_f1: float = 0.70,
    min_urgent_recall: float = 0.70,
    enabled: bool = True,
    strict_classes: bool = False,
    groups=("model_version", "backend"),
) -> DataFrame:
    """Release verdict per group from validation metrics.

    Checks in order: required classes in the report (strict mode also wants
    support > 0), the rounded macro F1 and the unrounded urgent recall, both
    compared with >=; a missing value fails.  A disabled gate passes with status 'disabled', whatever the metrics and minimums.  Gating
    any split other than validation is an error.
    """
    groups = list(groups)
    if not enabled:
        return summary.select(
            *groups, F.lit("disabled").alias("status"), F.lit(True).alias("passed"),
            "macro_f1", "urgent_recall", F.array().cast(T.ArrayType(T.StringType())).alias("failures"),
        )
    if min_macro_f1 is None or min_urgent_recall is None:
        raise ValueError("both gate minimums are required")
    splits = {r["split"] for r in summary.select("split").distinct().collect()}
    if splits - {"validation"}:
        raise ValueError(f"the gate only reads validation metrics, got splits {sorted(splits)}")
    per_class = report.where(F.col("class_name").isin(*LEVELS)).groupBy(*groups).agg(
        F.count_distinct("class_name").alias("_classes"),
        F.count_if(F.col("support") > 0).alias("_supported"),
    )
    classes_ok = (F.col("_classes") == len(LEVELS)) if not strict_classes else (
        (F.col("_classes") == len(LEVELS)) & (F.col("_supported") == len(LEVELS)))
    joined = summary.join(per_class, groups, "left")
    failures = F.filter(F.array(
        F.when(~F.coalesce(classes_ok, F.lit(False)), F.lit("required_classes")),
        F.when(~F.coalesce(F.col("macro_f1") >= F.lit(float(min_macro_f1)), F.lit(False)), F.lit("macro_f1")),
        F.when(~F.coalesce(F.col("urgent_recall") >= F.lit(float(min_urgent_recall)), F.lit(False)), F.lit("urgent_recall")),
    ), lambda x: x.isNotNull())
    return joined.select(
        *groups,
        F.when(F.size(failures) == 0, F.lit("approved")).otherwise(F.lit("rejected")).alias("status"),
        (F.size(failures) == 0).alias("passed"),
        "macro_f1", "urgent_recall",
        failures.alias("failures"),
    )


GATE_REPORT = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("backend", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("checks", T.ArrayType(T.StructType([
        T.StructField("check_name", T.StringType()),
        T.StructField("expected", T.ArrayType(T.StringType())),
        T.StructField("observed", T.ArrayType(T.StringType())),
        T.StructField("value", T.DoubleType()),
        T.StructField("minimum", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]))),
])


def gate_saved_metrics(saved: DataFrame, min_macro_f1: float = 0.70, min_urgent_recall: float = 0.70, enabled: bool = True) -> DataFrame:
    """The gate report (:data:`GATE_REPORT`) of saved metrics reports, one row each, with every check.

    The checks are those of :func:`quality_gate`.  It is an error if there is no
    report, or one of another split than validation or without a value that a
    check needs.  A disabled gate lets every report pass, unchecked.
    """
    if not enabled:
        return saved.select("model_version", "backend", F.lit("disabled").alias("status"), F.array().cast(GATE_REPORT["checks"].dataType).alias("checks"))
    if min_macro_f1 is None or min_urgent_recall is None:
        raise ValueError("both gate minimums are required")
    recall = F.try_element_at("per_class", F.lit(URGENT_LEVEL))["recall"]
    broken = F.col("macro_f1").isNull() | F.isnan("macro_f1") | recall.isNull() | F.isnan(recall)
    n, n_other, n_broken = saved.agg(
        F.count(F.lit(1)), F.count_if(~F.col("split").eqNullSafe("validation")), F.count_if(broken)).first()
    if not n or n_other or n_broken:
        raise ValueError(f"the gate needs complete validation reports: of {n}, {n_other} are of another split and {n_broken} lack a value")
    levels = F.array(*[F.lit(x) for x in LEVELS])
    observed = F.array_sort(F.array_intersect(F.map_keys("per_class"), levels))

    def check(name: str, passed: Column, expected=None, seen=None, value=None, minimum=None) -> Column:
        def or_null(x, kind):
            return (F.lit(None) if x is None else x).cast(kind)

        return F.struct(F.lit(name).alias("check_name"), or_null(expected, "array<string>").alias("expected"), or_null(seen, "array<string>").alias("observed"),
                        or_null(value, "double").alias("value"), or_null(minimum, "double").alias("minimum"), passed.alias("passed"))

    lowest_f1, lowest_recall = F.lit(float(min_macro_f1)), F.lit(float(min_urgent_recall))
    checks = F.array(
        check("required_classes", F.size(observed) == len(LEVELS), levels, observed),
        check("macro_f1", F.col("macro_f1") >= lowest_f1, value=F.col("macro_f1"), minimum=lowest_f1),
        check("urgent_recall", recall >= lowest_recall, value=recall, minimum=lowest_recall))
    status = F.when(F.forall(checks, lambda c: c["passed"]), "approved").otherwise("rejected")
    return saved.select("model_version", "backend", status.alias("status"), checks.alias("checks"))


# ---------------------------------------------------------------- backends

def backend_pairs(preds: DataFrame, a: str = "native", b: str = "portable") -> DataFrame:
    """Rows of backend a and b for the same model, split and row, both predicted."""
    keys = ["model_version", "split", "row_no"]
    left = preds.where((F.col("backend") == a) & F.col("predicted_level").isNotNull()).select(
        *keys, F.col("predicted_level").alias("pred_a"), F.col("probabilities").alias("prob_a"), F.col("latency_ms").alias("lat_a"))
    right = preds.where((F.col("backend") == b) & F.col("predicted_level").isNotNull()).select(
        *keys, F.col("predicted_level").alias("pred_b"), F.col("probabilities").alias("prob_b"), F.col("latency_ms").alias("lat_b"))
    return left.join(right, keys)


def prediction_agreement(preds: DataFrame) -> DataFrame:
    """Pairs compared, disagreements and agreement rate (6 places) per model and split."""
    pairs = backend_pairs(preds)
    return pairs.groupBy("model_version", "split").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(F.col("pred_a") != F.col("pred_b")).alias("n_disagree"),
    ).withColumn("agreement", F.round(F.lit(1.0) - F.col("n_disagree") / F.col("n_compared"), 6))


def _margin(prob: Column) -> Column:
    ordered = F.sort_array(F.map_values(prob), asc=False)
    return F.element_at(ordered, 1) - F.element_at(ordered, 2)


def _gap(a: Column, b: Column) -> Column:
    return F.greatest(*[F.abs(a.getItem(lvl) - b.getItem(lvl)) for lvl in LEVELS])


def divergence_analysis(preds: DataFrame) -> DataFrame:
    """On disagreeing pairs: native top-two margin (mean, max) and largest probability gap."""
    diverging = backend_pairs(preds).where(F.col("pred_a") != F.col("pred_b"))
    return diverging.groupBy("model_version", "split").agg(
        F.count(F.lit(1)).alias("n_divergent"),
        F.round(F.avg(_margin(F.col("prob_a"))), 4).alias("margin_mean"),
        F.round(F.max(_margin(F.col("prob_a"))), 4).alias("margin_max"),
        F.round(F.max(_gap(F.col("prob_a"), F.col("prob_b"))), 4).alias("max_gap"),
    )


def latency_summary(preds: DataFrame, groups=("model_version", "backend"), native: str = "native") -> DataFrame:
    """Count, mean, median, p95, min and max latency (3 places) and speed-up over native.

    Median and p95 are exact (linear interpolation) from the distributed
    ranking, so no group's latencies are gathered into one task.
    """
    groups = list(groups)
    rows = preds.where(F.col("latency_ms").isNotNull())
    basic = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("_mean"),
        F.min("latency_ms").alias("min_ms"), F.max("latency_ms").alias("max_ms"),
    )
    q = exact_quantiles(rows, groups, "latency_ms", [0.5, 0.95])
    wide = q.groupBy(*groups).agg(
        F.max(F.when(F.col("p") == 0.5, F.col("latency_ms"))).alias("_median"),
        F.max(F.when(F.col("p") == 0.95, F.col("latency_ms"))).alias("_p95"),
    )
    native_mean = basic.where(F.col("backend") == native).select("model_version", F.col("_mean").alias("_native"))
    out = basic.join(wide, groups).join(native_mean, "model_version", "left")
    return out.select(
        *groups, "n",
        F.round("_mean", 3).alias("mean_ms"), F.round("_median", 3).alias("median_ms"),
        F.round("_p95", 3).alias("p95_ms"), F.round("min_ms", 3).alias("min_ms"),
        F.round("max_ms", 3).alias("max_ms"),
        F.try_divide(F.col("_native"), F.col("_mean")).alias("speedup"),
    )


def backend_benchmark(preds: DataFrame, model_version: str, split: str = "test") -> DataFrame:
    """One row: agreement, divergence and mean latency of both backends."""
    scoped = preds.where((F.col("model_version") == model_version) & (F.col("split") == split))
    pairs = backend_pairs(scoped)
    agree = pairs.agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(F.col("pred_a") != F.col("pred_b")).alias("n_disagree"),
        F.round(F.avg(F.when(F.col("pred_a") != F.col("pred_b"), _margin(F.col("prob_a")))), 4).alias("margin_mean"),
        F.round(F.max(F.when(F.col("pred_a") != F.col("pred_b"), _margin(F.col("prob_a")))), 4).alias("margin_max"),
        F.round(F.max(F.when(F.col("pred_a") != F.col("pred_b"), _gap(F.col("prob_a"), F.col("prob_b")))), 4).alias("max_gap"),
    ).withColumn("agreement", F.round(F.lit(1.0) - F.try_divide(F.col("n_disagree"), F.col("n_compared")), 6))
    # One aggregate row of two means; it reaches the driver as two numbers.
    lat = scoped.agg(
        F.avg(F.when(F.col("backend") == "native", F.col("latency_ms"))).alias("native"),
        F.avg(F.when(F.col("backend") == "portable", F.col("latency_ms"))).alias("portable"),
    ).first()
    native = F.lit(lat["native"]).cast("double")
    portable = F.lit(lat["portable"]).cast("double")
    return agree.select(
        "n_compared", "n_disagree", "agreement", "margin_mean", "margin_max", "max_gap",
        F.round(native, 3).alias("native_mean_ms"),
        F.round(portable, 3).alias("portable_mean_ms"),
        F.try_divide(native, portable).alias("speedup"),
    )


# ---------------------------------------------------------------- report rows

REPORT_STRUCT = T.StructType([
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType()),
])

METRICS_REPORT = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("backend", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("balanced_accuracy", T.DoubleType()),
    T.StructField("macro_f1", T.DoubleType()),
    T.StructField("urgent_recall", T.DoubleType()),
    T.StructField("per_class", T.MapType(T.StringType(), REPORT_STRUCT)),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("confusion", T.ArrayType(T.ArrayType(T.LongType()))),
])


def metrics_report(preds: DataFrame, groups=GROUPS) -> DataFrame:
    """Full nested report per group: scalars, per-class map, labels and 3x3 matrix.

    One aggregation per group; the report row is a projection of it.
    """
    groups = list(groups)
    per_class = F.map_from_entries(F.transform(
        _report_rows(), lambda r: F.struct(r["class_name"], F.struct(r["precision"], r["recall"], r["f1"], r["support"]))))
    confusion = F.array(*[
        F.array(*[F.col(f"_c{i}{j}").cast("bigint") for j in range(len(LEVELS))]) for i in range(len(LEVELS))
    ])
    summary = _summary_exprs()
    scalars = [summary[name].alias(name) for name in ("accuracy", "balanced_accuracy", "macro_f1", "urgent_recall")]
    return level_stats(preds, groups).select(
        *groups, "n", *scalars, per_class.alias("per_class"),
        F.array(*[F.lit(x) for x in LEVELS]).alias("labels"), confusion.alias("confusion"),
    )


def write_report_json(report: DataFrame, path: str) -> None:
    """Write report rows as UTF-8 JSON lines, non-ASCII kept as is."""
    report.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def read_report_json(spark, path: str) -> DataFrame:
    """Read report rows back with the declared schema."""
    return spark.read.schema(METRICS_REPORT).option("encoding", "UTF-8").json(path)
