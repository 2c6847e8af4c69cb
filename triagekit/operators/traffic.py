"""Traffic reports over the serving request log.

The log may deliver a request twice (identical rows with the same
``request_id``); every report counts a request once.  ``/metrics`` scrapes are
never recorded.  The same column logic serves batch reports and the
streaming jobs in :mod:`triagekit.streaming`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS
from triagekit.functions.text import strip_text
from triagekit.operators.ordering import exact_quantiles
from triagekit.session import run_dir

SCRAPE_ENDPOINT = "/metrics"
ICON_ENDPOINT = "/favicon.ico"
PREDICT_ENDPOINT = "/predict"

# Default histogram bucket bounds of the request-duration metric, in seconds.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"))


def once_per_request(log: DataFrame) -> DataFrame:
    """Keep one copy of each request id (copies are identical rows).

    Callers select the columns they need first; the deduplication then
    shuffles only those columns, keyed by the request id.
    """
    return log.dropDuplicates(["request_id"])


def recorded_requests(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Requests the counters record: no scrapes, each request once."""
    rows = log.where(F.col("endpoint") != F.lit(SCRAPE_ENDPOINT))
    if columns is not None:
        rows = rows.select("request_id", *[c for c in columns if c != "request_id"])
    return once_per_request(rows)


def request_counts(log: DataFrame) -> DataFrame:
    return recorded_requests(log, ["method", "endpoint", "status_code"]).groupBy(
        "method", "endpoint", "status_code").agg(F.count(F.lit(1)).alias("n"))


def latency_buckets(log: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Cumulative counts per bound, duration sum and request count per method and endpoint."""
    rows = recorded_requests(log, ["method", "endpoint", "duration_s"])
    aggs = [F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)]
    stats = rows.groupBy("method", "endpoint").agg(
        *aggs, F.sum("duration_s").alias("duration_sum"), F.count(F.lit(1)).alias("request_count"))
    cells = F.array(*[
        F.struct(F.lit(float(b)).alias("le"), F.col(f"_b{i}").alias("cumulative_count")) for i, b in enumerate(bounds)
    ])
    return stats.select("method", "endpoint", F.inline(cells), "duration_sum", "request_count")


def prediction_counts(log: DataFrame) -> DataFrame:
    rows = once_per_request(log.where(F.col("triage_level").isNotNull()).select("request_id", "triage_level"))
    return rows.groupBy("triage_level").agg(F.count(F.lit(1)).alias("n"))


def total_requests(log: DataFrame) -> DataFrame:
    return recorded_requests(log, []).agg(F.count(F.lit(1)).alias("n"))


def requests_by_endpoint(log: DataFrame) -> DataFrame:
    rows = recorded_requests(log, ["endpoint"]).where(F.col("endpoint") != F.lit(ICON_ENDPOINT))
    return rows.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))


def mean_latency(log: DataFrame) -> DataFrame:
    rows = recorded_requests(log, ["duration_s"])
    return rows.agg((F.try_divide(F.sum("duration_s"), F.count(F.lit(1))) * F.lit(1000.0)).alias("mean_ms"))


def is_error(status: Column) -> Column:
    return ~status.between(200, 299)


def errors_by_status(log: DataFrame) -> DataFrame:
    rows = recorded_requests(log, ["status_code"]).where(is_error(F.col("status_code")))
    return rows.groupBy("status_code").agg(F.count(F.lit(1)).alias("n"))


def counter_series(log: DataFrame) -> DataFrame:
    """Hourly running totals per endpoint (no icon) and per error status.

    Hourly counts per label are small (labels x hours) and written once, so
    the log is read and deduplicated once; the grid of every
    label and hour comes from the hour range (two numbers on the driver) and
    the running total is a window per label over its hours.  Hours are
    aligned to the epoch (UTC), whatever the session time zone.
    """
    rows = recorded_requests(log, ["ts", "endpoint", "status_code"]).withColumn(
        "hour_start", F.window("ts", "1 hour").start)
    status_and_endpoint = rows.select("hour_start", F.explode(F.array(
        F.when(F.col("endpoint") != F.lit(ICON_ENDPOINT), F.struct(F.lit("endpoint").alias("series"), F.col("endpoint").alias("label"))),
        F.when(is_error(F.col("status_code")), F.struct(F.lit("status_code").alias("series"), F.col("status_code").cast("string").alias("label"))),
    )).alias("event")).where(F.col("event").isNotNull())
    counts = status_and_endpoint.groupBy("event.series", "event.label", "hour_start").agg(F.count(F.lit(1)).alias("_n"))
    path = f"{run_dir(log.sparkSession, 'hourly-counts')}/counts"
    counts.write.parquet(path)
    hourly = log.sparkSession.read.schema(counts.schema).parquet(path)
    span = hourly.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).first()
    if span["lo"] is None:
        return hourly.select("series", "label", "hour_start", F.col("_n").alias("total")).limit(0)
    labels = hourly.select("series", "label").distinct()
    grid = labels.select(
        "series", "label",
        F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )
    filled = grid.join(hourly, ["series", "label", "hour_start"], "left")
    running = Window.partitionBy("series", "label").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "series", "label", "hour_start",
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(running).cast("bigint").alias("total"),
    )


def successful_predictions(log: DataFrame) -> DataFrame:
    return log.where(
        (F.col("method") == "POST") & (F.col("endpoint") == PREDICT_ENDPOINT)
        & (F.col("status_code") == 200) & F.col("model_version").isNotNull()
    )


def http_latency_percentiles(log: DataFrame) -> DataFrame:
    """Count, mean, p95 (element at floor(0.95·(n-1))), min and max in ms per model."""
    rows = once_per_request(successful_predictions(log).select("request_id", "model_version", "duration_s")).withColumn(
        "d", F.col("duration_s") * F.lit(1000.0))
    basic = rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_ms"), F.min("d").alias("min_ms"), F.max("d").alias("max_ms"))
    p95 = exact_quantiles(rows, ["model_version"], "d", [0.95], mode="lower").select(
        "model_version", F.col("d").alias("p95_ms"))
    return basic.join(p95, "model_version").select("model_version", "n", "mean_ms", "p95_ms", "min_ms", "max_ms")


APPROX_LATENCY_PROBS = (0.5, 0.95, 0.99)


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 duration per endpoint, bounded memory per group."""
    rows = recorded_requests(log, ["endpoint", "duration_s"])
    stats = rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_s", list(APPROX_LATENCY_PROBS), accuracy).alias("_q"),
    )
    return stats.select(
        "endpoint",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_LATENCY_PROBS]).alias("p"), F.col("_q").alias("value"))),
        "n",
    ).select("endpoint", "p", "n", "value")


def served_level_mix_by_hour(log: DataFrame) -> DataFrame:
    """Hourly count and share of each served level, all three per active hour."""
    rows = once_per_request(log.where(F.col("triage_level").isNotNull()).select("request_id", "ts", "triage_level"))
    hourly = rows.groupBy(F.window("ts", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("triage_level") == F.lit(lvl)).alias(f"_n{i}") for i, lvl in enumerate(LEVELS)],
    )
    cells = F.array(*[F.struct(F.lit(lvl).alias("triage_level"), F.col(f"_n{i}").alias("n")) for i, lvl in enumerate(LEVELS)])
    return hourly.select("hour_start", "_total", F.inline(cells)).select(
        "hour_start", "triage_level", "n", (F.col("n") / F.col("_total")).cast("double").alias("share"))


# ---------------------------------------------------------------- request validation

REJECT_REASONS = ("missing_body", "malformed_json", "missing_text", "not_a_string", "empty_text")


def validate_bodies(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate request bodies; the first failing reason, else the stripped text.

    Bodies are parsed as semi-structured values on the JVM (``try_parse_json``):
    malformed or cut-off JSON parses to null, and the type of the ``text``
    value is read without a Python round trip.  The parser ignores what follows
    a value, so each body is parsed inside a list, once alone and once before a
    second item: text after the object then breaks a list or adds items to it.
    Repeated keys need ``spark.sql.variant.allowDuplicateKeys``, which
    ``build_session`` sets.  The ``keep`` columns are carried through.  Works on
    batches and streams.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",0]")))
    single = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    alone = (F.try_variant_get(listed, "$[1]", "string").eqNullSafe("0") & F.try_variant_get(listed, "$[2]", "variant").isNull()
             & F.try_variant_get(single, "$[1]", "variant").isNull())
    parsed = rows.withColumn("_v", F.when(alone, F.try_variant_get(listed, "$[0]", "variant")))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    text_v = F.try_variant_get(F.col("_v"), "$.text", "variant")
    text_type = F.schema_of_variant(text_v)
    text = strip_text(F.try_variant_get(F.col("_v"), "$.text", "string"))
    reason = (
        F.when(F.col("body").isNull(), F.lit("missing_body"))
        .when(F.col("_v").isNull() | ~is_object, F.lit("malformed_json"))
        .when(text_v.isNull() | F.is_variant_null(text_v), F.lit("missing_text"))
        .when(text_type != F.lit("STRING"), F.lit("not_a_string"))
        .when(F.length(text) == 0, F.lit("empty_text"))
    )
    checked = parsed.withColumn("reason", reason)
    return checked.select(
        "request_id", "ts",
        F.col("reason").isNull().alias("valid"),
        "reason",
        F.when(F.col("reason").isNull(), text).alias("text"),
        *keep,
    )


def validate_requests(log: DataFrame) -> DataFrame:
    """Validate every prediction request (POST to the predict path), each request once."""
    rows = once_per_request(
        log.where((F.col("method") == "POST") & (F.col("endpoint") == PREDICT_ENDPOINT))
        .select("request_id", "ts", "body")
    )
    return validate_bodies(rows)


def served_predictions(log: DataFrame) -> DataFrame:
    """Valid prediction requests that were answered with a level, each once.

    Returns request_id, ts, text, model_version and served_level.
    """
    rows = once_per_request(
        log.where((F.col("method") == "POST") & (F.col("endpoint") == PREDICT_ENDPOINT) & F.col("triage_level").isNotNull())
        .select("request_id", "ts", "body", "model_version", F.col("triage_level").alias("served_level")))
    return validate_bodies(rows, keep=("model_version", "served_level")).where("valid").drop("valid", "reason")


def request_rate_batch(log: DataFrame, size_s: int = 300, slide_s: int = 60, lateness_s: int = 600) -> DataFrame:
    """Batch form of the sliding request rate with the fixed late-row rule.

    A request counts in a window when its ``logged_at`` is at most
    ``lateness_s`` after the window end.  Used to check the streaming job.
    """
    rows = recorded_requests(log, ["ts", "logged_at", "endpoint"]).where(F.col("endpoint") != F.lit(ICON_ENDPOINT))
    return window_counts(rows, size_s, slide_s, lateness_s)


def window_counts(rows: DataFrame, size_s: int, slide_s: int, lateness_s: int) -> DataFrame:
    w = F.window("ts", f"{size_s} seconds", f"{slide_s} seconds")
    timely = rows.select("endpoint", "logged_at", w.alias("w")).where(
        F.col("logged_at") <= F.col("w.end") + F.expr(f"INTERVAL {lateness_s} SECONDS"))
    counts = timely.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "endpoint").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumn("rate", F.col("n") / F.lit(float(size_s)))

