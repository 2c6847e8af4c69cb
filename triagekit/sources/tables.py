"""Declared schemas of the workload's tables and a reader for a folder of them.

Every table is read with its declared schema, never inferred, so a reader
fails fast on a changed file and Parquet scans get pruned to the columns a
query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_CORPUS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("condition_label", T.LongType()),
    T.StructField("medical_abstract", T.StringType()),
])

CONDITION_NAMES = T.StructType([
    T.StructField("condition_label", T.LongType()),
    T.StructField("condition_name", T.StringType()),
])

TEACHER_ITEM = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

TEACHER_OUTPUTS = T.StructType([
    T.StructField("medical_abstract", T.StringType()),
    T.StructField("teacher_model", T.StringType()),
    T.StructField("items", T.ArrayType(TEACHER_ITEM)),
    T.StructField("scored_at", T.TimestampType()),
])

# The labelled table: 14 columns in this order.
LABELED_COLUMNS = (
    "medical_abstract", "triage_level", "urgent_score", "nonurgent_score", "confidence",
    "binary_prediction", "n_tokens", "was_truncated", "original_condition_labels",
    "original_condition_names", "original_splits", "pseudolabel_model",
    "pseudolabel_threshold", "max_length",
)

LABELED = T.StructType([
    T.StructField("medical_abstract", T.StringType()),
    T.StructField("triage_level", T.StringType()),
    T.StructField("urgent_score", T.DoubleType()),
    T.StructField("nonurgent_score", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("binary_prediction", T.StringType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("was_truncated", T.BooleanType()),
    T.StructField("original_condition_labels", T.StringType()),
    T.StructField("original_condition_names", T.StringType()),
    T.StructField("original_splits", T.StringType()),
    T.StructField("pseudolabel_model", T.StringType()),
    T.StructField("pseudolabel_threshold", T.DoubleType()),
    T.StructField("max_length", T.LongType()),
])

# The checkpoint adds the append order in front.
CHECKPOINT = T.StructType([T.StructField("row_no", T.LongType())] + LABELED.fields)

BACKEND_PREDICTIONS = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("backend", T.StringType()),
    T.StructField("true_level", T.StringType()),
    T.StructField("predicted_level", T.StringType()),
    T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("body", T.StringType()),
    T.StructField("triage_level", T.StringType()),
    T.StructField("model_version", T.StringType()),
])

SCHEMAS = {
    "abstracts_train": RAW_CORPUS,
    "abstracts_test": RAW_CORPUS,
    "condition_names": CONDITION_NAMES,
    "teacher_outputs": TEACHER_OUTPUTS,
    "pseudolabel_checkpoint": CHECKPOINT,
    "backend_predictions": BACKEND_PREDICTIONS,
    "api_requests": API_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
