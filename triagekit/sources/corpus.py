"""Raw corpus files: read with a declared schema, tag origin, write as CSV.

Texts hold quotes, commas and newlines.  CSV is read with ``multiLine`` and
``"`` as escape so such records stay whole, and written with the same escape
and without trimming, so a round trip keeps every text.  A multi-line CSV file
cannot be split between tasks; convert it to Parquet once and read that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.sources.tables import CONDITION_NAMES, RAW_CORPUS

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_corpus_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One raw corpus file (line_no, condition_label, medical_abstract)."""
    if fmt == "csv":
        return spark.read.schema(RAW_CORPUS).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(RAW_CORPUS).format(fmt).load(path)


def read_condition_names(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return spark.read.schema(CONDITION_NAMES).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(CONDITION_NAMES).format(fmt).load(path)


def union_sources(train: DataFrame, test: DataFrame) -> DataFrame:
    """Bag union of both files, each row tagged with its origin file."""
    return (
        train.withColumn("origin", F.lit("train"))
        .unionByName(test.withColumn("origin", F.lit("test")))
    )


def attach_label_names(corpus: DataFrame, names: DataFrame) -> DataFrame:
    """Look up each row's condition name; null or unknown ids give null.

    The dictionary is a small table: Catalyst broadcasts it when its estimated
    size is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    return corpus.join(names, "condition_label", "left")


def read_raw_corpus(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    names_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Both raw files as one table with origin and condition name.

    Columns: origin, line_no, condition_label, condition_name, medical_abstract.
    Texts are unchanged: no stripping, nulls and padding kept.
    """
    corpus = union_sources(read_corpus_file(spark, train_path, fmt), read_corpus_file(spark, test_path, fmt))
    named = attach_label_names(corpus, read_condition_names(spark, names_path, fmt))
    return named.select("origin", "line_no", "condition_label", "condition_name", "medical_abstract")


def write_corpus_csv(df: DataFrame, path: str) -> None:
    """Write a corpus table as quoted UTF-8 CSV that reads back unchanged."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
