"""The pseudo-labelled table: resolve, read and write it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.session import path_exists
from triagekit.sources.corpus import CSV_WRITE_OPTIONS
from triagekit.sources.tables import CHECKPOINT, LABELED, LABELED_COLUMNS


def resolve_labeled_path(
    spark: SparkSession,
    given: str | None = None,
    final: str | None = None,
    checkpoint: str | None = None,
) -> str:
    """The given location; else the final table if it exists; else the checkpoint.

    Fails with an error naming the chosen table when it does not exist.
    """
    if given:
        chosen = given
    elif final and path_exists(spark, final):
        chosen = final
    elif checkpoint:
        chosen = checkpoint
    else:
        raise FileNotFoundError("no labelled table given and no checkpoint location configured")
    if not path_exists(spark, chosen):
        raise FileNotFoundError(f"labelled table not found: {chosen}")
    return chosen


def read_labeled(
    spark: SparkSession,
    given: str | None = None,
    final: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read the resolved labelled table with a declared schema.

    A checkpoint carries ``row_no`` in front of the 14 labelled columns; a final
    table has the 14 columns only.
    """
    path = resolve_labeled_path(spark, given, final, checkpoint)
    probe = spark.read.parquet(path)
    schema = CHECKPOINT if "row_no" in probe.columns else LABELED
    return spark.read.schema(schema).parquet(path)


def write_labeled(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write the 14 labelled columns in their fixed order, as Parquet or quoted CSV."""
    rows = df.select(*LABELED_COLUMNS)
    if fmt == "csv":
        rows.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        rows.write.mode(mode).format(fmt).save(path)
