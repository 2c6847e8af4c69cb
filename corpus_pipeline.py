"""Prepare a corpus for training: five stages, each written and read again by the next.

Toxic documents go first, then repeated passages, near-duplicates and
benchmark passages; the last stage encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm import decontaminate, line_dedup, pieces, simhash, toxicity
from triagekit.llm.queries import vocabulary
from triagekit.llm.tables import read_corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5, by a model learnt from all labels; all of them if there are no labels."""
    model = toxicity.fit_toxicity(docs, read_corpus_table(spark, tables_dir, "labels"))
    if not len(model):
        return docs
    return docs.where(toxicity.score_column(spark, model, F.col("text")) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occurred before; those left without any text go.

    ``n_chars`` is counted anew where text was removed.
    """
    cleaned = line_dedup.remove_repeated_passages(docs).where("n_removed = 0 or trim(text) <> ''")
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars"))}
    return cleaned.select(*(changed.get(c, F.col(f"row.`{c}`")).cast(kind).alias(c) for c, kind in docs.dtypes))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every near-duplicate group: the smallest id, and a row without an id only if none has one.

    Of rows that share the chosen id and text, the smallest by all columns stays.
    """
    one = unused(docs, "kept")
    found = simhash.near_duplicates(docs).groupBy("root", "id", "same").agg(F.count(F.lit(1)).alias("n"))
    kept = stored(found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "same", "n")).alias(one)), "kept-documents")
    same = F.col("doc_id").eqNullSafe(F.col(f"{one}.id")) & (F.xxhash64("text") == F.col(f"{one}.same"))
    single = docs.join(kept.where(f"{one}.n = 1").select(one), same, "left_semi")
    # Written first, so that the few repeated ones are known to be few and joined without moving all texts again.
    repeated = docs.join(stored(kept.where(f"{one}.n > 1").select(one), "repeated-documents"), same, "left_semi")
    chosen = repeated.groupBy("doc_id", F.xxhash64("text")).agg(F.min(F.struct("*")).alias("row"))
    return single.unionByName(chosen.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontaminate.contamination(docs, read_corpus_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("hits.spans") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, next to its own columns; in ``piece_ids_`` if it has ``piece_ids`` already."""
    return docs.withColumn(unused(docs, "piece_ids"), pieces.encode_column(spark, vocabulary(), F.col("text"))["ids"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
