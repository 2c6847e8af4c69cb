"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder (``<name>.parquet`` for each
table) and returns the operator's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm import (
    centroids,
    decontaminate,
    languages,
    line_dedup,
    neighbours,
    pieces,
    secret_scan,
    simhash,
    toxicity,
    url_rules,
    warc_zip,
    whitening,
)
from triagekit.llm.tables import read_corpus_table
from triagekit.llm.vectors import complete, whole_numbers

URL_RULES = [
    url_rules.Rule("net", "/", "block"),
    url_rules.Rule("example.net", "/en/", "allow"),
    url_rules.Rule("example.com", "/de/", "block"),
    url_rules.Rule("org", "/fr/", "allow"),
]
VOCABULARY_FILE = "piece_bpe_32k.model"
QUERY_EVERY = 100


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one (or an earlier place) already holds."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs).select("row.doc_id", "text", "n_lines", "n_removed")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, and how many look live or copied.

    A source stands for an owner, and each language of it for a repository.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(docs, repo=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.GENERIC[0])
    return found.select(
        F.col("id").alias("doc_id"), "n_assign", "n_access", "n_hex", F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"), "n_generic", "n_live", "n_copied")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees the held-out fifth."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score_column(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    return url_rules.judge_urls(pages, URL_RULES).withColumnRenamed("id", "page_id")


def vocabulary(folder: str | None = None) -> pieces.Pieces:
    """The vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return pieces.load_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding gives its text back."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", pieces.encode_column(spark, vocabulary(), F.col("text")).alias("coded"))
    return coded.select("doc_id", F.col("coded.ids").alias("piece_ids"), F.size("coded.ids").alias("n_pieces"), F.col("coded.exact").alias("round_trip"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % QUERY_EVERY == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a WARC package and read back."""
    packages = warc_zip.write_packages(read_corpus_table(spark, tables_dir, "pages"))
    return warc_zip.read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_corpus_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, read_corpus_table(spark, tables_dir, "benchmark"))
    hit = decontaminate.hit_words(F.col("hits.spans"))
    return found.select(
        "row.doc_id", "hits.n_words", hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every vector; components are taken in steps of 1/1024."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings").where(complete(F.col("embedding")))
    whole = vectors.select("vec_id", whole_numbers(F.col("embedding"), 1024, 100_000).alias("x"))
    return whitening.whiten(whole).withColumn("deviation", F.col("deviation").try_cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model that never sees the held-out fifth."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), languages.language_column(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the vectors, whose components are taken in steps of 1/64."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings").where(complete(F.col("embedding")))
    whole = vectors.select("vec_id", whole_numbers(F.col("embedding"), 64).alias("x"))
    return centroids.cluster_vectors(whole, F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
