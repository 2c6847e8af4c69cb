"""Scoring from an exported weight table, without the training library.

The export holds, per level, one row per vocabulary term with its index, IDF
and coefficient, plus an intercept row (term null).  Scoring rebuilds the
long-form TF-IDF weights with DataFrame operations, joins the coefficient
table (bounded by levels x vocabulary, so it is broadcast), sums per document
and applies a softmax.  Documents without a known term keep intercept-only
scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.levels import LEVELS
from triagekit.functions.text import strip_text
from triagekit.operators.features import analyze_terms, tfidf_long
from triagekit.operators.models import PROB_COLUMNS


def score_with_weights(docs: DataFrame, exported: DataFrame, key: str = "row_no", text_col: str = "medical_abstract") -> DataFrame:
    """Per document: predicted level (ties to the first of normal, atenção, urgente) and probabilities."""
    intercepts = {r["triage_level"]: float(r["coefficient"]) for r in
                  exported.where(F.col("term").isNull()).select("triage_level", "coefficient").collect()}
    missing = [lvl for lvl in LEVELS if lvl not in intercepts]
    if missing:
        raise ValueError(f"exported weights lack intercepts for {missing}")
    terms = exported.where(F.col("term").isNotNull())
    vocab = terms.select("term", "term_index", "idf").distinct()
    clean = docs.withColumn(text_col, strip_text(text_col))
    weights = tfidf_long(analyze_terms(clean, key, text_col, n_docs=docs.count()), vocab, key)
    coef = terms.groupBy("term").agg(*[
        F.max(F.when(F.col("triage_level") == F.lit(lvl), F.col("coefficient"))).alias(f"_w{i}")
        for i, lvl in enumerate(LEVELS)
    ])
    sums = weights.join(F.broadcast(coef), "term").groupBy(key).agg(*[
        F.sum(F.col("weight") * F.col(f"_w{i}")).alias(f"_s{i}") for i in range(len(LEVELS))
    ])
    scored = clean.select(key).join(sums, key, "left")
    for i, lvl in enumerate(LEVELS):
        scored = scored.withColumn(f"_s{i}", F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) + F.lit(intercepts[lvl]))
    top = F.greatest(*[F.col(f"_s{i}") for i in range(len(LEVELS))])
    for i in range(len(LEVELS)):
        scored = scored.withColumn(f"_e{i}", F.exp(F.col(f"_s{i}") - top))
    total = sum((F.col(f"_e{i}") for i in range(len(LEVELS))), F.lit(0.0))
    probs = [(F.col(f"_e{i}") / total).alias(PROB_COLUMNS[lvl]) for i, lvl in enumerate(LEVELS)]
    best = F.greatest(*[F.col(f"_s{i}") for i in range(len(LEVELS))])
    predicted = F.when(F.col("_s0") == best, F.lit(LEVELS[0]))
    for i in range(1, len(LEVELS)):
        predicted = predicted.when(F.col(f"_s{i}") == best, F.lit(LEVELS[i]))
    return scored.select(key, predicted.alias("predicted_level"), *probs)
