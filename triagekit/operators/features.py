"""Text features: terms, vocabulary, IDF and sublinear TF-IDF.

Terms are lower-cased runs of two or more letters, digits or '_', with stop
words removed, plus each pair of consecutive remaining tokens.  The same
fitted stages produce both forms of the features:

* the long form ``(row_no, term, tf)`` / ``(row_no, term, weight)`` used for
  reports, exports and portable scoring, built with explode and grouping;
* the vector form used by Spark ML, a sparse count vector over the
  vocabulary, then ``1 + ln(tf)``, times the IDF, scaled to unit length.

The vocabulary is chosen with DataFrame aggregations (pruned by document
frequency, then the most frequent terms), so only at most ``max_features``
terms ever reach the driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer, StopWordsRemover
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions.text import TERM_PATTERN

TEXT = "medical_abstract"
DEFAULT_MIN_DF = 2
DEFAULT_MAX_DF = 0.95
DEFAULT_MAX_FEATURES = 5000
DOCS_A_TASK = 3_000


class TermAnalyzer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Add the classifier's terms of a text: words, then pairs of consecutive words unless ``maxWords`` is 1.

    Lower-cases, takes runs of two or more letters, digits or '_', drops stop
    words (kept with the model), then appends each pair of consecutive
    remaining words joined by a space.  Built from SQL expressions only, so it
    runs inside whole-stage code generation; pairs come from zipping two
    slices of the word array, which is linear in the text's length.
    """

    stopWords = Param(Params._dummy(), "stopWords", "words to drop", typeConverter=TypeConverters.toListString)

    maxWords = Param(Params._dummy(), "maxWords", "words in the longest term, 1 or 2", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, stopWords: list[str] | None = None, maxWords: int | None = None):
        super().__init__()
        self._setDefault(outputCol="terms", stopWords=default_stop_words(), maxWords=2)
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def getStopWords(self) -> list[str]:
        return self.getOrDefault(self.stopWords)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stop = self.getStopWords()
        tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(self.getInputCol()), F.lit(""))), F.lit(TERM_PATTERN), 0)
        kept = F.filter(tokens, lambda t: ~t.isin(*stop)) if stop else tokens
        if self.getOrDefault(self.maxWords) == 1:
            return dataset.withColumn(self.getOutputCol(), kept)
        words = dataset.withColumn("_term_words", kept)
        n = F.size("_term_words")
        pairs = F.transform(
            F.arrays_zip(
                F.slice("_term_words", 1, F.greatest(n - 1, F.lit(0))).alias("a"),
                F.slice("_term_words", 2, F.greatest(n - 1, F.lit(0))).alias("b"),
            ),
            lambda x: F.concat(x["a"], F.lit(" "), x["b"]),
        )
        return words.withColumn(self.getOutputCol(), F.concat("_term_words", pairs)).drop("_term_words")


def default_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def term_stages(text_col: str = TEXT, stop_words: list[str] | None = None, max_words: int = 2) -> list:
    """The stage that adds ``terms`` (words and, by default, word pairs) to a table."""
    words = default_stop_words() if stop_words is None else list(stop_words)
    return [TermAnalyzer(inputCol=text_col, outputCol="terms", stopWords=words, maxWords=max_words)]


def add_terms(docs: DataFrame, text_col: str = TEXT, stop_words: list[str] | None = None) -> DataFrame:
    out = docs
    for stage in term_stages(text_col, stop_words):
        out = stage.transform(out)
    return out


def analyze_terms(docs: DataFrame, key: str = "row_no", text_col: str = TEXT,
                  stop_words: list[str] | None = None, n_docs: int | None = None) -> DataFrame:
    """One row per document and distinct term with its count ``tf``.

    Documents are hash-partitioned by key before tokenising: that shuffle moves
    each text once (smaller than its exploded term pairs), spreads the
    tokenising over all tasks, and leaves the rows clustered by document, so
    the per-document grouping here and the per-document norm in
    :func:`tfidf_long` need no further exchange.

    A document's terms take some thirty times the memory of its text while they
    are counted.  With ``n_docs``, about the number of documents, each task gets
    some ``DOCS_A_TASK`` of them, however large the table is.
    """
    texts = docs.select(key, text_col)
    spread = texts.repartition(key) if n_docs is None else texts.repartition(1 + n_docs // DOCS_A_TASK, key)
    terms = add_terms(spread, text_col, stop_words)
    return (
        explode_terms(terms, key, "terms")
        .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    )


def explode_terms(df: DataFrame, key, array_col: str) -> DataFrame:
    """One row per array element, as ``term``.

    ``explode`` implies a "non-empty array" filter that the optimizer pushes
    down to the scan, where it would tokenise every text a second time;
    ``explode_outer`` followed by a null filter on the generated column keeps
    the tokenising in one place.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys, F.explode_outer(array_col).alias("term")).where(F.col("term").isNotNull())


def fit_vocabulary(term_counts: DataFrame, n_docs: int, min_df: int = DEFAULT_MIN_DF,
                   max_df: float = DEFAULT_MAX_DF, max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """Terms with min_df <= df <= max_df·N, the ``max_features`` most frequent, indexed alphabetically.

    Input: ``(key, term, tf)`` of the training documents.  Ties in total
    count go to the smaller term.  An empty vocabulary is an error.
    """
    stats = term_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    kept = stats.where((F.col("df") >= F.lit(min_df)) & (F.col("df") <= F.lit(float(max_df) * n_docs)))
    top = kept.orderBy(F.col("total").desc(), F.col("term").asc()).limit(int(max_features))
    vocab = top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        F.col("df").cast("bigint").alias("df"),
        F.col("total").cast("bigint").alias("total"),
    )
    return vocab


def single_words(term_counts: DataFrame) -> DataFrame:
    """The term counts of one-word terms alone; only pairs hold a space."""
    return term_counts.where(~F.col("term").contains(" "))


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Add ``idf = ln((1 + N) / (1 + df)) + 1``."""
    return vocab.withColumn(
        "idf", F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    )


def tfidf_long(term_counts: DataFrame, vocab_idf: DataFrame, key: str = "row_no") -> DataFrame:
    """Unit-length sublinear TF-IDF weights per document over the vocabulary.

    The vocabulary side is bounded by ``max_features`` and broadcast; the
    per-document norm is a window over the document's rows, which arrive
    clustered by document from :func:`analyze_terms`, so it adds no exchange
    and the term counts are computed once.
    """
    known = term_counts.join(F.broadcast(vocab_idf.select("term", "term_index", "idf")), "term")
    raw = known.withColumn("_raw", (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", "term_index", (F.col("_raw") / norm).alias("weight"))


def class_weights(labels: DataFrame, label_col: str = "triage_level") -> DataFrame:
    """Balanced weights N / (K · n_c) for the levels present."""
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    totals = Window.partitionBy(F.lit(0))
    return counts.select(
        label_col, "n",
        (F.sum("n").over(totals) / (F.count(F.lit(1)).over(totals) * F.col("n"))).cast("double").alias("weight"),
    )


class SublinearTf(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replace each non-zero count of a sparse vector by ``1 + ln(count)``.

    Runs on the JVM: the vector is unwrapped to its struct form, the values
    are transformed, and the struct is read back as a vector through JSON.
    Zero entries stay absent, so the vector stays sparse.
    """

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        src = F.unwrap_udt(F.col(self.getInputCol()))
        logged = F.struct(
            src["type"].alias("type"), src["size"].alias("size"), src["indices"].alias("indices"),
            F.transform(src["values"], lambda v: F.lit(1.0) + F.log(v)).alias("values"),
        )
        schema = T.StructType([T.StructField("v", VectorUDT())])
        vec = F.from_json(F.to_json(F.struct(logged.alias("v"))), schema)["v"]
        return dataset.withColumn(self.getOutputCol(), vec)


def feature_stages(vocab_idf_rows: list, text_col: str = TEXT, stop_words: list[str] | None = None,
                   features_col: str = "features", max_words: int = 2) -> list:
    """Fitted feature stages from vocabulary rows ``(term, term_index, idf)``."""
    ordered = sorted(vocab_idf_rows, key=lambda r: r["term_index"])
    if not ordered:
        raise ValueError("empty vocabulary: no term passes the document-frequency limits")
    terms = [r["term"] for r in ordered]
    idf = Vectors.dense([float(r["idf"]) for r in ordered])
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="_tf")
    sublinear = SublinearTf(inputCol="_tf", outputCol="_sublinear")
    weighted = ElementwiseProduct(scalingVec=idf, inputCol="_sublinear", outputCol="_tfidf")
    unit = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features_col)
    cleanup = SQLTransformer(statement="SELECT * EXCEPT (terms, _tf, _sublinear, _tfidf) FROM __THIS__")
    return term_stages(text_col, stop_words, max_words) + [counts, sublinear, weighted, unit, cleanup]
