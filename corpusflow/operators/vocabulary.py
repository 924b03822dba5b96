"""Vocabularies and document-term matrices as long tables.

A document-term matrix is ``(doc, term_id, value)``; sparse ML vectors are
built only where an MLlib estimator needs them.  Per-document counts come from
one ``groupBy(doc, term)``, whose map-side partial aggregation collapses a
document's repeats before the shuffle.  When the documents arrive hash
partitioned by their key (as after de-duplication), the count, norm and
weighting steps below need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.operators.joins import join_terms
from corpusflow.operators.lemmas import explode_tokens
from corpusflow.operators.ranking import sequential_index


def term_counts(docs: DataFrame, key: str, tokens_col: str = "tokens") -> DataFrame:
    """(key, term, count): occurrences of each term in each document."""
    return (explode_tokens(docs, tokens_col, (key,))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def _threshold(value, n_docs: int):
    """A document-frequency bound given as a count (int) or a share (float)."""
    if isinstance(value, float):
        return F.lit(value * n_docs)
    return F.lit(value)


def fit_vocabulary(docs: DataFrame, key: str, tokens_col: str = "tokens", *, max_df=None, min_df=None,
                   max_features: int | None = None, counts: DataFrame | None = None) -> DataFrame:
    """(term, term_id, tf, df) over the documents of ``docs``.

    Terms are kept when ``min_df <= df <= max_df`` (counts, or shares of all
    documents including empty ones), then the ``max_features`` with the highest
    ``tf`` (ties by term).  ``term_id`` numbers kept terms from 0 in ascending
    code-point order.
    """
    counts = counts if counts is not None else term_counts(docs, key, tokens_col)
    stats = counts.groupBy("term").agg(F.sum("count").alias("tf"), F.count(F.lit(1)).alias("df"))
    if max_df is not None or min_df is not None:
        n_docs = docs.count()
        if max_df is not None:
            stats = stats.where(F.col("df") <= _threshold(max_df, n_docs))
        if min_df is not None:
            stats = stats.where(F.col("df") >= _threshold(min_df, n_docs))
    if max_features is not None:
        # A bounded top-k: per-partition top lists merged in one task.
        capped = stats.orderBy(F.desc("tf"), F.asc("term")).limit(max_features)
        return capped.select(
            "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"), "tf", "df")
    indexed = sequential_index(stats, ["term"], "term_id")
    return indexed.select("term", F.col("term_id").cast("int"), "tf", "df")


def bag_of_words(counts: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """(key, term_id, term, count) for the vocabulary terms of each document."""
    return join_terms(counts, vocabulary.select("term", "term_id"), "term", key).select(key, "term_id", "term", "count")


def idf_table(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """(term, term_id, idf) with the smoothed idf ln((N + 1) / (df + 1)) + 1."""
    return vocabulary.select("term", "term_id",
                             (F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1)) + 1).alias("idf"))


def l2_normalise(df: DataFrame, key: str, value_col: str, out_col: str = "weight") -> DataFrame:
    """Divide ``value_col`` by the Euclidean norm of its document's values."""
    norm = F.sqrt(F.sum(F.col(value_col) * F.col(value_col)).over(Window.partitionBy(key)))
    return df.withColumn(out_col, F.col(value_col) / norm)


def tf_weights(bow: DataFrame, key: str) -> DataFrame:
    """(key, term_id, weight): counts over their Euclidean norm per document."""
    return l2_normalise(bow.withColumn("_v", F.col("count").cast("double")), key, "_v").select(key, "term_id", "weight")


def tfidf_weights(bow: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """(key, term_id, count, weight): count * idf, normalised to unit length per document."""
    raw = join_terms(bow, idf.select("term_id", "idf"), "term_id", key).withColumn("_raw", F.col("count") * F.col("idf"))
    return l2_normalise(raw, key, "_raw").select(key, "term_id", "count", "weight")
