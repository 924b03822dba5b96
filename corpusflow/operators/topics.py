"""Topic model helpers: count vectors, top terms, softmax and quality scores.

Only bounded model state reaches the driver: the capped vocabulary (a few
thousand terms) and the topic-term matrix (vocabulary x topics).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.operators.lda import TopicModel, topic_mixtures


def vectorizer(vocab_terms: list[str], input_col: str = "tokens", output_col: str = "features") -> CountVectorizerModel:
    """A frozen count vectoriser over ``vocab_terms`` (index = term_id)."""
    return CountVectorizerModel.from_vocabulary(vocab_terms, inputCol=input_col, outputCol=output_col)


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The capped vocabulary as a list ordered by term_id."""
    return [r["term"] for r in vocab.orderBy("term_id").select("term").collect()]


def frozen_lemma_table(lemma_map: DataFrame, vocab: DataFrame) -> DataFrame:
    """(term, lemma): the lemma entries that matter for counting against ``vocab``.

    Only terms whose lemma differs and either the term or its lemma is in the
    vocabulary can change an in-vocabulary count; there are at most four such
    terms per vocabulary term, so the table is bounded by the vocabulary cap.
    Terms whose lemma is outside the vocabulary map to '' (never counted).
    """
    v = vocab.select(F.col("term").alias("_v"))
    changed = lemma_map.where(F.col("term") != F.col("lemma"))
    by_lemma = changed.join(v, changed.lemma == v._v, "left_semi")
    by_term = changed.join(v, changed.term == v._v, "left_semi")
    entries = by_lemma.unionByName(by_term).distinct()
    known = entries.join(v, entries.lemma == v._v, "left").select(
        "term", F.when(F.col("_v").isNotNull(), F.col("lemma")).otherwise(F.lit("")).alias("lemma"))
    return known


def top_terms(model: TopicModel, vocab: DataFrame, k: int = 10) -> DataFrame:
    """(topic, rank, term, weight): the k most probable terms of each topic."""
    shares = model.weights / model.weights.sum(1, keepdims=True)  # topics x vocabulary, bounded by the cap
    rows = [(topic, rank, int(i), float(of_topic[i])) for topic, of_topic in enumerate(shares)
            for rank, i in enumerate(np.argsort(-of_topic, kind="stable")[:k], 1)]
    listed = vocab.sparkSession.createDataFrame(rows, "topic int, rank int, term_id int, weight double")
    return listed.join(F.broadcast(vocab.select("term_id", "term")), "term_id").select("topic", "rank", "term", "weight")


def topic_logits(spark: SparkSession, model: TopicModel, vocab_terms: list[str]) -> DataFrame:
    """(topic, term, logit): natural log of each term's unnormalised topic weight."""
    rows = [(topic, term, float(weight)) for topic, of_topic in enumerate(model.weights)  # bounded by the cap
            for term, weight in zip(vocab_terms, of_topic)]
    df = spark.createDataFrame(rows, "topic int, term string, weight double")
    return df.select("topic", "term", F.log("weight").alias("logit"))


def softmax(logits: DataFrame, group: str = "topic", value: str = "logit", out: str = "probability") -> DataFrame:
    """exp(v - max) / sum(exp(v - max)) within each group; large values do not overflow."""
    w = Window.partitionBy(group)
    shifted = logits.withColumn("_e", F.exp(F.col(value) - F.max(value).over(w)))
    return shifted.withColumn(out, F.col("_e") / F.sum("_e").over(w)).drop("_e")


def uniqueness(terms: DataFrame) -> DataFrame:
    """(topic, uniqueness): mean over a topic's top terms of 1 / (topics listing the term),
    plus topic -1 with the mean over topics."""
    listed = terms.select("topic", "term").distinct()
    c = listed.groupBy("term").agg(F.count(F.lit(1)).alias("c"))
    per_topic = listed.join(c, "term").groupBy("topic").agg(F.avg(1.0 / F.col("c")).alias("uniqueness"))
    return _with_overall(per_topic, "uniqueness")


def _with_overall(per_topic: DataFrame, value: str) -> DataFrame:
    """Per-topic rows plus topic -1 holding the mean of the non-null values,
    from one rollup over the per-topic table (no second evaluation of it)."""
    rolled = per_topic.rollup("topic").agg(F.avg(value).alias(value), F.grouping("topic").alias("_total"))
    return rolled.select(F.when(F.col("_total") == 1, F.lit(-1)).otherwise(F.col("topic")).cast("int").alias("topic"),
                         value)


def with_unit(df: DataFrame, vector_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the vector over its Euclidean norm; a zero vector stays zero.

    The norm gets its own column first, so the per-element division does not
    recompute it for every element.
    """
    norm = F.sqrt(F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    with_norm = df.withColumn("_norm", norm)
    return with_norm.withColumn(out_col, F.transform(vector_col, lambda x: F.when(
        F.col("_norm") > 0, x.cast("double") / F.col("_norm")).otherwise(F.lit(0.0)))).drop("_norm")


def coherence(terms: DataFrame, vectors: DataFrame) -> DataFrame:
    """(topic, coherence): mean cosine over unordered pairs of a topic's distinct
    terms that have vectors (null with fewer than two), plus topic -1 with the
    mean of the non-null values.

    With unit vectors u (zero stays zero), the sum of pairwise cosines is
    (|sum u|^2 - sum |u|^2) / 2, so no pairs are materialised: each topic sums
    its unit vectors component-wise.
    """
    matched = (terms.select("topic", "term").distinct()
               .join(vectors.select(F.col("word").alias("term"), "vector"), "term", "left"))
    # A topic's top terms are bounded by k, so each topic's unit vectors fit in one group.
    grouped = with_unit(matched, "vector", "u").groupBy("topic").agg(F.collect_list("u").alias("us"))
    n = F.size("us")
    total = F.aggregate(F.slice("us", 2, 1 << 20), F.get(F.col("us"), 0),
                        lambda acc, u: F.zip_with(acc, u, lambda a, b: a + b))
    staged = grouped.select("topic", n.alias("n"), "us", total.alias("total"))
    ss = F.aggregate("total", F.lit(0.0), lambda acc, x: acc + x * x)
    norms = F.aggregate("us", F.lit(0.0), lambda acc, u: acc + F.aggregate(u, F.lit(0.0), lambda a, x: a + x * x))
    value = F.when(F.col("n") >= 2, (ss - norms) / (F.col("n") * (F.col("n") - 1)))
    per = staged.select("topic", value.alias("coherence"))
    return _with_overall(per, "coherence")


def mixtures(model: TopicModel, vectors: DataFrame, key: str = "post_id") -> DataFrame:
    """(key, topic_weights) from a fitted model."""
    return topic_mixtures(model, vectors, key)
