"""Topic inference for arriving posts with a saved topic model.

Each micro-batch runs the same batch code as a one-off inference: posts are
decoded, cleaned, mapped through the saved lemma entries (a join with a table
bounded by the vocabulary cap), counted against the frozen vocabulary and
passed through the saved LDA model.  Results are written under
``batch=<micro-batch id>`` with dynamic partition overwrite, so a micro-batch
that Spark replays after a failure replaces its own rows and nothing repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import lemmas
from corpusflow.operators import topics as tp
from corpusflow.operators.lda import TopicModel
from corpusflow.plans import posts as ps
from corpusflow.sources.tables import read_stream_table


def saved_topic_featurizer(spark: SparkSession, model_dir: str):
    """A function from raw posts to (post_id, topic_weights) with the saved
    model, vocabulary and lemma entries of a topic run in ``model_dir``."""
    vocab = spark.read.parquet(f"{model_dir}/vocabulary_table")
    vectorizer = tp.vectorizer(tp.vocabulary_terms(vocab))  # bounded by the vocabulary cap
    lemma_table = spark.read.parquet(f"{model_dir}/lemma_map")
    model = TopicModel.load(spark, f"{model_dir}/topics")

    def infer(posts: DataFrame) -> DataFrame:
        decoded = ps.decode_posts(posts)
        body = decoded.select("post_id", ps.post_body(F.col("text")).alias("body"))
        words = body.select("post_id", ps.topic_tokens_before_lemmas(F.col("body")).alias("tokens"))
        tokens = lemmas.map_tokens(words, "post_id", lemma_table, stored=True)
        return tp.mixtures(model, vectorizer.transform(tokens))
    return infer


def run_topic_inference(spark: SparkSession, source: str, model_dir: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Infer every post file now in ``source`` into ``table`` and stop (restartable)."""
    infer = saved_topic_featurizer(spark, model_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        (infer(batch).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))

    stream = read_stream_table(spark, source, "posts", max_files)
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def inferred_topics(spark: SparkSession, table: str) -> DataFrame:
    """(post_id, topic_weights) written by the stream."""
    return spark.read.parquet(table).select("post_id", "topic_weights")
