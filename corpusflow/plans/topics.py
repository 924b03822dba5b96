"""Topic jobs on newsgroup posts: fit, validate, infer, inspect and score topics.

The model is an online LDA over count vectors of the capped train vocabulary.
A fitted run stores everything needed to reuse the model in a later job or a
stream: the model, the vocabulary and the small lemma map that matters for
counting against that vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import models
from corpusflow.functions import text as tx
from corpusflow.operators import lemmas
from corpusflow.operators import topics as tp
from corpusflow.operators.lda import TopicModel, deal_documents, fit_topics, log_perplexity
from corpusflow.plans import posts as ps
from corpusflow.session import materialize, run_dir
from corpusflow.sources.tables import read_table

N_TOPICS = 20
SEED = 324
MODEL = "post_topic_weights"  # kind of the stored versions


@dataclass
class TopicRun:
    """A fitted topic model with its inputs, all stored under ``path``."""
    path: str
    vocab: DataFrame          # (term, term_id, tf, df)
    vectors: DataFrame        # (post_id, split, features) of posts kept in the matrix
    model: TopicModel


def fit_train_topics(vocab: DataFrame, vectors: DataFrame, ks: tuple[int, ...] = (N_TOPICS,)) -> list[TopicModel]:
    """A model of the train posts for each number of topics in ``ks``."""
    n_terms, train = vocab.count(), deal_documents(vectors.where(F.col("split") == "train"))
    fitted = [fit_topics(train, n_terms, k, seed=SEED) for k in ks]
    train.unpersist()
    return fitted


def prepare_topic_inputs(spark: SparkSession, tables: str, out_dir: str):
    """Write the vocabulary, the frozen lemma map, the matrix and the count vectors."""
    tokens, vocab, matrix, lemma_map = ps.post_matrix(spark, tables, out_dir)
    ps.write_vocabulary(vocab, f"{out_dir}/vocabulary")
    matrix = materialize(matrix, f"{out_dir}/matrix")
    tp.frozen_lemma_table(lemma_map, vocab).write.parquet(f"{out_dir}/lemma_map")
    kept = matrix.select("post_id").distinct()
    docs = tokens.join(kept, "post_id", "left_semi")
    vectors = tp.vectorizer(tp.vocabulary_terms(vocab)).transform(docs).select("post_id", "split", "features")
    vectors.write.parquet(f"{out_dir}/vectors")
    return vocab, spark.read.parquet(f"{out_dir}/vectors")


def fit_topic_model(spark: SparkSession, tables: str, out_dir: str | None = None, k: int = N_TOPICS) -> TopicRun:
    """Fit LDA with k topics on train posts, save it and the document-topic table.

    Without ``out_dir`` the fit becomes a new version in the model store.
    """
    stored = out_dir is None
    basis = models.fingerprint(read_table(spark, tables, "posts")) if stored else ""
    out_dir = out_dir or models.new_version(spark, MODEL, tables)
    vocab, vectors = prepare_topic_inputs(spark, tables, out_dir)
    model, = fit_train_topics(vocab, vectors, (k,))
    model.save(spark, f"{out_dir}/topics")
    doc_topics(model, vectors.where(F.col("split") == "train")).write.parquet(f"{out_dir}/doc_topics")
    if stored:
        models.mark_complete(spark, out_dir, basis)
    return TopicRun(out_dir, vocab, vectors, model)


def load_topic_run(spark: SparkSession, path: str) -> TopicRun:
    """A fitted run stored under ``path``."""
    return TopicRun(path, spark.read.parquet(f"{path}/vocabulary_table"), spark.read.parquet(f"{path}/vectors"),
                    TopicModel.load(spark, f"{path}/topics"))


def topic_run(spark: SparkSession, tables: str) -> TopicRun:
    """The stored topic model of the posts of ``tables`` as they are now; one is fitted if there is none."""
    path = models.latest_version(spark, MODEL, tables, models.fingerprint(read_table(spark, tables, "posts")))
    return load_topic_run(spark, path) if path else fit_topic_model(spark, tables)


def current_vectors(spark: SparkSession, tables: str, run: TopicRun, min_known: int = 25) -> DataFrame:
    """(post_id, split, features) of the posts as they are now, counted against the run's frozen vocabulary.

    Posts with ``min_known`` or fewer known tokens are left out; by default as when the model was fitted.
    """
    words = ps.post_tokens_before_lemmas(spark, tables)
    tokens = lemmas.map_tokens(words, "post_id", spark.read.parquet(f"{run.path}/lemma_map"), stored=True)
    vectors = tp.vectorizer(tp.vocabulary_terms(run.vocab)).transform(tokens)
    known = F.aggregate(vector_to_array("features"), F.lit(0.0), lambda total, n: total + n)
    return vectors.where(known > min_known).select("post_id", tx.split_of("post_id").alias("split"), "features")


def doc_topics(model: TopicModel, vectors: DataFrame, cutoff: float = 0.01) -> DataFrame:
    """(post_id, topic, proportion) for shares at or above ``cutoff``."""
    mix = tp.mixtures(model, vectors)
    return (mix.select("post_id", F.posexplode("topic_weights").alias("topic", "proportion"))
            .where(F.col("proportion") >= cutoff)
            .select("post_id", F.col("topic").cast("int"), "proportion"))


def post_topic_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """The whole topic job: (topic, rank, term, weight) for the 10 top terms of 20 topics."""
    run = fit_topic_model(spark, tables)
    return tp.top_terms(run.model, run.vocab, 10)


def fit_post_topics_validated(spark: SparkSession, tables: str, grid=(10, 20, 30),
                              out_dir: str | None = None) -> DataFrame:
    """Fit one LDA per topic count on train posts, score validation log perplexity,
    keep (and save) the lowest."""
    out_dir = out_dir or run_dir(spark, "post_topics_validated")
    grid = tuple(sorted(set(grid) | {N_TOPICS}))
    vocab, vectors = prepare_topic_inputs(spark, tables, out_dir)
    fitted = fit_train_topics(vocab, vectors, grid)
    validation = vectors.where(F.col("split") == "validation")
    scores = [(i, k, log_perplexity(model, validation)) for i, (k, model) in enumerate(zip(grid, fitted))]
    best = min(scores, key=lambda s: (s[2], s[0]))
    fitted[best[0]].save(spark, f"{out_dir}/chosen_model")
    rows = [(i, k, p, i == best[0]) for i, k, p in scores]
    return spark.createDataFrame(rows, "candidate int, n_topics int, validation_log_perplexity double, chosen boolean")


def post_doc_topics(spark: SparkSession, tables: str, cutoff: float = 0.01) -> DataFrame:
    """Topic shares of each training post at or above ``cutoff``."""
    run = topic_run(spark, tables)
    return doc_topics(run.model, current_vectors(spark, tables, run).where(F.col("split") == "train"), cutoff)


def infer_post_topics(spark: SparkSession, tables: str) -> DataFrame:
    """(post_id, topic_weights) of held-out test posts with the saved model."""
    run = topic_run(spark, tables)
    return tp.mixtures(run.model, current_vectors(spark, tables, run).where(F.col("split") == "test"))


def stored_top_terms(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """(topic, rank, term, weight) of the stored topic model."""
    run = topic_run(spark, tables)
    return tp.top_terms(run.model, run.vocab, k)


def topic_term_lists(spark: SparkSession, tables: str) -> DataFrame:
    """(topic, terms): each topic's top terms in rank order."""
    terms = stored_top_terms(spark, tables)
    return (terms.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("s"))
            .select("topic", F.col("s.term").alias("terms")))


def pivot_doc_topics(spark: SparkSession, tables: str, post_ids: list[int] | None = None,
                     n_default: int = 5) -> DataFrame:
    """Topic proportions with one column per chosen post (``post_<id>``), gaps null.

    By default the chosen posts are the ``n_default`` posts with the smallest ids.  The pivot values are given, so the column set is bounded.
    """
    run = topic_run(spark, tables)
    shares = doc_topics(run.model, current_vectors(spark, tables, run, min_known=0))
    if post_ids is None:
        post_ids = [r["post_id"] for r in shares.select("post_id").distinct().orderBy("post_id")
                    .limit(n_default).collect()]
    names = [f"post_{p}" for p in post_ids]
    chosen = shares.where(F.col("post_id").isin(post_ids)).withColumn(
        "doc", F.concat(F.lit("post_"), F.col("post_id").cast("string")))
    topics = spark.range(len(run.model.weights)).select(F.col("id").cast("int").alias("topic"))
    wide = chosen.groupBy("topic").pivot("doc", names).avg("proportion")
    return topics.join(wide, "topic", "left").select("topic", *names)


def label_topics(spark: SparkSession, tables: str, names: dict[int, str] | None = None) -> DataFrame:
    """(post_id, topic, topic_name, weight): the mixture by topic name of each post with a known word.

    Names default to the topic's three top terms joined by '/'.
    """
    run = topic_run(spark, tables)
    terms = tp.top_terms(run.model, run.vocab, 3)
    if names:
        labels = spark.createDataFrame(sorted(names.items()), "topic int, topic_name string")
    else:
        labels = (terms.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("s"))
                  .select("topic", F.array_join("s.term", "/").alias("topic_name")))
    mix = tp.mixtures(run.model, current_vectors(spark, tables, run, min_known=0))
    long = mix.select("post_id", F.posexplode("topic_weights").alias("topic", "weight"))
    return (long.withColumn("topic", F.col("topic").cast("int"))
            .join(F.broadcast(labels), "topic", "left").select("post_id", "topic", "topic_name", "weight"))


def newsgroup_topic_profile(spark: SparkSession, tables: str) -> DataFrame:
    """(newsgroup, topic, n_posts, mean_share): what each newsgroup talks about, every post weighing the same."""
    run = topic_run(spark, tables)
    groups = read_table(spark, tables, "posts").select("post_id", "newsgroup")
    mixed = tp.mixtures(run.model, current_vectors(spark, tables, run)).join(groups, "post_id")
    return (mixed.select("newsgroup", F.posexplode("topic_weights").alias("topic", "share"))
            .groupBy("newsgroup", F.col("topic").cast("int").alias("topic"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("share").alias("mean_share")))


def topic_word_softmax(spark: SparkSession, tables: str) -> DataFrame:
    """(topic, term, probability): softmax over the vocabulary of each topic's log weights."""
    run = topic_run(spark, tables)
    logits = tp.topic_logits(spark, run.model, tp.vocabulary_terms(run.vocab))
    return tp.softmax(logits).select("topic", "term", "probability")


def topic_uniqueness(spark: SparkSession, tables: str) -> DataFrame:
    """(topic, uniqueness) of the top 10 terms, plus topic -1 for the mean."""
    return tp.uniqueness(stored_top_terms(spark, tables))


def topic_coherence(spark: SparkSession, tables: str) -> DataFrame:
    """(topic, coherence): mean pairwise cosine of the top terms' word vectors, plus topic -1."""
    return tp.coherence(stored_top_terms(spark, tables), read_table(spark, tables, "word_vectors"))


def save_load_topic_model(spark: SparkSession, tables: str) -> DataFrame:
    """Infer test posts with a model as fitted, and again with everything reloaded in a new session."""
    path = run_dir(spark, "saved_topics")
    vocab, vectors = prepare_topic_inputs(spark, tables, path)
    model, = fit_train_topics(vocab, vectors)
    model.save(spark, f"{path}/topics")
    fitted = tp.mixtures(model, vectors.where(F.col("split") == "test")).withColumnRenamed(
        "topic_weights", "weights_saved")
    again = load_topic_run(spark.newSession(), path)
    test = current_vectors(spark.newSession(), tables, again).where(F.col("split") == "test")
    tp.mixtures(again.model, test).write.parquet(f"{path}/reloaded_mixtures")
    reloaded = spark.read.parquet(f"{path}/reloaded_mixtures").withColumnRenamed("topic_weights", "weights_reloaded")
    return fitted.join(reloaded, "post_id")
