"""Latent Dirichlet allocation by online variational Bayes, many documents at a time.

Each pass draws a share of the documents.  Tasks find their topic mixtures with
the topics held fixed, Spark sums what each word adds to each topic, and the
topics move towards those sums.  Documents of similar length are worked on
together, as stacked matrices.  Only the topics by terms, a bounded table, are
gathered and sent out again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SETTLED = 1e-3        # mean change of a document's topic counts that ends its search
LEAPS = 200           # leaps of a search; it goes on in plain steps, which always settle
WORDS_AT_ONCE = 16384  # distinct words of the documents stacked together, about 2.5 MB for 20 topics
DOCS_A_TASK = 50_000  # documents that one task keeps in memory and reads in each pass
DELAY, DECAY = 1024, 0.51  # pass i moves the topics by (DELAY + i) ** -DECAY of the way


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log gamma function, for positive numbers."""
    y, u = x + 6, x * (x + 5)
    r = 1 / (y * y)
    tail = r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240)))
    return np.log(y) - 0.5 / y - tail - (2 * x + 5) * (1 / u + 1 / (u + 4) + 1 / (u + 6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of :func:`digamma`."""
    y = x + 6
    r = 1 / (y * y)
    return 1 / y + r / 2 + r / y * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30))) + sum(1 / (x + i) ** 2 for i in range(6))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The natural log of the gamma function, for positive numbers."""
    y, u = x + 6, x * (x + 5)
    r = 1 / (y * y)
    tail = (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + tail - np.log(u) - np.log((u + 4) * (u + 6))


@dataclass
class TopicModel:
    """``weights`` holds each topic's weight of each term (topics x terms), ``prior`` each topic's share before any word."""
    weights: np.ndarray
    prior: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, float(p), w.tolist()) for i, (p, w) in enumerate(zip(self.prior, self.weights))]
        spark.createDataFrame(rows, "topic int, prior double, weights array<double>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        rows = spark.read.parquet(path).orderBy("topic").collect()  # one row a topic
        return cls(np.array([r["weights"] for r in rows]), np.array([r["prior"] for r in rows]))

    def log_terms(self) -> np.ndarray:
        """The expected log probability of each term in each topic (terms x topics)."""
        return (digamma(self.weights) - digamma(self.weights.sum(1, keepdims=True))).T


def word_counts(vectors: DataFrame, *keys: str, features: str = "features") -> DataFrame:
    """(*keys, ids, counts): the term ids and counts of sparse count vectors."""
    parts = F.unwrap_udt(F.col(features))
    return vectors.select(*keys, parts["indices"].alias("ids"), parts["values"].alias("counts"))


def _stacks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of similar length: their rows in the batch, and their term ids and counts, padded with counts of 0."""
    ids, counts = (batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("ids", "counts"))
    sizes = batch.column("ids").value_lengths().to_numpy(zero_copy_only=False)
    starts, order = np.cumsum(sizes) - sizes, np.argsort(-sizes, kind="stable")
    order = order[:np.count_nonzero(sizes)]
    while len(order):
        longest = -(-sizes[order[0]] // 8) * 8  # whole blocks of 8 are summed alike, however many follow
        rows, order = np.split(order, [max(1, WORDS_AT_ONCE // longest)])
        places = np.arange(longest)
        used = places < sizes[rows, None]
        at = np.where(used, starts[rows, None] + places, 0)
        yield rows, np.where(used, ids[at], 0), np.where(used, counts[at], 0.0)


def _topic_counts(words: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How many words of each document belong to each topic, plus the prior (documents x topics).

    ``words`` holds the topics' probabilities of each document's words.  The
    plain search nears its end in ever smaller steps; two of them tell how far
    to leap along their way (squared extrapolation).  A document ends once a
    plain step hardly moves it, and its result does not depend on the
    documents beside it.
    """
    def step(now: np.ndarray) -> np.ndarray:
        theta = np.exp(digamma(now))
        share = counts / (np.matmul(words, theta[:, :, None])[:, :, 0] + 1e-100)
        return prior + theta * np.matmul(share[:, None, :], words)[:, 0]

    found = np.ones((len(words), len(prior)))
    rows, now, settled, leaps = np.arange(len(words)), found.copy(), np.zeros(len(words), bool), 0
    while len(rows):
        one = step(now)
        first = one - now
        ends = ~settled & (np.abs(first).mean(1) <= SETTLED)
        found[rows[ends]] = one[ends]
        settled |= ends
        if 4 * np.count_nonzero(settled) >= len(rows):
            left = ~settled
            rows, one, now, first, words, counts = (x[left] for x in (rows, one, now, first, words, counts))
            settled = settled[left]
        two = step(one)
        if leaps < LEAPS:
            bend = two - one - first
            far = np.maximum(1, np.sqrt((first ** 2).sum(1) / ((bend ** 2).sum(1) + 1e-100)))[:, None]
            leap = now + 2 * far * first + far ** 2 * bend
            two = np.where(leap > prior, leap, two)
        now, leaps = two, leaps + 1
    return found


def topic_mixtures(model: TopicModel, vectors: DataFrame, key: str) -> DataFrame:
    """(key, topic_weights): each document's shares of the topics; all 0 without a known word."""
    terms, prior = np.exp(model.log_terms()), model.prior

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = np.zeros((batch.num_rows, len(prior)))
            for rows, ids, counts in _stacks(batch):
                found = _topic_counts(terms[ids], counts, prior)
                shares[rows] = found / found.sum(1, keepdims=True)
            ends = pa.array(np.arange(batch.num_rows + 1) * len(prior), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, shares.ravel())], [key, "topic_weights"])

    schema = T.StructType([vectors.schema[key], T.StructField("topic_weights", T.ArrayType(T.DoubleType()))])
    return word_counts(vectors, key).mapInArrow(mix, schema)


def _pass_sums(docs: DataFrame, model: TopicModel) -> tuple[np.ndarray, np.ndarray, float]:
    """What the words add to each topic (topics x terms), the sum of the expected log shares, and the number of documents."""
    terms, prior = np.exp(model.log_terms()), model.prior
    size, k = terms.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, logs, n = np.zeros((k, size)), np.zeros(k), 0
        for batch in batches:
            for rows, ids, counts in _stacks(batch):
                words = terms[ids]
                found = _topic_counts(words, counts, prior)
                log_shares = digamma(found) - digamma(found.sum(1, keepdims=True))
                theta = np.exp(log_shares)
                share = counts / (np.matmul(words, theta[:, :, None])[:, :, 0] + 1e-100)
                for topic in range(k):
                    sums[topic] += np.bincount(ids.ravel(), (share * theta[:, topic, None]).ravel(), size)
                logs, n = logs + log_shares.sum(0), n + len(rows)
        values = np.concatenate([(sums * terms.T).ravel(), logs, [n]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "value"])

    summed = docs.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    values = np.zeros(k * size + k + 1)
    values[summed["place"]] = summed["value"]
    return values[:k * size].reshape(k, size), values[k * size:-1], values[-1]


def _moved_prior(prior: np.ndarray, log_shares: np.ndarray, n: float, step: float) -> np.ndarray:
    """The prior after part of a Newton step towards the mean expected log shares of ``n`` documents."""
    slope = n * (digamma(prior.sum()) - digamma(prior)) + log_shares
    bend = -n * trigamma(prior)
    common = (slope / bend).sum() / (1 / (n * trigamma(prior.sum())) + (1 / bend).sum())
    moved = prior - step * (slope - common) / bend
    return moved if (moved > 0).all() else prior


def deal_documents(vectors: DataFrame) -> DataFrame:
    """(ids, counts) of all documents, kept in memory and dealt evenly to tasks; unpersist it after the fits."""
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // DOCS_A_TASK))
    return word_counts(vectors).repartition(tasks).cache()


def fit_topics(docs: DataFrame, n_terms: int, k: int, passes: int = 15, share: float = 0.5, seed: int = 0) -> TopicModel:
    """Fit ``k`` topics to the documents of :func:`deal_documents`, drawing a ``share`` of them in each pass."""
    total = docs.count()
    model = TopicModel(np.random.default_rng(seed).gamma(100, 0.01, (k, n_terms)), np.full(k, 1 / k))
    for i in range(1, passes + 1):
        sums, log_shares, n = _pass_sums(docs.sample(share, seed + i), model)
        if n:
            step = (DELAY + i) ** -DECAY
            weights = (1 - step) * model.weights + step * (sums * total / n + 1 / k)
            model = TopicModel(weights, _moved_prior(model.prior, log_shares, n, step))
    return model


def log_perplexity(model: TopicModel, vectors: DataFrame) -> float:
    """The upper bound on the negative log likelihood of the documents, per word; the lower, the better the fit."""
    log_terms, prior = model.log_terms(), model.prior
    terms = np.exp(log_terms)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0.0
        for batch in batches:
            for _, ids, counts in _stacks(batch):
                found = _topic_counts(terms[ids], counts, prior)
                logs = digamma(found) - digamma(found.sum(1, keepdims=True))
                total += (counts * np.log(np.matmul(terms[ids], np.exp(logs)[:, :, None])[:, :, 0] + 1e-300)).sum()
                total += ((prior - found) * logs + log_gamma(found) - log_gamma(prior)).sum()
                total += (log_gamma(prior.sum()) - log_gamma(found.sum(1))).sum()
                n += counts.sum()
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([n])], ["bound", "words"])

    row = word_counts(vectors).mapInArrow(bound, "bound double, words double").agg(F.sum("bound"), F.sum("words")).first()
    weights, even = model.weights, 1 / len(prior)
    topics = ((even - weights) * log_terms.T + log_gamma(weights) - log_gamma(np.float64(even))).sum()
    topics += (log_gamma(np.float64(even * weights.shape[1])) - log_gamma(weights.sum(1))).sum()
    return float(-((row[0] or 0.0) + topics) / row[1]) if row[1] else float("nan")
