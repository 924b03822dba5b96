"""Topic models: the search for mixtures against a plain one, and topics found again in made-up texts."""

import math
import random

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel

from corpusflow.operators import lda


def test_gamma_functions():
    x = np.array([0.01, 0.05, 0.7, 1, 3.5, 40, 12345.6])
    assert np.allclose(lda.log_gamma(x), [math.lgamma(v) for v in x], atol=1e-8)
    near = 1e-4 * x
    assert np.allclose(lda.digamma(x), [(math.lgamma(v + d) - math.lgamma(v - d)) / (2 * d) for v, d in zip(x, near)], rtol=1e-6, atol=1e-6)
    assert np.allclose(lda.trigamma(x), (lda.digamma(x + near) - lda.digamma(x - near)) / (2 * near), rtol=1e-6)


def test_leaps_shorten_the_search_and_keep_its_end(monkeypatch):
    pick, steps = np.random.default_rng(3), []
    words = np.exp(lda.TopicModel(pick.gamma(100, 0.01, (5, 300)), np.full(5, 0.2)).log_terms())[pick.integers(0, 300, (40, 24))]
    counts, prior, plain_digamma = pick.integers(1, 4, (40, 24)).astype(float), np.full(5, 0.2), lda.digamma
    monkeypatch.setattr(lda, "digamma", lambda x: steps.append(len(x)) or plain_digamma(x))
    found = lda._topic_counts(words, counts, prior)
    leapt = sum(steps)
    alone = np.concatenate([lda._topic_counts(words[i:i + 1], counts[i:i + 1], prior) for i in range(40)])
    assert np.array_equal(found, alone)
    theta = np.exp(plain_digamma(found))
    share = counts / np.einsum("dwk,dk->dw", words, theta)
    assert np.abs(prior + theta * np.einsum("dw,dwk->dk", share, words) - found).mean(1).max() <= lda.SETTLED
    steps.clear()
    monkeypatch.setattr(lda, "LEAPS", 0)
    lda._topic_counts(words, counts, prior)
    assert 2 * leapt < sum(steps)


def test_topics_of_made_up_texts_are_found(spark):
    pick, groups = random.Random(1), [[f"{name}{i}" for i in range(8)] for name in ("tea", "sea", "law")]  # made-up words
    rows = [(i, [pick.choice(groups[i % 3]) for _ in range(30)]) for i in range(300)] + [(300, []), (301, ["unknown"])]
    vectors = CountVectorizerModel.from_vocabulary([w for g in groups for w in g], "tokens", "features").transform(
        spark.createDataFrame(rows, "doc_id long, tokens array<string>"))
    docs = lda.deal_documents(vectors)
    assert docs.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    # One start can end with two groups in one topic, so the best of four counts; every pass reads all texts, however they are dealt.
    fits = [lda.fit_topics(docs, 24, 3, passes=20, share=1.0, seed=seed) for seed in range(4)]
    model = min(fits, key=lambda fit: lda.log_perplexity(fit, vectors))
    docs.unpersist()
    mixed = {r["doc_id"]: r["topic_weights"] for r in lda.topic_mixtures(model, vectors, "doc_id").collect()}
    assert len(mixed) == 302 and mixed[300] == mixed[301] == [0.0] * 3
    main = [int(np.argmax(mixed[i])) for i in range(300)]
    assert len(set(main[:3])) == 3 and main == main[:3] * 100
    assert all(abs(sum(mixed[i]) - 1) < 1e-9 for i in range(300))
    even = lda.TopicModel(np.ones((3, 24)), np.full(3, 1 / 3))
    assert lda.log_perplexity(model, vectors) < lda.log_perplexity(even, vectors)


def test_bound_equals_that_of_mllib(spark):
    pick = random.Random(4)
    rows = [(i, [pick.choice("abcdefghij") for _ in range(12)]) for i in range(40)]
    vectors = CountVectorizerModel.from_vocabulary(list("abcdefghij"), "tokens", "features").transform(
        spark.createDataFrame(rows, "doc_id long, tokens array<string>"))
    theirs = LDA(k=3, optimizer="online", maxIter=3, subsamplingRate=1.0, seed=5).fit(vectors)
    ours = lda.TopicModel(theirs.topicsMatrix().toArray().T, theirs.estimatedDocConcentration().toArray())
    assert abs(lda.log_perplexity(ours, vectors) - theirs.logPerplexity(vectors)) < 0.01
