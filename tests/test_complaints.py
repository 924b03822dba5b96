"""Words that set negative reviews apart equal a plain count over the cleaned texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import pytest

from corpusflow.plans.complaints import product_complaint_terms, telling_terms
from corpusflow.plans.reviews import clean_reviews, ingest_reviews


def plain(reviews, texts, k=10):
    sizes, counts, everywhere = Counter(), defaultdict(Counter), Counter()
    for row in reviews:
        if row.is_positive == 0:
            words = set(texts[row.review_id].split())
            sizes[row.product_id] += 1
            counts[row.product_id].update(words)
            everywhere.update(words)
    total, out = sum(sizes.values()), {}
    for product, found in counts.items():
        scored = []
        for term, a in found.items():
            b, c = sizes[product] - a, everywhere[term] - a
            d = total - a - b - c
            if a * (c + d) > c * (a + b):
                score = 2 * sum(n * log(n * total / (row * column)) for n, row, column in (
                    (a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)) if n)
                scored.append((-round(score, 9), term, a, a + b))
        for rank, (score, term, a, n) in enumerate(sorted(scored)[:k], 1):
            out[product, rank] = (term, a, n, -score)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_reviews(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = {row.review_id: row.clean_text for row in clean_reviews(spark, tables).collect()}
    wanted = plain(ingest_reviews(spark, tables).collect(), texts)
    found = {(r.product_id, r.rank): (r.term, r.n_with, r.n_negative, r.score) for r in product_complaint_terms(spark, tables).collect()}
    assert found.keys() == wanted.keys() and found
    for key, (term, a, n, score) in wanted.items():
        assert found[key][1:3] == (a, n) and abs(found[key][3] - score) < 2e-9
        # Equal scores may be rounded apart by one digit, which swaps neighbours.
        assert found[key][0] == term or any(abs(wanted[other][3] - score) < 2e-9 for other in wanted if other != key and other[0] == key[0]) or key[1] == 10


def test_a_single_group_has_nothing_to_be_set_apart_from(spark):
    counts = spark.createDataFrame([(1, "slow", 2)], "g long, term string, n_with long")
    sizes = spark.createDataFrame([(1, 3)], "g long, n_docs long")
    assert telling_terms(counts, sizes, "g").count() == 0
    assert telling_terms(counts.limit(0), sizes.limit(0), "g").count() == 0
    two = telling_terms(counts, sizes.union(spark.createDataFrame([(2, 4)], sizes.schema)), "g").collect()
    assert [(r.g, r.rank, r.term, r.n_with, r.n_docs) for r in two] == [(1, 1, "slow", 2, 3)]
