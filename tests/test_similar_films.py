"""Most similar rows equal a comparison of all pairs."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from corpusflow.plans.plots import similar_films, tfidf_vectors
from corpusflow.sources.tables import read_table


def plain(entries, k):
    rows = defaultdict(dict)
    for row_id, term, weight in entries:
        rows[row_id][term] = weight
    out = {}
    for a, own in rows.items():
        scores = [(-round(sum(w * other[t] for t, w in own.items() if t in other), 9), b) for b, other in rows.items() if b != a]
        for rank, (score, b) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            out[a, rank] = (b, -score)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_plots(spark, request, folder):
    tables = request.getfixturevalue(folder)
    wanted = plain(map(tuple, tfidf_vectors(spark, tables).select("movie_id", "term_id", "weight").collect()), 10)
    names = dict(map(tuple, read_table(spark, tables, "films").select("movie_id", "name").collect()))
    found = {(r.movie_id, r.rank): r for r in similar_films(spark, tables).collect()}
    assert found.keys() == wanted.keys() and found
    for key, (_, score) in wanted.items():
        assert abs(found[key].similarity - score) < 2e-9 and found[key].similar_name == names.get(found[key].similar_id)
    same = sum(found[key].similar_id == b for key, (b, _) in wanted.items())
    assert same >= 0.999 * len(wanted)  # sums in another order can round apart
