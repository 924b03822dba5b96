"""Merged events, classifier metrics, selected facets, and topic models tied to their posts."""

from __future__ import annotations

from math import log

import pytest
from pyspark.sql import functions as F

from corpusflow.operators.extract import merge_events
from corpusflow.plans import search, topics
from corpusflow.plans.reviews import negative_class_metrics
from corpusflow.sources.tables import SCHEMAS, read_table


def test_triggers_of_one_deal_make_one_event(spark):
    def event(at, kind, *arguments):
        return ([(at, at + 3, 1.0, f"t{at}", kind, 1.0)], [(index, role, score) for index, role, score in arguments])
    # Made-up events: 50 and 10 share a party through 30; 70 is another deal, 80 another type, 90 and 95 have no arguments.
    events = [event(50, "M", (1, "A", 0.5), (2, "B", 0.9)), event(10, "M", (3, "A", 0.7)), event(30, "M", (3, "A", 0.9), (1, "A", 0.8)),
              event(70, "M", (7, "A", 0.9)), event(80, "N", (1, "A", 0.5)), event(90, "M"), event(95, "M")]
    table = spark.createDataFrame([(1, "f", 0, [], events), (2, "f", 1, [], []), (3, "f", 2, None, None)], SCHEMAS["release_annotations"])
    found = {r.release_id: r.events for r in table.select("release_id", merge_events(F.col("events")).alias("events")).collect()}
    assert [[t.begin_offset for t in e.triggers] for e in found[1]] == [[10, 30, 50], [70], [80], [90], [95]]
    assert {tuple(a) for a in found[1][0].arguments} == {(3, "A", 0.9), (1, "A", 0.8), (2, "B", 0.9)}
    assert found[2] == [] and found[3] is None


def test_metrics_of_fixed_scores(spark):
    rows = [("a", 0, 0.9), ("a", 0, 0.2), ("a", 1, 0.5), ("a", 1, 0.1), ("a", 1, 0.0), ("b", 1, 1.0), ("c", 1, 0.3)]
    found = {r.split: r for r in negative_class_metrics(spark.createDataFrame(rows, "split string, is_positive int, p_negative double"), 2.0).collect()}
    a, b, c = found["a"], found["b"], found["c"]
    assert (a.n_rows, a.n_negative, a.accuracy, a.precision, a.recall) == (5, 2, 0.6, 0.5, 0.5)
    assert a.log_loss == pytest.approx(-(log(0.9) + log(0.2) + log(0.5) + log(0.9)) / 5) and a.f_beta == pytest.approx(0.5)
    assert b.log_loss == pytest.approx(-log(1e-15)) and (b.precision, b.recall, b.f_beta) == (0.0, None, None)
    assert (c.precision, c.recall, c.f_beta, c.accuracy) == (None, None, None, 1.0)


def test_facets_follow_the_selection(spark, sf001):
    docs = [r.asDict() for r in search.search_docs(spark, sf001).collect()]
    chosen = search.facet_top_terms(spark, sf001).where("facet = 'locations' and rank = 1").first().text
    matching = [doc for doc in docs if chosen in doc["locations"]]
    found = search.facet_counts_selected(spark, sf001).collect()
    assert {r.n_matching for r in found} == {len(matching)}
    for facet in search.FACETS:
        counts = {}
        for doc in matching:
            for text in set(doc[facet]) - {None}:
                counts[text] = counts.get(text, 0) + 1
        expected = sorted(counts.items(), key=lambda item: (-item[1], item[0].encode()))[:25]
        assert [(r.text, r.n_docs) for r in sorted(found, key=lambda r: r.rank) if r.facet == facet] == expected
    every = search.facet_counts_selected(spark, sf001, []).drop("n_matching")
    top = search.facet_top_terms(spark, sf001)
    assert every.exceptAll(top).count() == 0 and top.exceptAll(every).count() == 0


def test_topic_models_follow_their_posts(spark, sf001, tmp_path):
    posts, tables = read_table(spark, sf001, "posts"), str(tmp_path / "tables")
    posts.where("post_id % 2 = 0").write.parquet(f"{tables}/posts.parquet")
    first = topics.topic_term_lists(spark, tables).collect()
    path = topics.topic_run(spark, tables).path
    assert topics.topic_run(spark, tables).path == path
    posts.where("post_id % 2 = 1").write.mode("append").parquet(f"{tables}/posts.parquet")
    assert topics.topic_run(spark, tables).path != path
    assert topics.topic_term_lists(spark, tables).collect() != first
    profile = topics.newsgroup_topic_profile(spark, tables).collect()
    kept = topics.current_vectors(spark, tables, topics.topic_run(spark, tables)).join(posts, "post_id").groupBy("newsgroup").count()
    sizes = {r.newsgroup: r["count"] for r in kept.collect()}
    assert len(profile) == 20 * len(sizes) and all(r.n_posts == sizes[r.newsgroup] for r in profile)
    for group in sizes:
        assert sum(r.mean_share for r in profile if r.newsgroup == group) == pytest.approx(1)
