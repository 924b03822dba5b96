"""The entity network and the dealing out of negative reviews, against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from corpusflow.plans.network import event_network, release_entity_network
from corpusflow.plans.releases import ingest_release_annotations
from corpusflow.plans.reviews import assign_negative_reviews, current_versions, score_reviews
from corpusflow.sources.tables import SCHEMAS, read_table


def expected_network(annotated, gazetteer, threshold=0.5):
    known, names = {}, {}
    for entry in sorted(gazetteer, key=lambda entry: entry.entry_id):
        known.setdefault(entry.surface.strip(), entry.group_key)
        names.setdefault(entry.group_key, entry.surface.strip())
    events, releases = Counter(), defaultdict(set)
    for row in annotated:
        canonical = []
        for group in row.entities:
            best = None
            for mention in group.mentions:
                best = mention if best is None or len(mention.text) >= len(best.text) else best
            canonical.append(best and best.text)
        for event in row.events:
            if event.triggers:
                groups = {known.get(canonical[a.entity_index]) for a in event.arguments
                          if a.score > threshold and 0 <= a.entity_index < len(canonical)} - {None}
                for pair in {(a, b) for a in groups for b in groups if a < b}:
                    events[event.triggers[0].type, *pair] += 1
                    releases[event.triggers[0].type, *pair].add(row.release_id)
    return {(*key, names[key[1]], names[key[2]], n, len(releases[key])) for key, n in events.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_entity_network(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = expected_network(ingest_release_annotations(spark, tables).collect(), read_table(spark, tables, "gazetteer").collect())
    assert {tuple(row) for row in release_entity_network(spark, tables).collect()} == expected and expected


def test_repeated_arguments_count_once(spark):
    def mention(text, kind="ORGANIZATION"):
        return (0, 1, 0.9, text, kind, 0.9)
    entities = [([mention("Acme"), mention("Acme Works")],), ([mention("Bolt")],), ([mention("Bolt Ltd")],), ([],)]  # made-up names
    arguments = [(0, "BUYER", 0.9), (0, "BUYER", 0.6), (1, "SELLER", 0.8), (2, "SELLER", 0.8), (3, "PLACE", 0.9), (9, "PLACE", 0.9),
                 (-1, "PLACE", 0.9)]
    events = [([mention("buys", "MERGER"), mention("sale", "IPO")], arguments), ([], arguments), ([mention("buys", "MERGER")], arguments[:2]),
              ([mention("buys", "MERGER")], [(0, "BUYER", 0.9), (1, "SELLER", 0.5)])]
    annotated = spark.createDataFrame([(1, "f", 0, entities, events), (2, "f", 1, entities, events[:1] * 2), (3, "f", 2, None, None)],
                                      SCHEMAS["release_annotations"])
    gazetteer = spark.createDataFrame([(5, " Acme Works ", "ORGANIZATION", 20), (2, "Acme", "ORGANIZATION", 20), (3, "Bolt", "ORGANIZATION", 10),
                                       (4, "Bolt Ltd", "ORGANIZATION", 10), (9, "Bolt", "ORGANIZATION", 30)], SCHEMAS["gazetteer"])
    assert [tuple(row) for row in event_network(annotated, gazetteer).collect()] == [("MERGER", 10, 20, "Bolt", "Acme", 3, 2)]


def test_negative_reviews_are_dealt_out_evenly(spark, sf001):
    dealt = assign_negative_reviews(spark, sf001, agents=7).collect()
    scores = {r.review_id: r for r in score_reviews(spark, sf001).collect()}
    current = {r.review_id: r for r in current_versions(read_table(spark, sf001, "reviews")).collect()}
    found = {r.review_id: r for r in dealt}
    assert len(found) == len(dealt) and found.keys() & scores.keys() == {i for i, r in scores.items() if r.is_negative}
    assert all(abs(r.p_negative - scores[i].p_negative) < 1e-9 for i, r in found.items() if i in scores)
    assert all(r.product_id == current[i].product_id and r.p_negative >= 0.5 for i, r in found.items())
    loads = Counter(r.agent for r in dealt)
    assert loads.keys() == set(range(7)) and max(loads.values()) - min(loads.values()) <= 1
