"""Entities unified across releases equal a plain union of equal names."""

from __future__ import annotations

import pytest

from corpusflow.operators import joins
from corpusflow.plans.entities import NAMED_TYPES, unified_entities
from corpusflow.plans.releases import ingest_release_annotations
from corpusflow.sources.tables import SCHEMAS


def plain(rows):
    """Join entities that share a name until nothing changes."""
    names = {}
    for row in rows:
        for i, group in enumerate(row["entities"] or []):
            found = {(m["type"], m["text"]) for m in (group and group["mentions"]) or []
                     if m and m["text"] is not None and m["type"] in NAMED_TYPES}
            if found:
                names[row["release_id"], i] = found
    first = {entity: entity for entity in names}
    changed = True
    while changed:
        changed, least = False, {}
        for entity, found in names.items():
            for name in found:
                least[name] = min(least.get(name, first[entity]), first[entity])
        for entity, found in names.items():
            low = min(least[name] for name in found)
            changed, first[entity] = changed or low < first[entity], low
    groups = {}
    for entity, low in first.items():
        groups.setdefault(low, []).append(entity)
    return sorted((*entity, *low, min((text for e in groups[low] for _, text in names[e]), key=lambda t: (-len(t), t)),
                   len(groups[low]), len({e[0] for e in groups[low]})) for entity, low in first.items())


def test_chains_types_and_case(spark):
    def group(*mentions):
        return ([(0, 1, 1.0, text, kind, 1.0) for text, kind in mentions],)
    # Made-up annotations: a chain over five releases, equal texts of two types, an entity without a name.
    rows = [(9, [group(("A", "PERSON")), group(("Z", "DATE"))]), (8, [group(("A", "PERSON"), ("B", "PERSON"))]),
            (7, [group(("B", "PERSON"), ("C", "PERSON"))]), (6, [group(("a", "PERSON")), group(("C", "PERSON"), ("Dé", "PERSON"), ("DZ", "PERSON"))]),
            (5, [group(("A", "LOCATION")), None, group((None, "PERSON")), group(("A", "LOCATION"), (" A", "LOCATION"))]), (4, []), (3, None)]
    df = spark.createDataFrame(rows, f"release_id long, entities {SCHEMAS['release_annotations']['entities'].dataType.simpleString()}")
    got = sorted(map(tuple, unified_entities(df).collect()))
    assert got == plain(df.collect())
    assert (9, 0, 6, 1, "DZ", 4, 4) in got and (5, 3, 5, 0, " A", 2, 1) in got and (6, 0, 6, 0, "a", 1, 1) in got
    assert unified_entities(df.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_terms", [200_000, 0])
def test_given_annotations(spark, sf001, monkeypatch, broadcast_terms):
    monkeypatch.setattr(joins, "BROADCAST_TERMS", broadcast_terms)
    annotated = ingest_release_annotations(spark, sf001)
    assert sorted(map(tuple, unified_entities(annotated).collect())) == plain(annotated.collect())
