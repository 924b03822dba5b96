"""Operators checked against golden cases and small brute-force models."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from corpusflow.operators import annotations as an
from corpusflow.operators import lemmas, topics as tp, vocabulary as vb
from corpusflow.operators.ranking import sequential_index
from corpusflow.plans import posts, search
from corpusflow.sources.tables import SCHEMAS


def test_lemmas(spark):
    vocab = spark.createDataFrame([(w,) for w in
                                   ["cats", "cat", "boxes", "box", "ponies", "pony", "glass", "s", "buses", "bus"]],
                                  "term string")
    got = {r["term"]: r["lemma"] for r in lemmas.fit_lemmas(vocab).collect()}
    assert got == {"cats": "cat", "cat": "cat", "boxes": "box", "box": "box", "ponies": "pony", "pony": "pony",
                   "glass": "glass", "s": "s", "buses": "bus", "bus": "bus"}


def test_map_tokens_keeps_order_and_empty_docs(spark):
    docs = spark.createDataFrame([(1, ["cats", "dog", "cats"]), (2, []), (3, None)], "k long, tokens array<string>")
    mapping = spark.createDataFrame([("cats", "cat"), ("dog", "dog")], "term string, lemma string")
    got = {r["k"]: r["tokens"] for r in lemmas.map_tokens(docs, "k", mapping).collect()}
    assert got == {1: ["cat", "dog", "cat"], 2: [], 3: []}


# The three-sentence toy corpus and an unseen sentence with two unknown words.
TOY = ["This document is the first document", "This document is the second document", "and this is the third one"]
UNSEEN = "This is the new sentence"


def test_vectorisers_on_toy_corpus(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TOY)], "doc long, text string").select(
        "doc", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]{2,}"), F.lit(0)).alias("tokens"))
    vocab = vb.fit_vocabulary(docs, "doc")
    ids = {r["term"]: r["term_id"] for r in vocab.collect()}
    assert ids == {"and": 0, "document": 1, "first": 2, "is": 3, "one": 4, "second": 5, "the": 6, "third": 7,
                   "this": 8}
    idf = {r["term"]: r["idf"] for r in vb.idf_table(vocab, 3).collect()}
    assert abs(idf["and"] - 1.693147) < 1e-6 and abs(idf["document"] - 1.287682) < 1e-6 and idf["is"] == 1.0
    bow = vb.bag_of_words(vb.term_counts(docs, "doc"), vocab, "doc")
    tfidf = {(r["doc"], r["term_id"]): r["weight"] for r in vb.tfidf_weights(bow, vb.idf_table(vocab, 3), "doc").collect()}
    assert abs(tfidf[(0, 1)] - 0.728445) < 1e-6 and abs(tfidf[(2, 0)] - 0.497120) < 1e-6
    tf = {(r["doc"], r["term_id"]): r["weight"] for r in vb.tf_weights(bow, "doc").collect()}
    assert abs(tf[(0, 1)] - 0.707107) < 1e-6
    for d in range(3):
        assert abs(sum(w * w for (doc, _), w in tfidf.items() if doc == d) - 1) < 1e-9
    unseen = spark.createDataFrame([(9, UNSEEN)], "doc long, text string").select(
        "doc", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]{2,}"), F.lit(0)).alias("tokens"))
    ubow = vb.bag_of_words(vb.term_counts(unseen, "doc"), vocab, "doc")
    uw = {r["term_id"]: r["weight"] for r in vb.tfidf_weights(ubow, vb.idf_table(vocab, 3), "doc").collect()}
    assert set(uw) == {3, 6, 8} and all(abs(w - 0.577350) < 1e-6 for w in uw.values())


def test_vocabulary_pruning_and_cap(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "b"]), (2, ["a", "c"]), (3, ["a", "d", "d", "d"]), (4, [])],
                                 "doc long, tokens array<string>")
    kept = vb.fit_vocabulary(docs, "doc", max_df=0.5, max_features=2).collect()
    # 'a' is in 3 of 4 documents (> 0.5); then the two terms with most occurrences.
    assert [(r["term"], r["term_id"], r["tf"]) for r in sorted(kept, key=lambda r: r["term_id"])] == [
        ("b", 0, 2), ("d", 1, 3)]


def test_sequential_index(spark):
    keys = random.Random(7).sample(range(100000), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["i"] for r in sequential_index(df, ["k"], "i").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_shards(spark):
    rows = [(i, "train") for i in range(20)] + [(100 + i, "validation") for i in range(3)]
    df = spark.createDataFrame(rows, "post_id long, split string")
    got = {r["post_id"]: (r["rank"], r["shard"]) for r in
           posts.shard_assignments(df, {"train": 8, "validation": 8}).collect()}
    # 20 train posts in 8 shards: 2 per shard, the last takes the rest.
    assert [got[i][1] for i in range(20)] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 7, 7, 7, 7]
    # Fewer posts than shards: all in the last shard.
    assert [got[100 + i] for i in range(3)] == [(0, 7), (1, 7), (2, 7)]


def _mention(b, e, text, typ, gs=1.0, score=1.0):
    return (b, e, score, text, typ, gs)


def _golden_annotations(spark):
    """The three-entity, two-event example: Acme/ACME, Bolt, Oslo; bought/deal and hired."""
    entities = [([_mention(0, 4, "Acme", "ORGANIZATION"), _mention(20, 24, "ACME", "ORGANIZATION")],),
                ([_mention(30, 34, "Bolt", "ORGANIZATION")],), ([_mention(40, 44, "Oslo", "LOCATION")],)]
    events = [([_mention(5, 11, "bought", "CORPORATE_ACQUISITION", score=0.9),
                _mention(12, 16, "deal", "CORPORATE_ACQUISITION")], [(0, "INVESTOR", 0.9), (1, "INVESTEE", 0.5)]),
              ([_mention(50, 55, "hired", "EMPLOYMENT")], [])]
    return spark.createDataFrame([(1, "f", 0, entities, events)], SCHEMAS["release_annotations"])


def test_event_reshaping_golden(spark):
    ann = _golden_annotations(spark)
    k = ["release_id"]
    assert an.explode_rows(ann, k, an.mention_rows()).count() == 4
    flat = an.explode_rows(ann, k, an.event_rows()).collect()
    assert len(flat) == 4 and {r["event_index"] for r in flat} == {0}
    assert an.explode_rows(ann, k, an.event_entity_rows()).count() == 6
    compact = an.explode_rows(ann, k, an.compact_event_rows()).collect()
    assert len(compact) == 1
    c = compact[0]
    assert c["event_type"] == "CORPORATE_ACQUISITION" and c["triggers"] == ["bought", "deal"]
    assert c["roles"] == {"INVESTOR": ["ACME", "Acme"], "INVESTEE": ["Bolt"]}
    canon = {r["entity_index"]: r["text"] for r in an.explode_rows(ann, k, an.canonical_rows()).collect()}
    assert canon[0] == "ACME"
    nodes = {r["node_id"] for r in an.explode_rows(ann, k, an.node_rows()).collect()}
    assert nodes == {"tr0", "tr1", "en0", "en1", "en2"}
    edges = an.explode_rows(ann, k, an.edge_rows()).collect()
    assert [(e["source"], e["target"], round(e["weight"], 6)) for e in edges] == [("tr0", "en0", 90.0)]
    kept = {r["node_id"] for r in an.connected_nodes(ann, k).collect()}
    assert kept == {"tr0", "en0"}
    assert ann.select(an.connected_node_count().alias("n")).first()["n"] == 2
    spans = ann.select(an.span_rows().alias("s")).first()["s"]
    assert [s["start"] for s in spans] == sorted(s["start"] for s in spans)
    full = an.explode_rows(ann, k, an.full_graph_rows()).collect()
    assert len(full) == 3 + 2 + 4


def test_compact_event_tie_goes_to_lowest_trigger(spark):
    entities = [([_mention(0, 1, "A", "ORGANIZATION")],)]
    events = [([_mention(2, 3, "x", "IPO"), _mention(4, 5, "y", "RIGHTS_ISSUE")], [(0, "OFFEROR", 0.9)])]
    ann = spark.createDataFrame([(1, "f", 0, entities, events)], SCHEMAS["release_annotations"])
    row = an.explode_rows(ann, ["release_id"], an.compact_event_rows()).first()
    assert row["event_type"] == "IPO"


def test_repeated_argument_keeps_the_later_one(spark):
    entities = [([_mention(0, 1, "A", "ORGANIZATION")],)]
    events = [([_mention(2, 3, "x", "IPO")], [(0, "OFFEROR", 0.9), (0, "INVESTEE", 0.7)])]
    ann = spark.createDataFrame([(1, "f", 0, entities, events)], SCHEMAS["release_annotations"])
    edges = an.explode_rows(ann, ["release_id"], an.edge_rows()).collect()
    assert [(e["label"], round(e["weight"], 6)) for e in edges] == [("INVESTEE", 70.0)]


def test_spans_match(spark):
    entities = [([_mention(0, 4, "Acme", "ORGANIZATION")],)]
    ann = spark.createDataFrame([(1, "f", 0, entities, [])], SCHEMAS["release_annotations"])
    good = ann.select(an.spans_match(F.lit("Acme bought")).alias("ok")).first()["ok"]
    bad = ann.select(an.spans_match(F.lit("Acne bought")).alias("ok")).first()["ok"]
    short = ann.select(an.spans_match(F.lit("Acm")).alias("ok")).first()["ok"]
    assert good and not bad and not short


def test_uniqueness_golden(spark):
    terms = spark.createDataFrame([(0, "a"), (0, "b"), (1, "a"), (1, "c")], "topic int, term string")
    got = {r["topic"]: r["uniqueness"] for r in tp.uniqueness(terms).collect()}
    assert got == {0: 0.75, 1: 0.75, -1: 0.75}


def test_softmax_does_not_overflow(spark):
    df = spark.createDataFrame([(0, "a", 1000.0), (0, "b", 1000.0)], "topic int, term string, logit double")
    assert [r["probability"] for r in tp.softmax(df).collect()] == [0.5, 0.5]


def test_coherence_matches_pairwise(spark):
    rng = random.Random(3)
    vecs = {w: [rng.uniform(-1, 1) for _ in range(5)] for w in "abcdef"}
    vecs["z"] = [0.0] * 5
    terms = [(0, w) for w in "abcz"] + [(1, w) for w in "def"] + [(2, "a"), (2, "missing")]
    tdf = spark.createDataFrame(terms, "topic int, term string")
    vdf = spark.createDataFrame([(w, v) for w, v in vecs.items()], "word string, vector array<float>")
    got = {r["topic"]: r["coherence"] for r in tp.coherence(tdf, vdf).collect()}

    def cos(a, b):
        na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
        return 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(a, b)) / (na * nb)
    f32 = {w: [float(__import__("numpy").float32(x)) for x in v] for w, v in vecs.items()}
    for topic, words in ((0, "abcz"), (1, "def")):
        pairs = [(x, y) for i, x in enumerate(words) for y in words[i + 1:]]
        want = sum(cos(f32[x], f32[y]) for x, y in pairs) / len(pairs)
        assert abs(got[topic] - want) < 1e-6
    assert got[2] is None
    assert abs(got[-1] - (got[0] + got[1]) / 2) < 1e-12


def test_facet_counts_documents_not_mentions(spark):
    docs = spark.createDataFrame(
        [(1, "a", "p", [], ["Kim", "Kim", "Kim"], [], [], []), (2, "b", "p", [], ["Kim"], [], [], [])],
        "movie_id long, name string, plot string, keyphrases array<string>, persons array<string>, "
        "locations array<string>, events array<string>, organizations array<string>")
    got = search.facet_counts(docs).collect()
    assert [(r["facet"], r["text"], r["n_docs"]) for r in got] == [("persons", "Kim", 2)]


def test_upsert_replaces_by_key(spark):
    cols = "movie_id long, name string"
    old = spark.createDataFrame([(2, "old two"), (4, "old four")], cols)
    new = spark.createDataFrame([(4, "new four"), (6, "new six")], cols)
    once = search.upsert_docs(old, new)
    twice = search.upsert_docs(once, new)
    assert sorted(map(tuple, once.collect())) == [(2, "old two"), (4, "new four"), (6, "new six")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_profile_operators(spark):
    from corpusflow.operators import profile
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, float("nan")), (3, "", None), (4, "a", 4.0)],
                               "k long, s string, x double")
    assert profile.table_shape(df).first().asDict() == {"n_rows": 4, "n_columns": 3}
    assert {r["s"]: r["n_rows"] for r in profile.value_counts(df, "s").collect()} == {"a": 2, "": 1}
    nulls = {r["column_name"]: (r["spark_type"], r["n_null"]) for r in profile.null_counts(df).collect()}
    assert nulls == {"k": ("bigint", 0), "s": ("string", 1), "x": ("double", 2)}
    d = profile.describe_column(spark.createDataFrame([(v,) for v in (1, 2, 3, 4)], "v long"), "v").first()
    assert (d["q25"], d["median"], d["q75"], d["min"], d["max"]) == (1.75, 2.5, 3.25, 1, 4)
    assert [r["k"] for r in profile.first_n(df, ["k"], 2).collect()] == [1, 2]


def test_match_amounts(spark):
    from corpusflow.operators.extract import match_amounts
    # Made-up release lines for the test.
    docs = spark.createDataFrame([(1, "Acme paid 51 million for Bolt, then 3 billion more."),
                                  (2, "A 1.5 million deal and 7 millions and 12  million"),
                                  (3, "From 1,200.5 billion in 2020, 4 million")], "k long, t string")
    got = sorted((r["k"], r["begin_offset"], r["end_offset"], r["text"]) for r in match_amounts(docs, "k", "t").collect())
    assert got == [(1, 10, 20, "51 million"), (1, 36, 45, "3 billion"), (2, 2, 13, "1.5 million"),
                   (3, 5, 20, "1,200.5 billion"), (3, 30, 39, "4 million")]


def test_lexicon_matches_punctuated_names_and_keeps_original_offsets(spark):
    from corpusflow.operators.extract import match_lexicon, prepare_lexicon
    # Made-up names and sentences.
    names = spark.createDataFrame([(1, "(RED)"), (2, ".NET Corp"), (3, "New"), (4, "New York Mills "), (5, "--")],
                                  "entry_id long, surface string")
    texts = {1: "(RED) and .NET Corp left New York Mills for New", 2: "x.NET Corp, (RED)s, News", 3: None, 4: ""}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = match_lexicon(docs, "id", "text", prepare_lexicon(names, "surface", "entry_id", []), ["entry_id"]).collect()
    assert sorted((r.id, r.begin_offset, r.text, r.entry_id) for r in found) == [
        (1, 0, "(RED)", 1), (1, 10, ".NET Corp", 2), (1, 25, "New York Mills", 4), (1, 44, "New", 3)]
    assert all(texts[r.id][r.begin_offset:r.end_offset] == r.text for r in found)

    docs = spark.createDataFrame([(1, "\u0130\u0130 Acquired A, then Filed For it")], "id long, text string")
    verbs = spark.createDataFrame([(1, "acquired"), (2, "filed for")], "trigger_id long, trigger string")
    lexicon = prepare_lexicon(verbs, "trigger", "trigger_id", [], lower=True)
    found = match_lexicon(docs, "id", "text", lexicon, ["trigger_id"], any_case=True).collect()
    assert sorted((r.begin_offset, r.text) for r in found) == [(3, "Acquired"), (20, "Filed For")]
