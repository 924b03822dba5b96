"""Job-level laws on the sf0.01 tables, and detectors against brute-force scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from corpusflow.plans import plots, posts, releases, reviews, topics
from corpusflow.sources.tables import SCHEMAS, read_table

WORD = re.compile(r"[^\W]", re.UNICODE)


def _is_word(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def brute_force_matches(text: str, surfaces: dict[str, tuple]) -> list[tuple]:
    """Leftmost-longest scan, one character at a time."""
    out, i = [], 0
    by_len = sorted(surfaces, key=len, reverse=True)
    while i < len(text):
        hit = None
        if i == 0 or not _is_word(text[i - 1]):
            for s in by_len:
                e = i + len(s)
                if text.startswith(s, i) and (e == len(text) or not _is_word(text[e])):
                    hit = s
                    break
        if hit:
            out.append((i, i + len(hit), hit) + surfaces[hit])
            i += len(hit)
        else:
            i += 1
    return out


def test_extract_entities_matches_brute_force(spark, sf001):
    got = {}
    for r in releases.extract_entities(spark, sf001).collect():
        got.setdefault(r["release_id"], []).append((r["begin_offset"], r["end_offset"], r["text"], r["entity_type"],
                                                    r["group_key"], r["entry_id"]))
    gaz = {}
    for r in sorted(read_table(spark, sf001, "gazetteer").collect(), key=lambda r: r["entry_id"]):
        s = r["surface"].strip()
        if s and s not in gaz:
            gaz[s] = (r["entity_type"], r["group_key"], r["entry_id"])
    for r in read_table(spark, sf001, "releases").collect():
        want = brute_force_matches(r["text"], gaz)
        assert sorted(got.get(r["release_id"], [])) == want, r["release_id"]


def test_extract_entities_made_up_rows(spark, tmp_path):
    # Made-up lines and names for the test.
    folder = str(tmp_path)
    spark.createDataFrame([(1, "f", 0, "Acme Corp. bought Acme_X and ACME; Acme Corporation too"),
                           (2, "f", 1, ""), (3, "f", 2, "Bo Li met Li Bo")], SCHEMAS["releases"]) \
        .write.parquet(f"{folder}/releases.parquet")
    spark.createDataFrame([(1, "Acme", "ORGANIZATION", 10), (2, "Acme Corp.", "ORGANIZATION", 10),
                           (3, "Acme Corporation ", "ORGANIZATION", 11), (4, "Li Bo", "PERSON", 12),
                           (5, "Acme", "ORGANIZATION", 13)], SCHEMAS["gazetteer"]) \
        .write.parquet(f"{folder}/gazetteer.parquet")
    got = sorted((r["release_id"], r["begin_offset"], r["text"], r["entry_id"])
                 for r in releases.extract_entities(spark, folder).collect())
    assert got == [(1, 0, "Acme Corp.", 2), (1, 35, "Acme Corporation", 3), (3, 10, "Li Bo", 4)]


def test_extracted_events_feed_the_reshaping(spark, sf001):
    ev = releases.extract_events(spark, sf001)
    assert ev.schema["entities"].dataType == SCHEMAS["release_annotations"]["entities"].dataType
    texts = {r["release_id"]: r["text"] for r in read_table(spark, sf001, "releases").collect()}
    for r in ev.collect():
        for g in r["entities"]:
            for m in g["mentions"]:
                assert texts[r["release_id"]][m["begin_offset"]:m["end_offset"]] == m["text"]
        for e in r["events"]:
            for t in e["triggers"]:
                assert texts[r["release_id"]][t["begin_offset"]:t["end_offset"]].lower() == t["text"].lower()
            for a in e["arguments"]:
                assert 0 <= a["entity_index"] < len(r["entities"])


def test_key_phrase_spans_slice_to_text(spark, sf001):
    plots_text = {r["movie_id"]: r["plot"] for r in read_table(spark, sf001, "plots").collect()
                  if r["plot"] is not None}
    rows = plots.extract_key_phrases(spark, sf001).collect()
    assert {r["movie_id"] for r in rows} == set(plots_text)
    for r in rows:
        for p in r["key_phrases"]:
            assert plots_text[r["movie_id"]][p["begin_offset"]:p["end_offset"]] == p["text"]
            assert 0 < p["score"] <= 1


def test_top_ngrams_law(spark, sf001):
    got = plots.top_ngrams(spark, sf001).collect()
    assert {r["n"] for r in got} == {1, 2, 3, 4}
    for n in range(1, 5):
        rows = sorted((r for r in got if r["n"] == n), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(len(r["ngram"].split(" ")) == n for r in rows)
        keys = [(-r["count"], r["ngram"]) for r in rows]
        assert keys == sorted(keys)


def test_clean_posts_for_topics_law(spark, sf001):
    rows = posts.clean_posts_for_topics(spark, sf001).collect()
    assert len(rows) == read_table(spark, sf001, "posts").count()
    for r in rows:
        for t in r["tokens"]:
            assert len(t) > 2 and not t.isdigit() and t == t.lower()


def test_ingest_reviews_is_idempotent(spark, sf001):
    first = reviews.ingest_reviews(spark, sf001)
    again = reviews.label_check(reviews.current_versions(first)).where(F.col("reason").isNull()) \
        .select(*reviews.REVIEW_COLUMNS)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_review_features_shape(spark, sf001):
    rows = reviews.review_features(spark, sf001).collect()
    assert rows and all(len(r["features"]) == 202 for r in rows)
    assert {r["label"] for r in rows} <= {0, 1}


def test_sentiment_laws(spark, sf001):
    metrics = {r["split"]: r for r in reviews.review_sentiment_training(spark, sf001).collect()}
    test = metrics["test"]
    valid = reviews.valid_reviews(spark, sf001).withColumn("split", F.lit(None))
    assert set(metrics) == {"train", "validation", "test"}
    assert 0.0 <= test["accuracy"] <= 1.0
    scores = reviews.score_reviews(spark, sf001)
    joined = scores.join(valid.select("review_id", "is_positive"), "review_id")
    means = {r["is_positive"]: r["m"] for r in joined.groupBy("is_positive").agg(F.avg("p_negative").alias("m")).collect()}
    assert means[0] > means[1]


@pytest.fixture(scope="module")
def topic_run(spark, sf001):
    return topics.fit_topic_model(spark, sf001)


def test_topic_laws(spark, sf001, topic_run):
    terms = topics.tp.top_terms(topic_run.model, topic_run.vocab, 10).collect()
    assert {r["topic"] for r in terms} == set(range(20)) and len(terms) == 200
    for t in range(20):
        ws = [r["weight"] for r in sorted((r for r in terms if r["topic"] == t), key=lambda r: r["rank"])]
        assert all(w > 0 for w in ws) and ws == sorted(ws, reverse=True)
    mix = topics.tp.mixtures(topic_run.model, topic_run.vectors).collect()
    for r in mix:
        s = sum(r["topic_weights"])
        assert abs(s - 1) < 1e-6 or s == 0


def test_saved_topic_model_reloads(spark, sf001):
    rows = topics.save_load_topic_model(spark, sf001).collect()
    assert rows
    for r in rows:
        assert all(abs(a - b) <= 1e-9 for a, b in zip(r["weights_saved"], r["weights_reloaded"]))


def test_validated_topics_choose_lowest(spark, sf001):
    rows = topics.fit_post_topics_validated(spark, sf001, grid=(5, 20)).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and 20 in {r["n_topics"] for r in rows}
    assert chosen[0]["validation_log_perplexity"] == min(r["validation_log_perplexity"] for r in rows)


def test_export_plot_lines_file_matches_map(spark, sf001, tmp_path):
    out = str(tmp_path / "lines")
    mapped = {r["line"]: r["text"] for r in plots.export_plot_lines(spark, sf001, out).collect()}
    parts = sorted(p for p in __import__("os").listdir(f"{out}/lines") if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(f"{out}/lines/{p}", encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    assert lines == [mapped[i] for i in range(len(mapped))]
    assert all("\n" not in t and "\r" not in t and len(t) <= 5000 for t in lines)


def test_training_shards(spark, sf001, tmp_path):
    out = str(tmp_path / "shards")
    assigned = posts.write_training_shards(spark, sf001, out).collect()
    for split, n_shards in (("train", 8), ("validation", 1)):
        rows = sorted((r for r in assigned if r["split"] == split), key=lambda r: r["post_id"])
        assert [r["rank"] for r in rows] == list(range(len(rows)))
        n = len(rows)
        for r in rows:
            want = n_shards - 1 if n < n_shards else min(r["rank"] // (n // n_shards), n_shards - 1)
            assert r["shard"] == want
    assert not any(r["split"] == "test" for r in assigned)
    written = spark.read.parquet(f"{out}/shards")
    assert set(written.columns) >= {"post_id", "term_id", "count", "split", "shard"}
    assert {r["split"] for r in written.select("split").distinct().collect()} == {"train", "validation"}


def test_redelivery_changes_nothing(spark, sf001):
    raw = read_table(spark, sf001, "reviews")
    once = reviews.clean_current_reviews(raw).where(F.col("reason").isNull()).drop("reason")
    twice = reviews.clean_current_reviews(raw.unionByName(raw.sample(0.3, seed=1))).where(
        F.col("reason").isNull()).drop("reason")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_inference_repeats(spark, sf001):
    a = {r["post_id"]: r["topic_weights"] for r in topics.infer_post_topics(spark, sf001).collect()}
    b = {r["post_id"]: r["topic_weights"] for r in topics.infer_post_topics(spark, sf001).collect()}
    assert a.keys() == b.keys() and a
    assert all(x == y for k in a for x, y in zip(a[k], b[k]))


def test_test_accuracy_beats_majority(spark, sf001):
    metrics = {r["split"]: r for r in reviews.review_sentiment_training(spark, sf001).collect()}
    test = reviews.valid_reviews(spark, sf001).where(tx_split("review_id") == "test")
    n = test.count()
    negative = test.where(F.col("is_positive") == 0).count()
    assert metrics["test"]["n_rows"] == n
    assert metrics["test"]["accuracy"] >= max(negative, n - negative) / n


def tx_split(col):
    from corpusflow.functions.text import split_of
    return split_of(col)


def test_topic_table_laws(spark, sf001, topic_run):
    shares = topics.post_doc_topics(spark, sf001).collect()
    per_post = {}
    for r in shares:
        assert 0 < r["proportion"] <= 1 and 0 <= r["topic"] < 20
        per_post[r["post_id"]] = per_post.get(r["post_id"], 0) + r["proportion"]
    assert all(s <= 1 + 1e-9 for s in per_post.values())
    soft = topics.topic_word_softmax(spark, sf001).groupBy("topic").agg(F.sum("probability").alias("s")).collect()
    assert len(soft) == 20 and all(abs(r["s"] - 1) < 1e-9 for r in soft)
    uniq = {r["topic"]: r["uniqueness"] for r in topics.topic_uniqueness(spark, sf001).collect()}
    assert set(uniq) == set(range(20)) | {-1} and all(1 / 20 - 1e-12 <= v <= 1 for v in uniq.values())
    coh = topics.topic_coherence(spark, sf001).collect()
    assert all(r["coherence"] is None or -1 - 1e-9 <= r["coherence"] <= 1 + 1e-9 for r in coh)
    lists = {r["topic"]: r["terms"] for r in topics.topic_term_lists(spark, sf001).collect()}
    assert len(lists) == 20 and all(len(t) == 10 for t in lists.values())


def test_drill_down_without_selection_matches_all(spark, sf001):
    from corpusflow.plans import search
    rows = search.facet_drill_down(spark, sf001, selections=[]).collect()
    n = search.search_docs(spark, sf001).count()
    assert len(rows) == n and all(r["n_matching"] == n for r in rows)


def test_search_docs_json_export(spark, sf001, tmp_path):
    import json
    import os
    from corpusflow.plans import search
    out = str(tmp_path / "search")
    docs = search.build_search_docs(spark, sf001, out)
    exported = []
    for p in sorted(os.listdir(f"{out}/json")):
        if p.startswith("part-"):
            with open(f"{out}/json/{p}", encoding="utf-8") as fh:
                exported += [json.loads(line) for line in fh if line.strip()]
    assert len(exported) == docs.count()
    assert {d["movie_id"] for d in exported} == {r["movie_id"] for r in docs.collect()}


def test_key_phrases_cover_whole_texts_and_long_phrases(spark):
    from corpusflow.operators.extract import key_phrases
    text = "the " * 1300 + "old copper harbour lamp factory museum"
    docs = spark.createDataFrame([(1, text)], "movie_id long, text string")
    found = key_phrases(docs, "movie_id", "text").first()["key_phrases"]
    assert [p["text"] for p in found] == ["old copper harbour lamp factory museum"]
    assert found[0]["begin_offset"] == 5200


def test_topic_jobs_see_posts_added_after_the_fit(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from corpusflow.plans import topics
    posts_now = read_table(spark, sf001, "posts")
    folder = f"file://{tmp_path}"
    posts_now.where("post_id % 2 = 0").write.parquet(f"{folder}/posts.parquet")
    before = {r["post_id"] for r in topics.label_topics(spark, folder).select("post_id").distinct().collect()}
    posts_now.where("post_id % 2 = 1").write.mode("append").parquet(f"{folder}/posts.parquet")
    spark.catalog.refreshByPath(f"{folder}/posts.parquet")
    labelled = topics.label_topics(spark, folder)
    after = {r["post_id"] for r in labelled.select("post_id").distinct().collect()}
    assert before < after and {i % 2 for i in before} == {0} and {i % 2 for i in after} == {0, 1}
    sums = labelled.groupBy("post_id").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 for r in sums)
    chosen = sorted(after)[-2:]
    wide = topics.pivot_doc_topics(spark, folder, chosen).collect()
    assert all(any(r[f"post_{p}"] is not None for r in wide) for p in chosen)


def test_saved_topic_model_gives_the_same_mixtures_twice(spark, sf001):
    from corpusflow.plans.topics import save_load_topic_model
    for _ in range(2):
        rows = save_load_topic_model(spark, sf001).collect()
        assert rows and all(abs(a - b) < 1e-6 for r in rows for a, b in zip(r["weights_saved"], r["weights_reloaded"]))


@pytest.mark.parametrize("order", [("phrases", "entities"), ("entities", "phrases")])
def test_facet_stream_takes_any_arrival_order(spark, sf001, tmp_path, order):
    from corpusflow.plans.search import facet_top_terms
    from corpusflow.streaming.facets import current_ranking, run_facet_stream
    folders = {kind: f"file://{tmp_path}/{kind}" for kind in order}
    tables = {kind: read_table(spark, sf001, f"plot_{kind}") for kind in order}
    for kind in order:
        tables[kind].limit(0).write.parquet(folders[kind])

    def run():
        run_facet_stream(spark, sf001, folders["phrases"], folders["entities"], f"file://{tmp_path}/state",
                         f"file://{tmp_path}/checkpoint")
    run()  # nothing but empty files
    for kind in order:
        tables[kind].write.mode("append").parquet(folders[kind])
        run()
    found, wanted = current_ranking(spark, f"file://{tmp_path}/state"), facet_top_terms(spark, sf001)
    assert found.exceptAll(wanted.select(found.columns)).isEmpty() and found.count() == wanted.count()


def test_training_rows_are_dealt_evenly(spark):
    from pyspark.sql import functions as F
    from corpusflow.plans import reviews
    rows = spark.range(400, numPartitions=1).select(
        F.when(F.col("id") < 360, "train").otherwise("test").alias("split"), (F.col("id") % 2).cast("int").alias("label"),
        F.array(F.col("id").cast("double"), *[F.lit(0.0)] * 9).alias("features"))
    dealt = reviews.training_rows(rows, rows_a_task=20)
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 20 and max(n for _, n in sizes) <= 20
    vectors = [r["fv"] for r in dealt.collect()]
    assert sorted(v.toArray()[0] for v in vectors) == list(range(360)) and {len(v.indices) for v in vectors} == {0, 1}


def test_few_plots_share_a_task_when_their_ngrams_are_counted(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F
    from corpusflow.plans import plots
    texts = F.concat_ws(" ", F.lit("castle"), F.concat(F.lit("river"), F.col("id") % 7), F.concat(F.lit("hero"), F.col("id")))
    spark.range(200).select(F.col("id").alias("movie_id"), texts.alias("plot")).write.parquet(f"{tmp_path}/plots.parquet")
    monkeypatch.setattr(plots, "NGRAM_PLOTS_A_TASK", 10)
    counts = plots.plot_ngram_counts(spark, f"file://{tmp_path}", max_df=1.0)
    shares = counts.groupBy(F.spark_partition_id()).agg(F.countDistinct("movie_id").alias("n")).collect()
    assert sum(r["n"] for r in shares) == 200 and max(r["n"] for r in shares) < 40
    assert counts.count() == 200 * 6
