"""Joins to tables of terms: both ways give the same rows, and no word's rows gather in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpusflow.operators import joins
from corpusflow.operators.components import connected_components
from corpusflow.plans import plots


@pytest.mark.parametrize("how", ["inner", "left"])
def test_both_ways_agree(spark, how):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, "the").otherwise(F.concat(F.lit("w"), F.col("id") % 50)).alias("term"))
    rows = rows.union(spark.createDataFrame([(9000, None), (9001, "unknown")], "id long, term string"))
    terms = spark.createDataFrame([("the", 1)] + [(f"w{i}", i) for i in range(40)], "term string, value int")
    small, large = (joins.join_terms(rows, terms, "term", "id", how, broadcast_terms=n) for n in (100, 5))
    assert small.columns == large.columns == ["term", "id", "value"]
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect())) == sorted(map(str, rows.join(terms, "term", how).collect()))


def test_common_words_are_dealt_to_many_tasks(spark):
    rows = spark.range(20_000).select("id", F.lit("the").alias("term"))
    found = joins.join_terms(rows, spark.createDataFrame([("the", 1), ("a", 2)], "term string, value int").hint("merge"), "term", "id",
                             stored=True, broadcast_terms=1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows are few enough for one task
    try:
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


@pytest.mark.parametrize("job", [plots.tfidf_vectors, plots.clean_plots_for_ngrams, plots.extract_key_phrases])
def test_jobs_do_not_depend_on_the_way(spark, odd, monkeypatch, job):
    def rows():
        return sorted(str([round(x, 9) if isinstance(x, float) else x for x in row]) for row in job(spark, odd).collect())
    small = rows()
    monkeypatch.setattr(joins, "BROADCAST_TERMS", 0)
    assert rows() == small


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 45), (7, 7), (None, 3)]
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 45: 40, 50: 40}
