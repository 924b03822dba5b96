"""Connect known companies, people and places that take part in the same events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as tx
from corpusflow.operators import annotations as an
from corpusflow.plans.releases import ingest_release_annotations
from corpusflow.session import materialize, run_dir
from corpusflow.sources.tables import read_table


def event_network(annotated: DataFrame, gazetteer: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(event_type, group_a, group_b, name_a, name_b, n_events, n_releases) of all related pairs of known groups.

    An event relates two groups if both fill an argument scored above
    ``threshold``, by an entity whose canonical mention is a known surface.
    Groups meet only inside an event, so a group that is in a third of all events
    makes no more pairs than those events have other arguments.
    """
    surfaces = gazetteer.select(tx.strip_space("surface").alias("text"), "entry_id", "group_key")
    known = surfaces.groupBy("text").agg(F.min_by("group_key", "entry_id").alias("group"))
    names = surfaces.groupBy(F.col("group_key").alias("group")).agg(F.min_by("text", "entry_id").alias("name"))
    events = an.explode_rows(annotated, ["release_id"], an.event_party_rows(threshold=threshold))
    parties = (events.select("release_id", "event_index", "event_type", F.explode_outer("names").alias("text"))
               .join(known, "text").groupBy("release_id", "event_index", "event_type")
               .agg(F.array_sort(F.collect_set("group")).alias("groups")))
    pairs = F.flatten(F.transform("groups", lambda a, i: F.transform(
        F.filter("groups", lambda b: b > a), lambda b: F.struct(a.alias("group_a"), b.alias("group_b")))))
    related = parties.where(F.size("groups") > 1).select("release_id", "event_type", F.inline(pairs))
    by_release = related.groupBy("event_type", "group_a", "group_b", "release_id").agg(F.count(F.lit(1)).alias("n"))
    counted = by_release.groupBy("event_type", "group_a", "group_b").agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_releases"))
    for side in "ab":
        counted = counted.join(names.select(F.col("group").alias(f"group_{side}"), F.col("name").alias(f"name_{side}")), f"group_{side}")
    return counted.select("event_type", "group_a", "group_b", "name_a", "name_b", "n_events", "n_releases")


def release_entity_network(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the network over the checked annotations of all press releases."""
    out_dir = out_dir or run_dir(spark, "entity_network")
    checked = ingest_release_annotations(spark, tables, f"{out_dir}/annotations")
    return materialize(event_network(checked, read_table(spark, tables, "gazetteer")), f"{out_dir}/network")
