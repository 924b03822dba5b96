"""Recognise the same company, person or place across press releases by shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import annotations as an
from corpusflow.operators.components import connected_components
from corpusflow.operators.joins import join_terms
from corpusflow.plans.releases import ingest_release_annotations
from corpusflow.session import materialize, run_dir

NAMED_TYPES = ("ORGANIZATION", "PERSON", "LOCATION")


def unified_entities(annotated: DataFrame) -> DataFrame:
    """(release_id, entity_index, first_release_id, first_entity_index, name, n_entities, n_releases), a row per named entity.

    Entities are the same if they share a name of the same type, or are connected
    by a chain of others that do.  Each entity is linked to the first one with
    the same name, so a name in a third of all releases makes one link for
    each of them, not one for each pair.
    """
    folder = run_dir(annotated.sparkSession, "entities")
    mentions = an.explode_rows(annotated, ["release_id"], an.mention_rows())
    entity = F.struct("release_id", "entity_index").alias("entity")
    named = mentions.where(F.col("text").isNotNull() & F.col("type").isin(*NAMED_TYPES))
    named = materialize(named.select(entity, F.struct("type", "text").alias("name")).distinct(), f"{folder}/names")
    firsts = named.groupBy("name").agg(F.min("entity").alias("dst"))
    links = join_terms(named, firsts, "name", "entity").select(F.col("entity").alias("src"), "dst")
    labels = connected_components(links).select(F.col("node").alias("entity"), F.col("label"))

    def longest(text):
        return F.min_by(text, F.struct(-F.length(text), text)).alias("name")
    entities = named.groupBy("entity").agg(longest(F.col("name.text"))).join(labels, "entity", "left")
    entities = materialize(entities.select("entity", F.coalesce("label", "entity").alias("label"), "name"), f"{folder}/labels")
    by_release = entities.groupBy("label", "entity.release_id").agg(longest(F.col("name")), F.count(F.lit(1)).alias("n"))
    groups = by_release.groupBy("label").agg(longest(F.col("name")), F.sum("n").alias("n_entities"), F.count(F.lit(1)).alias("n_releases"))
    return join_terms(entities.select("entity", "label"), groups, "label", "entity").select(
        "entity.release_id", "entity.entity_index", F.col("label.release_id").alias("first_release_id"),
        F.col("label.entity_index").alias("first_entity_index"), "name", "n_entities", "n_releases")


def unify_release_entities(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the unified entities of the checked annotations of all press releases."""
    out_dir = out_dir or run_dir(spark, "unified_entities")
    return materialize(unified_entities(ingest_release_annotations(spark, tables, f"{out_dir}/annotations")), f"{out_dir}/entities")
