"""Live facet counts while plot annotations arrive.

Key phrase and entity deliveries arrive as Parquet files in two folders and
are read as one stream.  Each micro-batch:

1. keeps the (movie, kind) annotations not stored before (a repeated
   delivery counts once) and stores them under ``batch=<id>``;
2. finds the films that this batch completes (plot, film row and both
   annotations present) and that no earlier batch counted;
3. adds the numbers of their facet values to a table of sums.

A batch writes only the annotations it brings and the counts it changes; the
table merges its parts as they grow, and the ranking is made when it is read.
Every write is keyed by the micro-batch id and reads only earlier batches, so
a micro-batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.plans import search as sr
from corpusflow.sources.keyed import SummedTable, table_exists
from corpusflow.sources.tables import read_stream_table, read_table

ANNOTATION_SCHEMA = "movie_id bigint, kind string, keyphrases array<string>, persons array<string>, " \
                    "locations array<string>, events array<string>, organizations array<string>"


COUNTED_SCHEMA = "movie_id bigint, batch int"
COUNTS_SCHEMA = T.StructType([T.StructField("facet", T.StringType()), T.StructField("text", T.StringType()),
                              T.StructField("n_docs", T.LongType())])


def _stored(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows stored under ``root``; none if no batch has written a row yet."""
    if not table_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def _as_annotations(phrases: DataFrame, entities: DataFrame) -> DataFrame:
    empty = F.lit(None).cast("array<string>")
    p = phrases.select("movie_id", F.lit("phrases").alias("kind"),
                       F.transform("key_phrases", lambda x: x.text).alias("keyphrases"),
                       *[empty.alias(n) for n, _ in sr.ENTITY_FACETS])
    e = entities.select("movie_id", F.lit("entities").alias("kind"), empty.alias("keyphrases"),
                        *sr.entity_lists())
    return p.unionByName(e)


def _counts(spark: SparkSession, state: str) -> SummedTable:
    return SummedTable(spark, f"{state}/counts", COUNTS_SCHEMA, "n_docs")


def run_facet_stream(spark: SparkSession, tables: str, phrases_dir: str, entities_dir: str, state: str,
                     checkpoint: str, max_files: int | None = None) -> None:
    """Process every annotation file now in the two folders and stop (restartable)."""
    plots = read_table(spark, tables, "plots").where(F.col("plot").isNotNull()).select("movie_id")
    films = read_table(spark, tables, "films").select("movie_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        ann_root, counted_root = f"{state}/annotations", f"{state}/counted"
        fresh = batch.dropDuplicates(["movie_id", "kind"])
        annotated = f"{ANNOTATION_SCHEMA}, batch int"
        stored = _stored(spark, ann_root, annotated).where(F.col("batch") < batch_id).drop("batch")
        fresh = fresh.join(stored.select("movie_id", "kind"), ["movie_id", "kind"], "left_anti")
        fresh.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(ann_root)
        fresh = _stored(spark, ann_root, annotated).where(F.col("batch") == batch_id).drop("batch")
        every = stored.unionByName(fresh)
        touched = fresh.select("movie_id").distinct()
        done = _stored(spark, counted_root, COUNTED_SCHEMA).where(F.col("batch") < batch_id).select("movie_id")
        touched = touched.join(done, "movie_id", "left_anti")
        mine = every.join(touched, "movie_id", "left_semi")
        ph = mine.where(F.col("kind") == "phrases").select("movie_id", "keyphrases")
        en = mine.where(F.col("kind") == "entities").select("movie_id", *[n for n, _ in sr.ENTITY_FACETS])
        docs = (ph.join(en, "movie_id").join(plots, "movie_id", "left_semi").join(films, "movie_id", "left_semi")
                .withColumn("batch", F.lit(batch_id)))
        docs.select("movie_id", "batch").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(counted_root)
        _counts(spark, state).upsert(sr.facet_counts(docs), f"batch {batch_id}")

    phrases = read_stream_table(spark, phrases_dir, "plot_phrases", max_files)
    entities = read_stream_table(spark, entities_dir, "plot_entities", max_files)
    query = (_as_annotations(phrases, entities).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_ranking(spark: SparkSession, state: str, k: int = 25) -> DataFrame:
    """(facet, rank, text, n_docs): the ``k`` values of each facet that most films have by now."""
    return sr.rank_facets(_counts(spark, state).read(), k)
