"""Declared schemas of the input tables and a loader for a folder of them.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reading with a
declared schema keeps types stable and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MENTION = T.StructType([
    T.StructField("begin_offset", T.IntegerType()),
    T.StructField("end_offset", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("group_score", T.DoubleType()),
])
ARGUMENT = T.StructType([
    T.StructField("entity_index", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
PHRASE = T.StructType([
    T.StructField("begin_offset", T.IntegerType()),
    T.StructField("end_offset", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("text", T.StringType()),
])
ENTITY = T.StructType(PHRASE.fields + [T.StructField("type", T.StringType())])
ENTITY_GROUP = T.StructType([T.StructField("mentions", T.ArrayType(MENTION))])
EVENT = T.StructType([
    T.StructField("triggers", T.ArrayType(MENTION)),
    T.StructField("arguments", T.ArrayType(ARGUMENT)),
])

SCHEMAS: dict[str, T.StructType] = {
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("newsgroup", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("review_time", T.LongType()),
        T.StructField("log_votes", T.DoubleType()),
        T.StructField("is_positive", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "plots": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("plot", T.StringType()),
    ]),
    "films": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("freebase_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("box_office_revenue", T.DoubleType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("languages", T.StringType()),
        T.StructField("countries", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "plot_phrases": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("key_phrases", T.ArrayType(PHRASE)),
    ]),
    "plot_entities": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("entities", T.ArrayType(ENTITY)),
    ]),
    "releases": T.StructType([
        T.StructField("release_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "release_annotations": T.StructType([
        T.StructField("release_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("entities", T.ArrayType(ENTITY_GROUP)),
        T.StructField("events", T.ArrayType(EVENT)),
    ]),
    "word_vectors": T.StructType([
        T.StructField("word_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
    "word_pairs": T.StructType([
        T.StructField("pair_id", T.LongType()),
        T.StructField("word1", T.StringType()),
        T.StructField("word2", T.StringType()),
        T.StructField("human_score", T.DoubleType()),
    ]),
    "gazetteer": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("surface", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("group_key", T.LongType()),
    ]),
    "trigger_lexicon": T.StructType([
        T.StructField("trigger_id", T.LongType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, if it has one.

    With ``spread``, a scan that yields fewer partitions than the cluster has
    cores (a few large files or row groups) is spread round-robin first, so
    text work on it runs in parallel; a scan with enough partitions is left
    alone and costs no shuffle.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of arriving Parquet files of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
