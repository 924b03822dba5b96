"""Look up word vectors for words as they arrive.

Arriving words are joined to the fixed vector table.  The stream remembers the
words it has answered, so a word that comes again adds no row, and the file
sink writes each micro-batch once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.plans.vectors import with_vectors
from corpusflow.sources.tables import read_stream_table, read_table


def run_vector_lookup(spark: SparkSession, source: str, tables: str, table: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Answer every file of word pairs now in ``source`` and stop (restartable)."""
    pairs = read_stream_table(spark, source, "word_pairs", max_files)
    words = pairs.select(F.explode(F.array("word1", "word2")).alias("word")).dropDuplicates(["word"])
    query = (with_vectors(words, read_table(spark, tables, "word_vectors")).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    query.awaitTermination()


def answered_words(spark: SparkSession, table: str) -> DataFrame:
    """(word, found, vector) of every word so far."""
    return spark.read.parquet(table)
