"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns the next one's
documents.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.decontamination import drop_contaminated
from corpusflow.llm.line_frequency import drop_boilerplate_lines
from corpusflow.llm.near_duplicates import keep_one_per_group
from corpusflow.llm.packing import pack_along_curve
from corpusflow.llm.quality import judge_fertility
from corpusflow.llm.vocabularies import vocabulary_file
from corpusflow.session import materialize, run_dir
from corpusflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the text measures or lie outside the fertility bands of their language."""
    return judge_fertility(docs, vocabulary_file("piece_bpe_32k.model")).where("fertility.kept").drop("fertility")


def drop_site_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that over a tenth of a source's documents share; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate_lines(docs, F.col("source")).drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with a shingle similarity of 0.8 or more."""
    return keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of 4096-token sequences, with their token ids."""
    return pack_along_curve(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("site lines", drop_site_lines),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
