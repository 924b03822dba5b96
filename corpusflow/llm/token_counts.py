"""Token counts with a cache of what was counted before.

Counts are stored under the digest of the content and the digest of the
tokenizer file, so a changed text or another tokenizer never meets an old
count.  Only contents without a stored count are encoded, and their counts are
appended for the next run.  Texts are encoded where they are read; only their
digests and counts are shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.vocabularies import CACHED_WORDS, blocks, bpe, once
from corpusflow.session import run_dir

#: A byte-level tokenizer always starts a new token at a single blank between two other characters.
CUT = re.compile(r"(?<=\S)(?= \S)")
CACHE_SCHEMA = "content_digest string, tokenizer_digest string, n_tokens long"


def count_tokens(texts: list[str], vocabulary: bytes) -> list[int]:
    """Number of tokens of each whole text, as the tokenizer's own encoding of it has."""
    tokenizer = bpe(vocabulary)
    known = once(vocabulary, "lengths", dict)
    if len(known) > CACHED_WORDS:
        known.clear()
    parts = [CUT.split(text) for text in texts]
    new = [part for part in set().union(*parts) if part not in known]
    known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
    return [sum(map(known.__getitem__, part)) for part in parts]


def cached_token_counts(docs: DataFrame, vocabulary: bytes, cache: str | None = None,
                        text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row: the tokens of the whole text, without added special tokens.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file with a
    byte-level pre-tokenizer.  ``cache`` is a folder that keeps the counts from
    run to run; without it the run starts one of its own.  A null text counts
    as an empty one.  Rows may repeat and keep their other columns; a column
    ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(vocabulary).hexdigest()
    cache = cache or run_dir(spark, "token-counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    # An interrupted or concurrent run may have stored a count twice.
    stored = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_digest") == version)
              .select("content_digest", "n_tokens").dropDuplicates(["content_digest"]))
    content = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    misses = docs.select(F.sha2(content, 256).alias("content_digest"), content.alias("text"))
    if not stored.isEmpty():
        misses = misses.join(stored, "content_digest", "left_anti")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [n for block in blocks(batch["text"]) for n in count_tokens(block, vocabulary)]
            yield pd.DataFrame({"content_digest": batch["content_digest"], "tokenizer_digest": version,
                                "n_tokens": counts})

    misses.mapInPandas(encode, CACHE_SCHEMA).dropDuplicates(["content_digest"]).write.mode("append").parquet(cache)
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_digest") == version)
              .dropDuplicates(["content_digest"]).select(F.col("content_digest").alias("_digest"), "n_tokens"))
    return (docs.drop("n_tokens").withColumn("_content", F.sha2(content, 256))
            .join(counts, F.col("_content") == F.col("_digest"), "left").drop("_content", "_digest"))
