"""Draw documents that resemble a target collection, by hashed n-gram importance.

Every run of one to three words is a feature, hashed into a fixed number of
buckets.  A bucket gains by how much more often the target uses it than the
collection does; a document's weight is the sum of its features' gains.  Adding
Gumbel noise to the weights and taking the highest scores draws documents
without replacement in proportion to their importance.

Each text is scanned once.  The scan keeps the running CRC-32 after each word;
the CRC of any run of words follows from the two running values at its ends, so
no feature is ever put together as a string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.hashing import shift_crcs
from corpusflow.llm.vocabularies import blocks
from corpusflow.operators.ranking import sequential_index
from corpusflow.session import materialize, run_dir

LONGEST = 3  # words in a feature
#: Capitals become small letters, ASCII characters that are neither letters nor digits become blanks.
LEVEL = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))


def feature_crcs(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words of each text, and for each text the CRC-32 of all its runs of one to three words.

    The words of a run are joined by one blank.
    """
    split = [text.encode("utf-8", "surrogatepass").translate(LEVEL).split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = [word for document in split for word in document]
    # Running CRCs of all words, each after a blank; they may run on from text to text.
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    starts = shift_crcs(ends[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    places = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    runs = [ends[size:] ^ shift_crcs(starts[:len(starts) - size + 1], places[size:] - places[:-size] - 1)
            for size in range(1, LONGEST + 1)]
    last = np.cumsum(counts)
    return counts, [np.concatenate([found[end - count:max(end - size, end - count)] for size, found in enumerate(runs)])
                    for end, count in zip(last, counts)]


def _scan(buckets: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features = [], []
            for block in blocks(batch.column("text").to_pylist()):
                counts, crcs = feature_crcs(block)
                words.extend(counts.tolist())
                features.extend((found % np.uint32(buckets)).astype(code_type(buckets)).tobytes() for found in crcs)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(features, pa.binary())],
                                             ["doc_id", "n_words", "features"])
    return task


def code_type(buckets: int) -> str:
    """The smallest type that holds a bucket's number."""
    return "<u2" if buckets <= 1 << 16 else "<u4"


def _bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket; each task sends its buckets' sums."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column("features").to_pylist():
                total += np.bincount(np.frombuffer(features, code_type(buckets)), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in scanned.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        total[row[0]] = row[1]  # as many rows as buckets
    return total


def bucket_gains(collection: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the log share of each bucket is higher in the target, rounded down; counts start at 1."""
    n, all_s, all_t = len(collection), int(collection.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_s + n) / ((s + 1) * (all_t + n))))
                     for s, t in zip(collection.tolist(), target.tolist())], np.int64)


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000,
                    seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every row of ``docs``, ``rank`` null if it is not drawn.

    ``percent`` of the texts with ``least_words`` words or more are drawn,
    rounded down; rank 1 has the highest score, ties go to the smaller id.
    Words are runs of letters, digits and characters outside ASCII; only A-Z
    are lowered.  A null or empty text has no features and a weight of 0.  The
    noise depends on ``seed`` and the id alone, so repeated ids get equal noise;
    a null id counts as an empty one.  ``target`` has a text column of the same
    name; if it is empty, all words are judged against even buckets.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "importance")
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def scan(texts: DataFrame, doc_id: Column, name: str) -> DataFrame:
        chosen = texts.select(doc_id.cast(kind).alias("doc_id"), F.col(text_col).alias("text"))
        return materialize(chosen.mapInArrow(_scan(buckets), f"doc_id {kind}, n_words long, features binary"), f"{folder}/{name}")

    scanned, wanted = scan(docs, F.col(id_col), "scanned"), scan(target, F.lit(None), "target")
    gains = bucket_gains(_bucket_counts(scanned, buckets), _bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(features, code_type(buckets)) for features in batch.column("features").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("n_words"), pa.array(list(map(len, found)), pa.int64()),
                pa.array([int(gains[x].sum()) for x in found], pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    weighed = scanned.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), f"{folder}/scored")
    enough = F.col("n_words") >= least_words
    places = scored.where(enough).count() * percent // 100
    # Texts that are too short come last, so places count only the others.
    ordered = sequential_index(scored.withColumn("_short", ~enough).withColumn("_down", -F.col("score")),
                               ["_short", "_down", "doc_id"], "_place")
    return ordered.select("doc_id", "n_words", "n_features", "weight", "score",
                          F.when(F.col("_place") < places, F.col("_place") + 1).alias("rank"))
