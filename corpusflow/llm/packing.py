"""Pack documents into training sequences along a space-filling curve.

Documents that use the same tokens should share a sequence.  Each document
becomes a hashed token vector, projected to three dimensions; the Hilbert
curve through that space gives it one sort key, and close keys mean close
vectors.  Documents are laid end to end in key order and cut every ``length``
tokens, so only the very last sequence needs padding.

The sort moves only keys and lengths.  Running totals are taken within each
range of the curve and shifted by the totals of the ranges before it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.hashing import U64, mix64
from corpusflow.llm.vocabularies import blocks, bpe, word_table
from corpusflow.session import materialize, run_dir

DIMENSIONS = 3
BITS = 20  # per dimension
ENDING = re.compile(rb"(?<=[a-z])([.,])(?=[ \t-\r]|$)")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``, coordinates below 2**bits."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    level = 1 << (bits - 1)
    while level > 1:  # turn each sub-cube so that the curve enters where the last one ended
        low = level - 1
        for i, axis in enumerate(axes):
            here = (axis & level) != 0
            swap = np.where(here, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ swap if i else axis
            axes[0] = axes[0] ^ np.where(here, low, swap)
        level >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip, level = np.zeros(len(cells), np.int64), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((axes[-1] & level) != 0, level - 1, 0)
        level >>= 1
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> bit) & 1)
    return key


def _directions(vocabulary: int) -> np.ndarray:
    """A fixed pseudo-random direction for each token id, from its hash."""
    grid = np.arange(vocabulary * DIMENSIONS, dtype=U64).reshape(vocabulary, DIMENSIONS)
    return (mix64(grid + U64(1)) >> U64(11)).astype(np.float64) / 2.0 ** 52 - 1


def curve_keys(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Hilbert key of each document's mean token direction; documents without tokens come first."""
    means = np.array([directions[ids].mean(axis=0) if len(ids) else np.full(DIMENSIONS, -1.0) for ids in documents])
    cells = ((means.reshape(-1, DIMENSIONS) + 1) / 2 * (2 ** BITS - 1)).astype(np.int64)
    return hilbert_keys(cells, BITS)


def _words(text: str) -> list[bytes]:
    """Parts of a text that a lower-casing vocabulary encodes one by one.

    ASCII capitals are lowered and a full stop or comma that ends a word stands
    alone, which the vocabulary would do anyway; there are fewer different parts.
    Parts that may hold a control token or a combining mark keep their capitals,
    since lowering them first can change their tokens.
    """
    data = text.encode("utf-8")
    if data.isascii() and b"<|" not in data:
        return ENDING.sub(rb" \1", data.lower()).split()
    return [part.lower() if part.isascii() and b"<|" not in part else part for part in ENDING.sub(rb" \1", data).split()]


def _encode(vocabulary: bytes, end: int):
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = bpe(vocabulary)
        table = word_table(vocabulary, lambda new: [x.ids for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)])
        directions = _directions(tokenizer.get_vocab_size())
        squeeze = zstandard.ZstdCompressor(level=1)
        tail = np.array([end], "<u4").tobytes()
        for batch in batches:
            packed, counts, keys = [], [], []
            for block in blocks(batch.pop("text")):
                documents = [_words(text) for text in block]
                table.learn(documents)
                coded = [table.ids(words) for words in documents]
                keys.extend(curve_keys([np.frombuffer(ids, "<u4") for ids in coded], directions))
                counts.extend(len(ids) // 4 + 1 for ids in coded)
                packed.extend(squeeze.compress(ids + tail) for ids in coded)
            yield batch.assign(key=keys, doc_tokens=counts, ids=packed)
    return task


def _lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of tokens before each document within this range of the curve."""
    before = 0
    for batch in batches:
        ends = before + batch["doc_tokens"].cumsum()
        yield pd.DataFrame({"row": batch["row"], "part": batch["part"], "before": ends - batch["doc_tokens"],
                            "doc_tokens": batch["doc_tokens"]})
        before = int(ends.iloc[-1]) if len(batch) else before


def _cut(length: int):
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            out = []
            for doc_id, at, total, packed in zip(batch["doc_id"], batch["at"], batch["doc_tokens"], batch["ids"]):
                ids, start = expand.decompress(packed), 0
                while start < total:
                    sequence, offset = divmod(at + start, length)
                    size = min(total - start, length - offset)
                    part = ids[4 * start:4 * (start + size)]
                    out.append((doc_id, start, size, zlib.crc32(part), total, sequence, offset, part))
                    start += size
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                             "offset", "ids"])
    return task


def pack_along_curve(docs: DataFrame, vocabulary: bytes, length: int = 4096, end: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file that lowers
    case, and parts words at white space and punctuation.  One row per piece: doc_id, start (tokens of the
    document before it), length, ids_crc32, doc_tokens, sequence_id, offset in
    the sequence and ids (little-endian 32-bit).  Every document ends with the
    id ``end``; a null or empty text is that id alone.  Ids may be null or
    repeat: each input row is packed once.  An empty table gives no pieces.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "packing")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    coded = materialize(rows.mapInPandas(
        _encode(vocabulary, end), f"row long, doc_id {kind}, key long, doc_tokens long, ids binary"), f"{folder}/coded")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = materialize(
        coded.select("key", "row", "doc_tokens").repartitionByRange(parts, "key", "row").sortWithinPartitions("key", "row")
        .withColumn("part", F.spark_partition_id())
        .mapInPandas(_lay_out, "row long, part int, before long, doc_tokens long"), f"{folder}/laid")
    # One row per range, as many as there are shuffle partitions.
    totals = laid.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    shift = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("shift"))
    at = laid.join(F.broadcast(shift), "part").select("row", (F.col("before") + F.col("shift")).alias("at"))
    return coded.join(at, "row").select("doc_id", "at", "doc_tokens", "ids").mapInPandas(
        _cut(length), f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                      "offset long, ids binary")


def sequences(pieces: DataFrame, length: int = 4096, padding: int = 0) -> DataFrame:
    """Assemble pieces into training rows: sequence_id, n_tokens, ids, and document starts.

    Each sequence is padded to ``length``; at most ``length`` pieces meet in one.
    """
    whole = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.unhex(F.concat(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""),
                              F.repeat(F.lit(padding.to_bytes(4, "little").hex()), (length - F.col("n_tokens")).cast("int"))))
    return whole.select("sequence_id", "n_tokens", joined.alias("ids"), F.col("parts.offset").alias("document_starts"))
