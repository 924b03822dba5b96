"""A file format for token ids in which every token can be addressed directly.

Ids are cut into chunks of bits.  The first level holds the low bits of every
id; a bitmap marks the ids that go on, and only those have a chunk in the next
level.  A rank directory counts the marks before every 512th place, so the
place of an id's next chunk follows from one count and the marks of at most 64
bytes.  Small ids, which vocabularies give to common tokens, take few bits, and
a single token is read without decoding the ones around it.

A store is a folder with two Parquet tables.  ``segments`` holds the ids of all
documents, laid end to end in ascending order of document id.  Its parts follow
each other in that order, and each is cut into segments of equal length, so
division finds the segment of a token.  ``parts`` says where each part starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from corpusflow.llm.hashing import shift_crcs
from corpusflow.llm.vocabularies import part_table
from corpusflow.session import materialize

RANK_EVERY = 512   # places between two entries of a rank directory
SEGMENT = 1 << 20  # tokens in a segment

SEGMENT_FIELDS = ("part int, segment long, n_tokens long, widths array<int>, chunks array<binary>, more array<binary>, "
                  "ranks array<binary>, doc_starts array<long>, doc_tokens array<long>")


# -- one segment ---------------------------------------------------------------------

def chunk_widths(ids: np.ndarray) -> list[int]:
    """Bits of each level that store these ids in the least space, marks included."""
    sizes = np.bincount(np.frexp(ids.astype(np.float64))[1], minlength=1)
    longer = len(ids) - np.cumsum(sizes)  # ids with more bits than this
    longest = max(int(np.flatnonzero(sizes).max(initial=0)), 1)
    best = {longest: (0, [])}
    for done in range(longest - 1, -1, -1):
        rest = len(ids) if done == 0 else int(longer[done])
        best[done] = min((rest * (width + (done + width < longest)) + best[done + width][0], [width, *best[done + width][1]])
                         for width in range(1, longest - done + 1))
    return best[0][1]


def encode_segment(ids: np.ndarray) -> dict[str, list]:
    """Cut ids into levels: ``widths``, ``chunks``, ``more`` (marks of ids that go on) and ``ranks`` of each level."""
    out, left = {"widths": chunk_widths(ids), "chunks": [], "more": [], "ranks": []}, ids.astype(np.uint32)
    highest = int(left.max(initial=0)).bit_length()
    for width in out["widths"]:
        bits = (left[:, None] >> np.arange(width, dtype=np.uint32) & np.uint32(1)).astype(np.uint8)
        out["chunks"].append(np.packbits(bits, bitorder="little").tobytes())
        highest -= width
        goes_on = (left >> np.uint32(width)) > 0 if highest > 0 else np.zeros(0, bool)
        marks = np.pad(goes_on, (0, -len(goes_on) % RANK_EVERY)).reshape(-1, RANK_EVERY).sum(axis=1)
        out["more"].append(np.packbits(goes_on, bitorder="little").tobytes())
        out["ranks"].append((np.cumsum(marks) - marks).astype("<u4").tobytes())
        left = left[goes_on] >> np.uint32(width) if highest > 0 else left[:0]
    return out


def decode_segment(segment: dict[str, list], count: int) -> np.ndarray:
    """All ids of a segment."""
    ids, places, shift = np.zeros(count, np.uint32), np.arange(count), 0
    for width, chunks, more in zip(segment["widths"], segment["chunks"], segment["more"]):
        bits = np.unpackbits(np.frombuffer(chunks, np.uint8), count=len(places) * width, bitorder="little")
        values = bits.reshape(-1, width) @ (1 << np.arange(width, dtype=np.uint32))
        ids[places] |= values.astype(np.uint32) << np.uint32(shift)
        if not more:
            break
        places = places[np.unpackbits(np.frombuffer(more, np.uint8), count=len(places), bitorder="little").view(bool)]
        shift += width
    return ids


def read_token(segment: dict[str, list], place: int) -> int:
    """The id at ``place`` of a segment, from the bytes that hold it and its marks alone."""
    value = shift = 0
    for width, chunks, more, ranks in zip(segment["widths"], segment["chunks"], segment["more"], segment["ranks"]):
        first, last = place * width, (place + 1) * width
        found = int.from_bytes(chunks[first // 8:(last + 7) // 8], "little") >> first % 8
        value |= (found & ((1 << width) - 1)) << shift
        if not more or not more[place // 8] >> place % 8 & 1:
            break
        block = place // RANK_EVERY
        before = int.from_bytes(more[block * RANK_EVERY // 8:place // 8 + 1], "little") & ((1 << place - block * RANK_EVERY) - 1)
        place, shift = int.from_bytes(ranks[4 * block:4 * block + 4], "little") + before.bit_count(), shift + width
    return value


# -- writing --------------------------------------------------------------------------

def _write_segments(vocabulary: bytes, end: int, length: int, schema: pa.Schema):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, tail = part_table(vocabulary), np.array([end], "<u4").tobytes()
        held, held_tokens, total, number = [], 0, 0, 0  # ids not yet written, tokens seen, segments written
        docs: list[tuple] = []                          # (id, start, tokens) of the documents that reach into them

        def segment(count: int) -> pa.RecordBatch:
            nonlocal held, held_tokens, number, docs
            ids = b"".join(held)
            held, held_tokens = [ids[4 * count:]], held_tokens - count
            row = encode_segment(np.frombuffer(ids, "<u4", count)) | {
                "part": part, "segment": number, "n_tokens": count, "doc_ids": [doc[0] for doc in docs],
                "doc_starts": [doc[1] for doc in docs], "doc_tokens": [doc[2] for doc in docs]}
            number += 1
            docs = [doc for doc in docs if doc[1] + doc[2] > number * length]
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else None
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = table.ids(text.as_py()) + tail
                count = len(ids) // 4
                docs.append((doc_id, total, count))
                held.append(ids)
                held_tokens, total = held_tokens + count, total + count
                while held_tokens >= length:
                    yield segment(length)
        if held_tokens:
            yield segment(held_tokens)
    return task


def write_token_store(docs: DataFrame, vocabulary: bytes, folder: str, end: int = 0, segment: int = SEGMENT,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write their ids as a new token store at ``folder``.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file.  Each document
    ends with the id ``end``; a null or empty text is that id alone.  Documents
    lie in ascending order of their id, null first; rows with the same id lie
    side by side, in the order of a hash of their texts.
    """
    spark = docs.sparkSession
    kind = docs.select(id_col).schema[0].dataType
    fields = f"{SEGMENT_FIELDS}, doc_ids array<{kind.simpleString()}>"
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["doc_id", "tie"]
    ranged = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("tie"), text.alias("text"))
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
              .select("doc_id", "text", F.spark_partition_id().alias("part")))
    schema = to_arrow_type(spark.createDataFrame([], fields).schema)
    written = materialize(ranged.mapInArrow(_write_segments(vocabulary, end, segment, pa.schema(list(schema))), fields),
                          f"{folder}/segments")
    # One row for each part, as many as there are shuffle partitions.
    parts = written.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts.select("part", (F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")).alias("part_start"),
                 "n_tokens", F.lit(segment).alias("segment_tokens")).coalesce(1).write.parquet(f"{folder}/parts")


# -- reading --------------------------------------------------------------------------

def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """CRC-32 of the ids of each document in each segment, moved to its place in the document's own CRC-32."""
    for batch in batches:
        for number in range(batch.num_rows):
            row = batch.slice(number, 1)
            segment = {name: row.column(name)[0].as_py() for name in ("widths", "chunks", "more", "ranks")}
            begin, count = row.column("first")[0].as_py(), row.column("n_tokens")[0].as_py()
            ids = decode_segment(segment, count).astype("<u4").tobytes()
            starts, totals = (np.array(row.column(name)[0].as_py(), np.int64) for name in ("doc_starts", "doc_tokens"))
            low, high = np.maximum(starts - begin, 0), np.minimum(starts + totals - begin, count)
            crcs = np.fromiter((crc32(ids[4 * a:4 * b]) for a, b in zip(low, high)), np.uint32, len(low))
            after = 4 * (starts + totals - begin - high)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(row.column("part")[0], len(low)), pa.array(starts), row.column("doc_ids")[0].values,
                 pa.array(high - low), pa.array(shift_crcs(crcs, after).astype(np.int64))],
                ["part", "doc_start", "doc_id", "n_tokens", "crc"])


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document of a store, read from its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of the document's ids as little-endian 32-bit numbers.
    """
    segments, parts = spark.read.parquet(f"{folder}/segments"), spark.read.parquet(f"{folder}/parts")
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    with_place = segments.join(F.broadcast(parts.select("part", "segment_tokens")), "part").withColumn(
        "first", F.col("segment") * F.col("segment_tokens"))
    pieces = with_place.mapInArrow(_read_documents, f"part int, doc_start long, doc_id {kind}, n_tokens long, crc long")
    # A document that crosses segments has a piece in each; their moved CRCs add up to that of the whole.
    whole = pieces.groupBy("part", "doc_start").agg(F.first("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                                                    F.bit_xor("crc").alias("ids_crc32"))
    return whole.join(F.broadcast(parts.select("part", "part_start")), "part").select(
        "doc_id", (F.col("part_start") + F.col("doc_start")).alias("start"), "n_tokens", "ids_crc32")


def _read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["positions"], pa.int64()),
                 pa.array([read_token(row, at - row["begin"]) for at in row["positions"]], pa.int64())], ["position", "token"])


def tokens_at(spark: SparkSession, folder: str, positions: DataFrame) -> DataFrame:
    """(position, token) for each distinct value of the column ``position``, counted over the whole store from 0.

    Positions outside the store are left out.  Only the segments asked for are
    read, and in them only the bytes of the tokens asked for.
    """
    segments, parts = spark.read.parquet(f"{folder}/segments"), spark.read.parquet(f"{folder}/parts")
    inside = (F.col("position") >= F.col("part_start")) & (F.col("position") < F.col("part_start") + F.col("n_tokens"))
    asked = (positions.select(F.col("position").cast("long")).distinct().join(F.broadcast(parts), inside)
             .withColumn("segment", F.floor((F.col("position") - F.col("part_start")) / F.col("segment_tokens")))
             .groupBy("part", "segment").agg(
                 F.collect_list("position").alias("positions"),  # at most as many as a segment has tokens
                 F.first(F.col("part_start") + F.col("segment") * F.col("segment_tokens")).alias("begin")))
    columns = ["widths", "chunks", "more", "ranks", "begin", "positions"]
    return segments.join(asked, ["part", "segment"]).select(*columns).mapInArrow(_read_tokens, "position long, token long")
