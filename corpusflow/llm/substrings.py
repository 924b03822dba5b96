"""Remove text that repeats elsewhere, byte for byte.

A byte goes when it lies in a string of ``length`` bytes that also starts at
another place of the collection.  To find these strings, places of the texts
are sorted into buckets by what follows them, as a suffix array would, and the
buckets are refined by the identifiers of buckets at later offsets: a string of
2n bytes is named by the names of its two halves, over and over.  Names are
hashes of content, so all tasks agree on them without numbering buckets.

Only some places need a bucket.  Of the half-length strings inside a window of
``length`` bytes, the one with the smallest name is the window's anchor, and
equal windows have equal anchors at equal distance.  So

1. each text lists its anchors, with the range of windows that share each;
2. anchors with a name of their own are done: nothing repeats there;
3. buckets are refined by the names of the first and last window of the range:
   where these agree, the whole range is repeated;
4. only where one anchor has different surroundings, the windows of one place
   for each kind of surroundings are named and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.hashing import U64, mix64
from corpusflow.session import materialize, run_dir

STRIDE = 1 << 20  # windows of a text that are named at once


def _pair(names: np.ndarray, distance: int) -> np.ndarray:
    """Names of strings made of the string at each place and the one ``distance`` on."""
    with np.errstate(over="ignore"):
        return mix64(names[:-distance] * U64(0x9E3779B97F4A7C15) + names[distance:])


def string_names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at each place, from names of shorter ones."""
    names, size = data.astype(U64) + U64(1), 1
    while 2 * size <= length:
        names = _pair(names, size)
        size *= 2
    return _pair(names, length - size) if size < length else names


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(U64).max, U64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def anchors(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor name, name of its surroundings, first window, last window) of a text, in strides."""
    half = length // 2
    for base in range(0, max(len(data) - length + 1, 0), STRIDE):
        part = np.frombuffer(data, np.uint8, min(STRIDE + length - 1, len(data) - base), base)
        halves = string_names(part, half)
        windows = _pair(halves, length - half)
        # The leftmost of equal names wins, which depends on nothing outside the window.
        places = U64((1 << 21) - 1)
        least = _sliding_minimum((halves & ~places) | np.arange(len(halves), dtype=U64), length - half + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], len(least)) - 1
        at = (least[first] & places).astype(np.int64)
        shape = ((at - first) * length + (last - at) + length).astype(U64)
        with np.errstate(over="ignore"):
            around = mix64(windows[first] + mix64(windows[last] + mix64(shape)))
        yield halves[at], around, first + base, last + base


def _gathered(parts: Iterator[tuple[np.ndarray, ...]], names: list[str], rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Join the arrays of many texts into frames of about ``rows`` rows."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= rows:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Ranges of windows as single numbers, which keeps rows and lists of them small."""
    return (first << 32) | last


def _list_anchors(length: int):
    def of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for name, around, first, last in anchors(text.encode("utf-8"), length):
                    yield (name.view(np.int64), around.view(np.int64), np.full(len(first), key), _ranges(first, last))

    return lambda batches: _gathered(of_texts(batches), ["anchor", "around", "key", "range"])


def _name_windows(length: int):
    half = length // 2

    def of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for key, text, spans in zip(batch["key"], batch["text"], batch["spans"]):
                data = np.frombuffer(text.encode("utf-8"), np.uint8)
                whole = _pair(string_names(data, half), length - half) if len(data) <= STRIDE else None
                for span in spans:
                    first, last = span["range"] >> 32, span["range"] & 0xFFFFFFFF
                    names = whole[first:last + 1] if whole is not None else _pair(
                        string_names(data[first:last + length], half), length - half)
                    at = np.arange(first, last + 1)
                    yield (names.view(np.int64), np.full(len(at), span["anchor"]), np.full(len(at), key), _ranges(at, at))

    return lambda batches: _gathered(of_texts(batches), ["name", "anchor", "key", "range"])


def _cut(length: int):
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.pop("text"), batch.pop("ranges")):
                data = np.frombuffer(text.encode("utf-8"), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if ranges is not None:
                    np.add.at(edges, ranges >> 32, 1)
                    np.add.at(edges, (ranges & 0xFFFFFFFF) + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                out.append((len(data), int(gone.sum()), turns.reshape(-1, 2).tolist(), data[~gone].tobytes()))
            yield pd.concat([batch, pd.DataFrame(out, columns=["n_bytes", "n_removed", "removed", "kept"])], axis=1)
    return task


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Cut every string of ``length`` bytes that also starts elsewhere out of each text.

    One row for each input row: doc_id, n_bytes, n_removed, removed (list of
    [start, end) byte spans) and kept (the remaining UTF-8 bytes, which may
    begin or end within a character).  All copies of a string go; overlaps
    count, and strings are judged on the texts as given.  Matches never cross
    texts.  A null text is an empty one; ids may be null or repeat, and
    repeated rows are places of their own.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "substrings")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("text", F.length("text")))
    long = texts.where(F.octet_length("text") >= length).select("key", "text")
    listed = long.mapInPandas(_list_anchors(length), "anchor long, around long, key long, range long")
    alike = Window.partitionBy("anchor", "around")
    found = listed.withColumns({
        "copies": F.count(F.lit(1)).over(alike), "first": F.row_number().over(alike.orderBy("key", "range")) == 1,
        "mixed": F.min("around").over(Window.partitionBy("anchor")) != F.max("around").over(Window.partitionBy("anchor"))})
    found = materialize(found.where("copies > 1 or (first and mixed)"), f"{folder}/buckets")

    spans = found.where("first and mixed").groupBy("key").agg(F.collect_list(F.struct("anchor", "range")).alias("spans"))
    open_texts = long.join(spans, "key").dropDuplicates(["key"]).select("key", "text", "spans")
    windows = open_texts.mapInPandas(_name_windows(length), "name long, anchor long, key long, range long")
    repeated = windows.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("name", "anchor"))).where("copies > 1")

    ranges = found.where("copies > 1").select("key", "range").union(repeated.select("key", "range"))
    ranges = ranges.groupBy("key").agg(F.collect_set("range").alias("ranges"))
    return texts.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInPandas(
        _cut(length), f"doc_id {kind}, n_bytes long, n_removed long, removed array<array<long>>, kept binary")
