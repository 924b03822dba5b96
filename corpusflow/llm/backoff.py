"""Score texts by how usual their word sequences are in the collection.

A word is predicted from the two before it.  Stupid backoff takes the share of
that word among all that followed the same context; a sequence seen too seldom
falls back to a shorter context at a fixed penalty.

Texts are dealt to blocks.  A block sends each of its distinct word sequences
once, with its count, to the task that adds up that range of sequences, and
gets the collection's counts back in the same order.  Words and pairs come
first: three words can only be known if both pairs in them are, so only those
are counted at all.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.llm.hashing import U64, mix64, seeded, word_codes

ORDER = 3
PENALTY = log(0.4)       # for each word of context given up
LEAST = 2                # occurrences that make a sequence known
BLOCK_BYTES = 8_000_000  # of text that a task works on at once
START = U64(1)           # code of the two places before a text
_WEIGHTS = seeded(21, ORDER) | U64(1)
_SENT = "size int, range long, block long, codes binary, n binary, ends binary"
_COUNTED = "size int, range long, block long, n binary, ends binary"


def level(text: str) -> list[str]:
    """The words of a text; case and white space are levelled."""
    return text.lower().split()


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with their lowest bytes first and their highest, mostly 0, last; their size goes before."""
    planes = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers of :func:`pack`."""
    planes = pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


class Places:
    """The places of some texts one after another: two before each text, then its words."""

    def __init__(self, texts: pa.ChunkedArray):
        found = []
        for text in texts:
            found += [np.full(2, START), word_codes([word.encode("utf-8", "surrogatepass") for word in level(text.as_py())])]
        self.sizes = np.array([len(codes) for codes in found[1::2]])
        self.codes = np.concatenate(found)
        self.last = np.cumsum(self.sizes + 2) - 1
        first = self.last - self.sizes - 1
        inside = np.ones(len(self.codes), bool)
        inside[first] = False
        self.inside = np.flatnonzero(inside)  # where a context can end
        inside[first + 1] = False
        self.words = np.flatnonzero(inside)

    def sequences(self, size: int, at: np.ndarray) -> np.ndarray:
        """Codes of the ``size`` places that end at each of ``at``."""
        with np.errstate(over="ignore"):
            total = self.codes[at] * _WEIGHTS[0] + U64(size - 1)
            for back in range(1, size):
                total += self.codes[at - back] * _WEIGHTS[back]
        return mix64(total)


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and how often each occurs."""
    codes = np.sort(codes)
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)])
    return codes[starts], np.diff(starts, append=len(codes))


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, int]:
    """The place of each code among the distinct ones in order, and their number."""
    order = np.argsort(codes)
    ordered, places = codes[order], np.empty(len(codes), np.int64)
    places[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])[:len(codes)])
    return places, int(places.max(initial=-1)) + 1


def _by_range(size: int, block: int, ranges: int, codes: np.ndarray, n: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Distinct codes in order and their counts, a row for each range of codes."""
    cuts = np.searchsorted((codes >> U64(32)) * U64(ranges) >> U64(32), np.arange(ranges + 1, dtype=U64))
    held = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[i], cuts[i + 1]) for i in held]
    columns = {"codes": [np.diff(codes[p], prepend=U64(0)) for p in parts], "n": [n[p] for p in parts], "ends": [ends[p] for p in parts]}
    return pa.table({"size": np.full(len(held), size, np.int32), "range": held, "block": np.full(len(held), block),
                     **{name: pa.array(map(pack, values), pa.binary()) for name, values in columns.items()}})


def _add_up(rows: pa.Table) -> pa.Table:
    """The counts of all blocks for a range of codes, in each block's own order."""
    codes, n, ends = ([unpack(x) for x in rows[name].to_pylist()] for name in ("codes", "n", "ends"))
    cuts = np.cumsum([len(x) for x in codes])[:-1]
    places, size = _numbered(np.concatenate([np.cumsum(x, dtype=U64) for x in codes]))
    n, ends = (np.split(np.bincount(places, np.concatenate(x), size)[places], cuts) for x in (n, ends))
    return pa.table({"size": rows["size"], "range": rows["range"], "block": rows["block"], "n": pa.array(map(pack, n), pa.binary()),
                     "ends": pa.array(map(pack, ends), pa.binary())})


def _received(counts: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What a block got back for its sequences of ``size`` places: their counts, and how often a text ends with them."""
    rows = sorted((row for row in counts.to_pylist() if row["size"] == size), key=lambda row: row["range"])
    return tuple(np.concatenate([np.empty(0, U64), *[unpack(row[name]) for row in rows]]).astype(np.int64) for name in ("n", "ends"))


class ShortCounts:
    """The collection's counts of the words and pairs of a block, by place."""

    def __init__(self, places: Places, counts: pa.Table):
        self.n, self.followed = np.zeros((2, 2, len(places.codes)), np.int64)  # each for words and for pairs
        for size in (1, 2):
            n, ends = _received(counts, size)
            if size == 1:  # code 0 comes first
                self.total, n, ends = n[0], n[1:], ends[1:]
            at, _ = _numbered(places.sequences(size, places.inside))
            self.n[size - 1, places.inside], self.followed[size - 1, places.inside] = n[at], (n - ends)[at]
        known = (self.n[1, places.words] >= LEAST) & (self.followed[1, places.words - 1] >= LEAST)
        self.likely = places.words[known]  # where three known words can end


def _send_short(ranges: int) -> Callable[[pa.Table], pa.Table]:
    def send(texts: pa.Table) -> pa.Table:
        places, block, sent = Places(texts["text"]), texts["block"][0].as_py(), []
        for size in (1, 2):
            codes, n = _distinct(places.sequences(size, places.inside))
            ends = np.bincount(np.searchsorted(codes, places.sequences(size, places.last)), minlength=len(codes))
            if size == 1:  # code 0 stands for no context at all, which every word follows
                codes, n, ends = np.append(U64(0), codes), np.append(len(places.words), n), np.append(0, ends)
            sent.append(_by_range(size, block, ranges, codes, n, ends))
        return pa.concat_tables(sent)
    return send


def _send_long(ranges: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(texts: pa.Table, counts: pa.Table) -> pa.Table:
        places = Places(texts["text"])
        codes, n = _distinct(places.sequences(3, ShortCounts(places, counts).likely))
        return _by_range(3, texts["block"][0].as_py(), ranges, codes, n, np.zeros_like(n))
    return send


def _score(texts: pa.Table, counts: pa.Table) -> pa.Table:
    places = Places(texts["text"])
    short, words = ShortCounts(places, counts), places.words
    scores = np.zeros(len(places.codes))
    scores[words] = np.log(short.n[0, words] / short.total) + 2 * PENALTY
    pairs = words[short.n[1, words] >= LEAST]
    scores[pairs] = np.log(short.n[1, pairs] / short.followed[0, pairs - 1]) + PENALTY
    at, _ = _numbered(places.sequences(3, short.likely))
    n = _received(counts, 3)[0][at]
    known = short.likely[n >= LEAST]
    scores[known] = np.log(n[n >= LEAST] / short.followed[1, known - 1])
    sums = np.add.reduceat(scores, places.last - places.sizes - 1)
    per_word = pa.array(sums / np.maximum(places.sizes, 1), mask=places.sizes == 0)
    return pa.table({"doc_id": texts["doc_id"], "n_words": places.sizes, "log_prob": sums, "per_word": per_word})


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, log_prob, per_word): log scores of each text under the counts of all texts.

    ``per_word`` is the mean natural-log score of a word; the lower, the
    stranger the text.  A null or blank text has no words, a ``log_prob`` of 0
    and a null ``per_word``.  One row comes back for each input row; ids may be
    null or repeat.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK_BYTES))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")

    def counted(sent: DataFrame) -> DataFrame:
        return sent.groupBy("range").applyInArrow(_add_up, _COUNTED).repartition("block")

    by_block = texts.groupBy("block")
    short = counted(by_block.applyInArrow(_send_short(blocks), _SENT))
    long = counted(by_block.cogroup(short.groupBy("block")).applyInArrow(_send_long(blocks), _SENT))
    schema = T.StructType([texts.schema["doc_id"], *[T.StructField(*field) for field in (
        ("n_words", T.LongType()), ("log_prob", T.DoubleType()), ("per_word", T.DoubleType()))]])
    return by_block.cogroup(short.union(long).groupBy("block")).applyInArrow(_score, schema)
