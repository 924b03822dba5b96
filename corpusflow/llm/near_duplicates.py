"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its 5-word shingles (lower-cased A-Z, words split at
ASCII white space); two documents are linked when the Jaccard similarity of
their sets reaches a threshold, and linked documents form a group.

1. Each document gets a signature of 128 minimum hashes.  Documents with equal
   sets are represented by one set from here on, so exact copies never meet.
2. Every order of the forest reads the signature in another column sequence.
   Sets that share no short prefix with any other set in any order are alone.
3. The others are sorted in each order.  Neighbours with a long common prefix
   are candidates, at whatever depth the region has: where a region is crowded,
   the nearest neighbours in the sort order agree on more columns.  A parity
   sketch of each full set gives a lower bound of how many shingles two sets
   do not share, so candidates below the threshold are mostly known without
   their full sets.
4. Candidates are confirmed on the full shingle sets.  A task sends only the
   candidates that would join two groups, since a pair inside one group changes
   nothing.  Rounds repeat with more candidates for each set, without the pairs
   that failed, until no untested candidate could join two groups.
5. Neighbours in the sort order are only some of the partners in a region with
   more sets than a task looks at.  There, every two sets that are still in
   different groups are compared by their sketches, block by block, and
   confirmed in the same rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.hashing import U64, mix64, seeded, window_codes, word_codes
from corpusflow.operators.components import connected_components
from corpusflow.session import materialize, run_dir

COLUMNS = 128  # minimum hashes in a signature
ORDERS = 32    # sorted orders in the forest
FLOOR = 5      # columns that two sets must agree on to be neighbours at all
REACH = 64     # sorted neighbours looked at on either side
BLOCK = 4096   # sets of a crowded region that one task compares with as many others
PARITY_BITS = 2048

_UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_A = (seeded(11, COLUMNS) >> U64(32)).astype(np.uint32) | np.uint32(1)
_B = (seeded(12, COLUMNS) >> U64(32)).astype(np.uint32)
_ORDER = np.stack([np.argsort(seeded(100 + t, COLUMNS)) for t in range(ORDERS)])


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_UPPER_TO_LOWER).split()
    if not words:
        return np.empty(0, U64)
    return np.unique(window_codes(word_codes(words), min(size, len(words))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """128 minimum hashes of a non-empty set, as 8-bit values."""
    low = np.full(COLUMNS, 0xFFFFFFFF, np.uint32)
    with np.errstate(over="ignore"):
        for start in range(0, len(shingles), 2048):
            part = (shingles[start:start + 2048] >> U64(32)).astype(np.uint32)[:, None]
            np.minimum(low, (part * _A + _B).min(axis=0), out=low)
    return (mix64(low.astype(U64) + U64(1)) >> U64(56)).astype(np.uint8)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one of 2048 bits.

    Shared shingles cancel out between two sets, so the number of bits in which
    their sketches differ never exceeds the number of shingles not shared.
    """
    bits = np.bincount((shingles & U64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(bits.astype(np.uint8))


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, names, signatures, sketches = [], [], [], []
        for text in batch["text"]:
            found = shingle_set(text)
            sizes.append(len(found))
            names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signatures.append(signature(found).tobytes() if len(found) else None)
            sketches.append(parity(found).tobytes() if len(found) else None)
        yield pd.DataFrame({"text_key": batch["text_key"], "doc_id": batch["doc_id"], "n_shingles": sizes,
                            "set_key": names, "signature": signatures, "sketch": sketches})


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hash per order of the first FLOOR columns of each signature."""
    weights = seeded(13, FLOOR)
    for batch in batches:
        if len(batch):
            columns = np.stack([np.frombuffer(s, np.uint8) for s in batch["signature"]]).astype(U64)
            with np.errstate(over="ignore"):
                keys = np.stack([mix64((columns[:, _ORDER[t, :FLOOR]] * weights).sum(axis=1) + U64(t))
                                 for t in range(ORDERS)], axis=1).astype(np.int64)
            yield pd.DataFrame({"name": batch["name"], "keys": list(keys)})


def _arrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per set and order, with the signature in that order's column sequence."""
    for batch in batches:
        if len(batch):
            columns = np.stack([np.frombuffer(s, np.uint8) for s in batch["signature"]])
            for t in range(ORDERS):
                yield batch.drop(columns="signature").assign(
                    tree=t, ordered=[row.tobytes() for row in columns[:, _ORDER[t]]])


def _root(parent: dict, node):
    while parent.setdefault(node, node) != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node


class _Choice:
    """Picks the untested candidates that could join two groups, and up to ``partners`` more for each set."""

    def __init__(self, rows: pd.DataFrame, group: np.ndarray, partners: int):
        self.names, self.failed = rows["name"].to_numpy(), rows["failed"].to_numpy()
        self.group, self.partners = group, partners
        self.parent, self.used, self.sets = {}, np.zeros(len(rows), int), {}

    def _has_failed(self, near: int, far: int) -> bool:
        if self.failed[near] is None:
            return False
        if near not in self.sets:
            self.sets[near] = set(self.failed[near])
        return self.names[far] in self.sets[near]

    def pick(self, found: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of names out of ``found`` (near, far, alike), the most alike first."""
        out = []
        for near, far in found[:2, np.argsort(-found[2], kind="stable")].T.astype(int):
            a, b = _root(self.parent, self.group[near]), _root(self.parent, self.group[far])
            if a == b and self.used[near] >= self.partners and self.used[far] >= self.partners:
                continue
            if self._has_failed(near, far):
                continue
            self.parent[a] = b
            self.used[near] += 1
            self.used[far] += 1
            out.append((min(self.names[near], self.names[far]), max(self.names[near], self.names[far])))
        return out


def _similar(near, far, size: np.ndarray, sketch: np.ndarray, columns: np.ndarray, percent: int) -> np.ndarray:
    """(near, far, alike) for the pairs of positions that can reach the threshold."""
    fits = 100 * np.minimum(size[near], size[far]) >= percent * np.maximum(size[near], size[far])
    near, far = near[fits], far[fits]
    unshared = np.bitwise_count(sketch[near] ^ sketch[far]).sum(axis=1, dtype=np.int64)
    both = size[near] + size[far]
    fits = (100 + percent) * unshared <= (100 - percent) * both
    near, far = near[fits], far[fits]
    return np.stack([near, far, (columns[near] == columns[far]).mean(axis=1)])


def _neighbours(percent: int, partners: int):
    """Task over sorted rows: the untested neighbour pairs that could join two groups."""
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            fresh = 0 if kept is None else len(kept)
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            kept = rows.tail(REACH)
            columns = np.stack([np.frombuffer(s, np.uint8) for s in rows["ordered"]])
            sketch = np.stack([np.frombuffer(s, U64) for s in rows["sketch"]])
            tree, size = rows["tree"].to_numpy(), rows["n_shingles"].to_numpy().astype(np.int64)
            group = pd.factorize(rows["label"])[0]
            start = np.zeros(len(rows), bool)
            start[1:] = (tree[1:] == tree[:-1]) & (columns[1:, :FLOOR] == columns[:-1, :FLOOR]).all(axis=1)
            region = np.cumsum(~start)
            found = []
            for step in range(1, min(REACH, len(rows) - 1) + 1):
                near = np.flatnonzero(region[step:] == region[:-step])
                if not len(near):
                    break
                near = near[near + step >= fresh]
                near = near[group[near] != group[near + step]]
                found.append(_similar(near, near + step, size, sketch, columns, percent))
            if found:
                yield pd.DataFrame(_Choice(rows, group, partners).pick(np.concatenate(found, axis=1)),
                                   columns=["src", "dst"])
    return task


def _across(percent: int, partners: int):
    """Task over two blocks of a region, or one with itself: the untested pairs that could join two groups."""
    def task(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_shingles", "name"], ignore_index=True)
        columns = np.stack([np.frombuffer(s, np.uint8) for s in rows["signature"]])
        sketch = np.stack([np.frombuffer(s, U64) for s in rows["sketch"]])
        size, block = rows["n_shingles"].to_numpy().astype(np.int64), rows["block"].to_numpy()
        group = pd.factorize(rows["label"])[0]
        within = rows["low"].iat[0] == rows["high"].iat[0]
        # Two sets of the largest group need no comparison, so one side of each pair is outside it.
        outside = group != np.bincount(group).argmax()
        last = np.searchsorted(size, size * 100 // percent, side="right")
        first = np.searchsorted(size, -(-size * percent // 100), side="left")
        choice, out = _Choice(rows, group, partners), []
        for near in np.flatnonzero(outside):
            far = np.arange(first[near], last[near])
            far = far[(group[far] != group[near]) & (within | (block[far] != block[near])) & (~outside[far] | (far > near))]
            out += choice.pick(_similar(np.full(len(far), near), far, size, sketch, columns, percent))
        return pd.DataFrame(out, columns=["src", "dst"])
    return task


def _common(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(a, U64), np.frombuffer(b, U64), assume_unique=True))
                      for a, b in zip(left, right)], dtype="int64")


def _shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingle_set(text).tobytes())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with ``linked``: whether their full sets are similar enough."""
    one = sets.select(F.col("name").alias("src"), F.col("shingles").alias("a"), F.col("n_shingles").alias("n_a"))
    two = sets.select(F.col("name").alias("dst"), F.col("shingles").alias("b"), F.col("n_shingles").alias("n_b"))
    common = F.pandas_udf(_common, "long")
    return (pairs.join(one, "src").join(two, "dst").withColumn("common", common("a", "b"))
            .select("src", "dst", (100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
                    .alias("linked")))


def _with_groups(sets: DataFrame, labels: DataFrame | None, tested: DataFrame | None) -> DataFrame:
    """Add ``label``, the group of each set so far, and ``failed``, the sets it was compared with in vain."""
    if labels is None:
        return sets.withColumns({"label": F.col("name"), "failed": F.lit(None).cast("array<long>")})
    no = tested.where("not linked")
    no = (no.union(no.select("dst", "src", "linked")).groupBy(F.col("src").alias("name"))
          .agg(F.collect_set("dst").alias("failed")))
    return sets.join(labels, "name", "left").join(no, "name", "left").withColumn("label", F.coalesce("label", "name"))


def _full_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(name, n_shingles, shingles) for the sets in ``pairs``."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    return (texts.join(ends, "name", "left_semi")
            .select("name", "n_shingles", F.pandas_udf(_shingles, "binary")("text").alias("shingles")))


def _components(tested: DataFrame) -> DataFrame:
    return connected_components(tested.where("linked").select("src", "dst")).withColumnRenamed("node", "name")


def _crowd_pairs(regions: DataFrame, sets: DataFrame, labels: DataFrame | None, tested: DataFrame | None, percent: int,
                 partners: int) -> DataFrame:
    """Untested pairs that could join two groups, from all pairs of sets in each of ``regions`` (name, key, count)."""
    state = _with_groups(sets, labels, tested).select(
        "name", "label", "failed", "n_shingles", "sketch", "signature")
    labelled = regions.join(state.select("name", "label"), "name")
    mixed = labelled.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b").select("key")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    cells = (regions.join(mixed, "key", "left_semi")
             .withColumns({"block": F.pmod(F.xxhash64("name"), blocks).cast("int"), "blocks": blocks})
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "name", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (cells.join(state, "name").groupBy("key", "low", "high")
            .applyInPandas(_across(percent, partners), "src long, dst long").distinct())


def _set_links(sets: DataFrame, texts: DataFrame, percent: int, folder: str) -> DataFrame | None:
    """(name, label) for the sets that are linked with another set."""
    alone = (sets.select("name", "signature").mapInPandas(_prefixes, "name long, keys array<long>")
             .select("name", F.explode("keys").alias("key")))
    shared = alone.groupBy("key").count().where("count > 1")
    crowded = alone.join(shared, "key", "left_semi").select("name").distinct()
    near = materialize(sets.join(crowded, "name", "left_semi"), f"{folder}/crowded")
    regions = materialize(alone.join(shared.where(F.col("count") > REACH + 1), "key"), f"{folder}/regions")
    everyone = near
    # Only these texts are looked at again, so the whole collection is shuffled once.
    texts = materialize(near.select("name", "n_shingles", "text_key").join(texts, "text_key").select("name", "n_shingles", "text"),
                        f"{folder}/texts")
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels, tested, full, turn = None, None, None, 0
    while True:
        ordered = _with_groups(near, labels, tested).select(
            "name", "n_shingles", "label", "failed", "sketch", "signature").mapInPandas(
            _arrange, "name long, n_shingles int, label long, failed array<long>, sketch binary, tree int, "
                      "ordered binary")
        pairs = (ordered.repartitionByRange(parts, "tree", "ordered").sortWithinPartitions("tree", "ordered")
                 .mapInPandas(_neighbours(percent, 4 ** turn - 1), "src long, dst long").distinct())
        pairs = materialize(pairs, f"{folder}/pairs-{turn}")
        if pairs.isEmpty():
            break
        if full is None:
            # Sets without a candidate among their neighbours can only have one in a crowded region.
            ends = pairs.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
            near = materialize(near.join(ends, "name", "left_semi"), f"{folder}/near")
            full = materialize(_full_sets(pairs, texts), f"{folder}/sets")
        result = materialize(_confirmed(pairs, full, percent), f"{folder}/tested-{turn}")
        tested = result if tested is None else tested.union(result)
        labels = _components(tested)
        if turn == 0 and result.where("not linked").isEmpty():
            # Every candidate was in one group with its neighbours, and all groups held together.
            break
        turn += 1
    if regions.isEmpty():
        return labels
    turn = 0
    while True:
        pairs = materialize(_crowd_pairs(regions, everyone, labels, tested, percent, 4 ** turn - 1),
                            f"{folder}/crowd-pairs-{turn}")
        if pairs.isEmpty():
            return labels
        full = materialize(_full_sets(pairs, texts), f"{folder}/crowd-sets-{turn}")
        result = materialize(_confirmed(pairs, full, percent), f"{folder}/crowd-tested-{turn}")
        tested = result if tested is None else tested.union(result)
        labels = _components(tested)
        turn += 1


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group each distinct text with its near copies.

    Returns (text_key, n_shingles, component_id, group_key), one row per
    distinct text; ``text_key`` is ``text_key(text_col)``.  ``component_id`` is
    the smallest id of all rows in the group, null if none of them has an id.
    ``group_key`` tells groups apart even where ids repeat.  A null
    text counts as an empty one; texts without words are linked with nothing,
    and get a null ``component_id`` and ``group_key``.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", text_key("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = materialize(
        texts.mapInPandas(_sign, f"text_key string, doc_id {kind}, n_shingles int, set_key binary, signature binary, "
                                 "sketch binary"),
        f"{folder}/signed")
    sets = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("low"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("sketch").alias("sketch"), F.min("text_key").alias("text_key")).withColumn(
            "name", F.xxhash64("set_key"))
    sets = materialize(sets, f"{folder}/distinct")
    sources = texts.select("text_key", "text").dropDuplicates(["text_key"])
    labels = _set_links(sets, sources, percent, folder)
    lows = sets.select("set_key", "low", "name")
    lows = lows.withColumn("label", F.col("name")) if labels is None else lows.join(labels, "name", "left").withColumn(
        "label", F.coalesce("label", "name"))
    smallest = lows.groupBy("label").agg(F.min("low").alias("component_id"))
    groups = lows.join(smallest, "label").select("set_key", "component_id", F.col("label").alias("group_key"))
    return (signed.groupBy("text_key").agg(F.first("n_shingles").alias("n_shingles"), F.first("set_key").alias("set_key"))
            .join(groups, "set_key", "left").select("text_key", "n_shingles", "component_id", "group_key"))


def text_key(column: str):
    """The digest by which equal texts are recognised; a null text is an empty one."""
    return F.md5(F.coalesce(F.col(column), F.lit("")))


def keep_one_per_group(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop near duplicates: of each group only the row with the smallest id stays.

    All columns of ``docs`` are kept.  Of rows that repeat the id too, one
    stays.  Rows without any word are never duplicates and all stay.
    """
    names = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    groups = near_duplicate_groups(docs, percent, id_col, text_col)
    keyed = docs.select(row, text_key(text_col).alias("text_key"), F.col(id_col).alias("id"))
    joined = keyed.join(groups.select("text_key", "component_id", "group_key"), "text_key", "left")
    grouped = joined.where("group_key is not null and id <=> component_id").dropDuplicates(["group_key"])
    single = joined.where("group_key is null")
    return grouped.select("row.*").union(single.select("row.*"))
