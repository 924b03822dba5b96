"""Find the phrases of each language whose words belong together most.

A phrase of two to four words scores by how often it occurs, measured against
the occurrences of the two parts it can be cut into; its weakest cut counts.
Phrases that mostly occur within a longer one are left to that one.

Words and word pairs are counted in full.  Longer phrases are grown from the
most promising ones first.  No phrase that starts with ``p`` can occur more
often than ``p`` or score more than ``2 * f(p) / (f(first word) + f(p))``, so
once enough phrases have survived above a score, everything with a lower bound
can stay uncounted.  If too few survive, the score is lowered and more grow.

Tasks pass over the texts with bitmaps of hashed phrases that may grow.  A
bitmap has a fixed size; phrases that it lets through by chance are counted for
nothing but change no result, since counts are kept by the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.hashing import U64, mix64, window_codes
from corpusflow.operators.ranking import top_k_per_group
from corpusflow.session import materialize, run_dir

LONGEST = 4
FULL_SCORE = 2_000_000
MAP_BITS = 1 << 26       # places in a bitmap of phrases, 8 MB; a power of two, 2**15 or more
BLOCK = 2_000_000        # characters counted together in a task
#: Capitals become small letters; sentence marks and line ends become breaks, tabs become blanks.
LEVEL = bytes(10 if byte in b".,;:!?\n\x0b\x0c\r" else 32 if byte == 9 else byte + 32 if 65 <= byte <= 90 else byte
              for byte in range(256))
COUNTS = "lang string, phrase string, n long"


# -- inside tasks ---------------------------------------------------------------------

class WordBlock:
    """The words of some texts in one byte array, each followed by one blank, or by a break where a piece ends.

    Words are found, hashed and numbered by whole-array steps; no word becomes
    an object of its own.
    """

    def __init__(self, texts: list[str]):
        data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "surrogatepass").translate(LEVEL), np.uint8)
        breaks = data == 10
        inside = np.concatenate([[False], ~(breaks | (data == 32))])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        keep = inside[1:]
        keep[ends] = True
        self.pieces = np.cumsum(breaks)[starts] if len(starts) else starts
        self.sizes = ends - starts
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        last = np.append(self.pieces[1:] != self.pieces[:-1], True)[:len(starts)]
        self.data = np.concatenate([data[keep], np.zeros(8, np.uint8)])
        self.data[self.starts + self.sizes] = np.where(last, 10, 32)
        self.codes = self._codes()

    def _eight(self, words: np.ndarray, turn: int) -> np.ndarray:
        """Bytes ``8 * turn`` to ``8 * turn + 7`` of these words as one number, zero beyond their ends."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        spare = 8 * np.maximum(8 * turn + 8 - self.sizes[words], 0)
        return eights[self.starts[words] + 8 * turn] << spare.astype(U64)

    def _codes(self) -> np.ndarray:
        codes, left, turn = self.sizes.astype(U64), np.arange(len(self.sizes)), 0
        while len(left):
            codes[left] = mix64(codes[left] ^ self._eight(left, turn)) + U64(turn + 1)
            turn += 1
            left = left[self.sizes[left] > 8 * turn]
        return codes

    def numbers(self) -> np.ndarray:
        """A number for each word, equal for equal words only."""
        _, first, numbers = np.unique(self.codes, return_index=True, return_inverse=True)
        model, left, turn = first[numbers], np.arange(len(numbers)), 0
        exact = (self.sizes == self.sizes[model]).all()
        while exact and len(left):
            exact = (self._eight(left, turn) == self._eight(model[left], turn)).all()
            turn += 1
            left = left[self.sizes[left] > 8 * turn]
        if not exact:  # two words share a hash
            known = {}
            words = (self.data[a:a + n].tobytes() for a, n in zip(self.starts, self.sizes))
            numbers = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(numbers))
        return numbers.astype(np.int64)

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start at the words ``at``."""
        starts, ends = self.starts[at], self.starts[at + size - 1] + self.sizes[at + size - 1]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        taken = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[taken]))


def places(codes: np.ndarray, lang: str, bits: int) -> np.ndarray:
    """Place of phrases with these codes in a bitmap."""
    return (mix64(codes ^ U64(xxhash.xxh3_64_intdigest(lang.encode("utf-8")))) & U64(bits - 1)).astype(np.int64)


def phrase_places(size: int, bits: int):
    """Places of phrases of ``size`` words."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            codes = window_codes(WordBlock(batch.column("phrase").to_pylist()).codes, size)[::size]
            for lang in set(langs):
                yield pa.RecordBatch.from_arrays([pa.array(places(codes[langs == lang], lang, bits))], ["place"])
    return task


def in_map(bitmap: np.ndarray, codes: np.ndarray, lang: str) -> np.ndarray:
    at = places(codes, lang, 8 * len(bitmap))
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & np.uint8(1)).astype(bool)


def count_block(block: WordBlock, lang: str, size: int, maps: dict) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``size`` words with their occurrences, where they neither cross a break nor are ruled out.

    ``maps`` may have two bitmaps of phrases one word shorter: both ends must be in
    ``frequent``, and one of them in ``grow``; with ``first`` it must be the first.
    """
    count = max(len(block.codes) - size + 1, 0)
    at = np.flatnonzero(block.pieces[:count] == block.pieces[size - 1:size - 1 + count])
    if size > 1:
        codes = window_codes(block.codes, size - 1)
        if "frequent" in maps:
            frequent = in_map(maps["frequent"], codes, lang)
            at = at[frequent[at] & frequent[at + 1]]
        if "grow" in maps:
            grows = in_map(maps["grow"], codes[at], lang)
            at = at[grows if maps["first"] else grows | in_map(maps["grow"], codes[at + 1], lang)]
    if not len(at):
        return pa.array([], pa.string()), at
    numbers = block.numbers()
    keys = numbers[at]
    for j in range(1, size):  # number the beginnings, so that two numbers always make one exact key
        keys = (np.unique(keys, return_inverse=True)[1] if j > 1 else keys).astype(np.int64) << 32 | numbers[at + j]
    _, first, n = np.unique(keys, return_index=True, return_counts=True)
    return block.phrases(at[first], size), n


def _count(size: int, maps):
    """Count phrases in blocks of texts of one language; ``maps`` is a broadcast value."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = {}, {}

        def block(lang: str) -> pa.RecordBatch:
            del sizes[lang]
            phrases, n = count_block(WordBlock(held.pop(lang)), lang, size, maps.value)
            return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(n)), phrases, pa.array(n, pa.int64())],
                                              ["lang", "phrase", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= BLOCK:
                    yield block(lang)
            while sum(sizes.values()) >= 2 * BLOCK:  # many languages with a little text each
                yield block(max(sizes, key=sizes.get))
        for lang in list(held):
            yield block(lang)
    return task


# -- on the cluster -------------------------------------------------------------------

def bitmap(phrases: DataFrame, size: int, map_bits: int) -> np.ndarray:
    """The places of phrases of ``size`` words as one bitmap."""
    bits, width = np.zeros(map_bits // 8, np.uint8), 4096  # bytes in each of Spark's own bitmaps
    placed = phrases.select("lang", "phrase").mapInArrow(phrase_places(size, map_bits), "place long").select(
        (F.col("place") / (8 * width)).cast("long").alias("block"), (F.col("place") % (8 * width)).alias("bit"))
    for row in placed.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        bits[row["block"] * width:(row["block"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    return bits


def count_phrases(texts: DataFrame, size: int, least: int = 1, frequent: DataFrame | None = None,
                  grow: DataFrame | None = None, first: bool = False, map_bits: int = MAP_BITS) -> DataFrame:
    """(lang, phrase, n) of the phrases of ``size`` words that occur ``least`` times and grow from the given ones."""
    maps = {"first": first}
    if frequent is not None:
        maps["frequent"] = bitmap(frequent, size - 1, map_bits)
    if grow is not None:
        maps["grow"] = bitmap(grow, size - 1, map_bits)
    shared = texts.sparkSession.sparkContext.broadcast(maps)
    counted = texts.mapInArrow(_count(size, shared), COUNTS)
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def whole(column: str | Column) -> Column:
    """Counts as exact decimals, whose products may pass 64 bits."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def score(a: str, sides: Column) -> Column:
    """``FULL_SCORE * a / sides``, rounded down, in exact arithmetic."""
    share = whole(a) * F.lit(FULL_SCORE).cast("decimal(7,0)")
    return ((share - share % sides) / sides).cast("long")


def part_of(phrase: Column, start: int, end: int | None = None) -> Column:
    """Words ``start`` to ``end`` of a phrase."""
    words = F.split(phrase, " ")
    return F.array_join(F.slice(words, start + 1, F.size(words) - start if end is None else F.lit(end - start)), " ")


def with_bound(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``bound``: no phrase that starts with this one scores higher."""
    heads = words.select("lang", F.col("phrase").alias("_head"), F.col("n").alias("_first"))
    joined = phrases.withColumn("_head", F.substring_index("phrase", " ", 1)).join(heads, ["lang", "_head"])
    return joined.withColumn("bound", score("n", whole("_first") + whole("n"))).drop("_head", "_first")


def with_cut(phrases: DataFrame, size: int, counts: DataFrame) -> DataFrame:
    """Score phrases of ``size`` words by their weakest cut: (lang, phrase, n, score, l, r).

    ``counts`` has the occurrences of their parts; phrases with a part that it
    lacks are left out.
    """
    for cut in range(1, size):
        for side, part in (("l", part_of(F.col("phrase"), 0, cut)), ("r", part_of(F.col("phrase"), cut))):
            found = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(f"{side}{cut}"))
            phrases = phrases.withColumn("_part", part).join(found, ["lang", "_part"]).drop("_part")
    cuts = [F.struct(score("n", whole(f"l{cut}") + whole(f"r{cut}")).alias("score"), F.lit(cut).alias("cut"),
                     F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")) for cut in range(1, size)]
    weakest = cuts[0] if len(cuts) == 1 else F.least(*cuts)
    return phrases.withColumn("_cut", weakest).select("lang", "phrase", "n", "_cut.score", "_cut.l", "_cut.r")


def without_inner(scored: DataFrame, longer: DataFrame, size: int, percent: int) -> DataFrame:
    """Leave out phrases of which ``percent`` of the occurrences or more lie in one phrase of ``size`` words, one more.

    A phrase within a much longer one is also within one that is a word longer
    and at least as frequent, so these suffice.
    """
    ends = F.array(part_of(F.col("phrase"), 0, size - 1), part_of(F.col("phrase"), 1))
    inner = longer.select("lang", F.explode(ends).alias("phrase"), "n")
    most = inner.groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    kept = F.col("_longer").isNull() | (100 * whole("_longer") < percent * whole("n"))
    return scored.join(most, ["lang", "phrase"], "left").where(kept).drop("_longer")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, inner_percent: int = 80, map_bits: int = MAP_BITS,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    and ``n`` all words of the language; the score is 1,000,000 if the parts
    never occur apart.  Phrases occur ``least`` times or more.  One is left out if
    ``inner_percent`` of its occurrences lie in a longer phrase.  Ties in score go
    to the more frequent phrase, then by phrase.  Words are parted by blanks and
    tabs; phrases never cross ``.,;:!?`` or a line end.  A null language counts
    as ``und``, and a null or empty text has no words.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")
                        ).where(F.coalesce(F.length("text"), F.lit(0)) > 0)

    def kept(counts: DataFrame, name: str) -> DataFrame:
        return materialize(counts, f"{folder}/{name}")

    all_words = kept(count_phrases(texts, 1), "all-words")
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("words"))
    words = all_words.where(F.col("n") >= least)
    pairs = kept(with_bound(with_cut(count_phrases(texts, 2, least, frequent=words, map_bits=map_bits), 2, words), words), "pairs")
    settled, open_langs, depth = None, None, 2 * top
    while True:
        # Grow from the score of the best pairs downwards; a language with fewer pairs grows them all.
        mine = pairs if open_langs is None else pairs.join(F.broadcast(open_langs), "lang", "left_semi")
        ranked = top_k_per_group(mine, ["lang"], [F.desc("score"), "phrase"], depth)
        floors = kept(ranked.groupBy("lang").agg(F.when(F.count("score") == depth, F.min("score")).otherwise(-1).alias("floor")),
                      f"floors-{depth}")

        def promising(phrases: DataFrame) -> DataFrame:
            return phrases.join(F.broadcast(floors), "lang").where(F.col("bound") >= F.col("floor"))

        here = texts.join(F.broadcast(floors.select("lang")), "lang", "left_semi")
        grown = kept(promising(mine), f"pairs-{depth}")
        triples = kept(count_phrases(here, 3, least, frequent=mine, grow=grown, map_bits=map_bits), f"triples-{depth}")
        growing = kept(promising(with_bound(triples, words)), f"growing-{depth}")
        fours = kept(count_phrases(here, 4, least, grow=growing, map_bits=map_bits), f"fours-{depth}")
        # The last three words of a four-word phrase may start with a pair that has not grown yet.
        tails = growing.select("lang", part_of(F.col("phrase"), 1).alias("phrase")).join(grown, ["lang", "phrase"], "left_anti").distinct()
        more = kept(count_phrases(here, 3, least, frequent=mine, grow=tails, first=True, map_bits=map_bits), f"tails-{depth}")
        every_triple = triples.unionByName(more).dropDuplicates(["lang", "phrase"])
        parts = words.unionByName(mine.select(*words.columns)).unionByName(every_triple)
        scored = (without_inner(grown.select("lang", "phrase", "n", "score", "l", "r"), triples, 3, inner_percent)
                  .unionByName(without_inner(with_cut(growing.select("lang", "phrase", "n"), 3, parts), fours, 4, inner_percent))
                  .unionByName(with_cut(fours, 4, parts))
                  .join(F.broadcast(floors), "lang").where(F.col("score") >= F.col("floor")))
        best = kept(top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("n"), "phrase"], top), f"best-{depth}")
        done = floors.join(best.groupBy("lang").count(), "lang", "left").where((F.col("floor") < 0) | (F.col("count") >= top))
        done = kept(done.select("lang"), f"done-{depth}")
        found = best.join(F.broadcast(done), "lang", "left_semi")
        settled = found if settled is None else settled.unionByName(found)
        open_langs = floors.join(done, "lang", "left_anti").select("lang")
        if open_langs.isEmpty():
            break
        depth *= 8
    return settled.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
