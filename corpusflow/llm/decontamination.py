"""Find training documents that contain benchmark passages, with spaced seeds.

A mask marks positions in a run of words; the words at the other positions are
ignored, so that a substituted word there does not hide a match.  The marked
words are hashed at every position of the benchmark items and of the documents,
and equal hashes are joined.  Along each hit, item and document are laid side
by side and compared word by word: enough equal words within a stretch make the
document contaminated.

Everything is DataFrame expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.session import materialize, run_dir

# With 4 of 20 words substituted, whichever they are, at least one of these fits somewhere unharmed.
MASKS = ("1101111", "111100010001", "11010010101")
SHORT_MASK = "110001011"  # does the same, with the others, for items of LEAST_WORDS to 19 words
LEAST_WORDS = 12          # shorter items are passed over
STRETCH = 20         # aligned words that are compared
EQUAL = 0.8          # share of them that must be equal
BROADCAST_SEEDS = 1_000_000  # benchmark seeds sent to every task at most, about 40 MB


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text, punctuation ignored; a null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    A lambda over array positions would otherwise compute the array that it
    reads afresh at each position; a generator's output is a value.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def _seeds(df: DataFrame, key: str, words: str) -> DataFrame:
    """(key, at, seed) for each mask at each position where it fits in the array column ``words``.

    The short mask is left out where there is a column ``long`` that is true.
    """
    places = df.where(F.size(words) > 0).withColumn("at", F.explode(F.sequence(F.lit(0), F.size(words) - 1)))
    seeds = []
    for mask in (*MASKS, SHORT_MASK):
        fits = F.col("at") + len(mask) <= F.size(words)
        if mask == SHORT_MASK and "long" in df.columns:
            fits &= ~F.col("long")
        marked = [F.get(F.col(words), F.col("at") + place) for place, mark in enumerate(mask) if mark == "1"]
        seeds.append(F.when(fits, F.xxhash64(F.lit(mask), *marked)))
    return places.select(key, "at", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _with_equal_words(aligned: DataFrame) -> DataFrame:
    """Add ``equal_words``: the most in any STRETCH aligned words, or in the whole item if it is shorter."""
    low = F.greatest(F.lit(0), -F.col("shift"))
    high = F.least(F.size("item_words"), F.size("words") - F.col("shift")) - 1
    equal = F.transform(F.sequence(low, high), lambda at: F.when(
        F.get(F.col("item_words"), at) == F.get(F.col("words"), at + F.col("shift")), 1).otherwise(0))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("equal") - STRETCH + 1))
    best = F.array_max(F.transform(starts, lambda start: F.aggregate(
        F.slice("equal", start, STRETCH), F.lit(0), lambda total, one: total + one)))
    return _computed(aligned, "equal", equal).withColumn("equal_words", best)


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """(text_key, items, equal_words): texts of ``docs`` that hold a passage of ``benchmark``.

    ``items`` lists the items found; ``equal_words`` is the most equal words
    in an aligned stretch of 20, of which 16 are needed.  Items of 12 to 19
    words must agree in 80 % of their words; shorter ones cannot be told from
    common speech and are passed over.  ``text_key`` is ``text_key(text_col)``.
    Null texts match nothing; repeated rows give one row for their text.
    """
    items = benchmark.select(F.col(item_id_col).alias("item"), word_hashes(F.col(item_text_col)).alias("item_words"))
    items = _computed(items.where(F.size("item_words") >= LEAST_WORDS), "item_key", F.xxhash64("item_words"))
    # Items with equal words are searched for once, and all of them are listed.
    items = items.groupBy("item_key").agg(F.first("item_words").alias("item_words"), F.collect_set("item").alias("same"))
    marks = _seeds(items.withColumn("long", F.size("item_words") >= STRETCH), "item_key", "item_words")
    marks = marks.withColumnRenamed("at", "item_at").distinct()
    if marks.count() <= BROADCAST_SEEDS:
        marks = F.broadcast(marks)
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    keyed = _computed(texts.select(F.xxhash64("text").alias("key"), "text"), "words", word_hashes(F.col("text")))
    seeds = _seeds(keyed, "key", "words")
    hits = materialize(seeds.join(marks, "seed").select("key", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
                       .distinct(), run_dir(docs.sparkSession, "benchmark-hits"))
    hits = hits.join(items, "item_key")
    # One array of words for each text with hits, then one comparison for each item and alignment.
    suspects = texts.withColumn("key", F.xxhash64("text")).join(hits.select("key").distinct(), "key", "left_semi")
    suspects = _computed(suspects.select("key", text_key("text").alias("text_key"), "text"), "words",
                         word_hashes(F.col("text"))).drop("text")
    aligned = _with_equal_words(suspects.join(hits, "key")).select(
        "text_key", "same", F.size("item_words").alias("length"), "equal_words")
    enough = F.col("equal_words") >= EQUAL * F.least(F.col("length"), F.lit(STRETCH))
    return aligned.where(enough).groupBy("text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("same")))).alias("items"), F.max("equal_words").alias("equal_words"))


def text_key(column: str) -> Column:
    """The digest by which equal texts are recognised."""
    return F.md5(F.coalesce(F.col(column), F.lit("")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text holds no passage of ``benchmark``, with all their columns."""
    found = contaminated_texts(docs, benchmark, text_col).select(F.col("text_key").alias("_found"))
    return docs.join(found, text_key(text_col) == F.col("_found"), "left_anti")
