"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model per language gives each character of a word
a probability from the characters before it; the end of a word counts as a
character.  A text belongs to the language whose model needs the fewest bits
per character.  A word's bits do not depend on its neighbours, so a task scores
each different word once.

Counts cover every labelled training row.  The tasks get the finished models:
for each order a sorted array of n-gram hashes beside their probabilities.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.hashing import U64, mix64
from corpusflow.llm.vocabularies import CACHED_WORDS, blocks
from corpusflow.session import materialize, run_dir

ORDER = 4
DISCOUNT = 0.75
ALPHABET = 1_000  # characters that a language could use besides those seen
WORD = re.compile(r"[^\W\d_]+")
START, END = "\x02", "\x03"


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Character n-grams of the longest order, counted within a task."""
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            words: Counter = Counter()
            for block in blocks(rows["text"]):
                for text in block:
                    words.update(_words(text))
            grams: Counter = Counter()
            for word, times in words.items():
                padded = START * (ORDER - 1) + word + END
                for i in range(len(word) + 1):
                    grams[padded[i:i + ORDER]] += times
            yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})


def _gram_hash(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of n-grams given as one array of code points for each position, last character last."""
    total = np.full(len(columns[0]), len(columns), U64)
    for column in columns:
        total = mix64(total * U64(0x9E3779B97F4A7C15) + column.astype(U64))
    return total


def _hash_all(grams: list[str]) -> np.ndarray:
    points = np.array([[ord(c) for c in gram] for gram in grams], np.uint32).reshape(len(grams), -1)
    return _gram_hash(list(points.T)) if points.shape[1] else np.zeros(len(grams), U64)


def _sorted(values: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    keys = _hash_all(list(values))
    order = np.argsort(keys)
    return keys[order], np.fromiter(values.values(), float, len(values))[order]


def kneser_ney(counts: dict[str, int]) -> list[tuple]:
    """For each order from 1 up: (n-gram hashes, probabilities, context hashes, back-off weights), sorted by hash."""
    tables, by_order = [], {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):  # lower orders count the different characters seen before an n-gram
        by_order[size] = Counter(gram[1:] for gram in by_order[size + 1])
    lower: dict[str, float] = {}
    for size in range(1, ORDER + 1):
        total, kinds = defaultdict(int), defaultdict(int)
        for gram, n in by_order[size].items():
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        weight = {context: DISCOUNT * kinds[context] / total[context] for context in total}
        known = {gram: (n - DISCOUNT) / total[gram[:-1]]
                 + weight[gram[:-1]] * (lower[gram[1:]] if size > 1 else 1 / ALPHABET)
                 for gram, n in by_order[size].items()}
        tables.append((*_sorted(known), *_sorted(weight)))
        lower = known
    return tables


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def word_bits(words: list[str], models: dict[str, list[tuple]]) -> np.ndarray:
    """Bits that each model (column) needs for each word (row) and its end."""
    padded = [START * (ORDER - 1) + word + END for word in words]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(words) + 1) * (ORDER - 1), lengths)
    columns = [points[at - back] for back in range(ORDER - 1, -1, -1)]
    grams = [_gram_hash(columns[ORDER - size:]) for size in range(1, ORDER + 1)]
    contexts = [_gram_hash(columns[ORDER - size:-1]) if size > 1 else np.zeros(len(at), U64)
                for size in range(1, ORDER + 1)]
    out = np.empty((len(words), len(models)))
    for column, tables in enumerate(models.values()):
        chance = np.full(len(at), 1 / ALPHABET)
        for size, (keys, values, context_keys, weights) in enumerate(tables):
            seen, known = _lookup(keys, values, grams[size])
            backed, weight = _lookup(context_keys, weights, contexts[size])
            chance = np.where(seen, known, np.where(backed, weight, 1.0) * chance)
        out[:, column] = np.add.reduceat(-np.log2(chance), firsts)
    return out


_BITS: dict[int, tuple[dict, list]] = {}


def _identify(models: dict[str, list[tuple]], limits: dict[str, float], version: int):
    """Task from texts to (lang_pred, score, bits, rejected)."""
    names = np.array(list(models), object)

    def task(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if version not in _BITS:
            _BITS.clear()
            _BITS[version] = ({}, [np.zeros((0, len(names)))])
        rows, held = _BITS[version]
        for texts in batches:
            out = []
            for block in blocks(texts):
                documents = [_words(text) for text in block]
                if len(rows) > CACHED_WORDS:
                    rows.clear()
                    held[0] = held[0][:0]
                new = [word for word in set().union(*documents) if word not in rows]
                if new:
                    rows.update(zip(new, range(len(rows), len(rows) + len(new))))
                    held[0] = np.concatenate([held[0], word_bits(new, models)])
                for text, words in zip(block, documents):
                    if not any(map(str.isalpha, text)):
                        out.append(("und", 0.0, None, True))
                        continue
                    chars = sum(map(len, words)) + len(words)
                    bits = held[0][np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(axis=0) / chars
                    best = int(bits.argmin())
                    # Odds against the other languages, as if 50 characters at most were independent evidence.
                    odds = np.exp2((bits[best] - bits) * min(chars, 50)).sum()
                    out.append((names[best], 1 / odds, bits[best], bool(bits[best] > limits.get(names[best], np.inf))))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "bits", "rejected"])

    return F.pandas_udf(task, "lang_pred string, score double, bits double, rejected boolean")


def fit_language_models(train: DataFrame, entries: int = 300_000, lang_col: str = "lang",
                        text_col: str = "text") -> dict[str, list[tuple]]:
    """A Kneser-Ney model for each language of the labelled rows.

    All rows with a text and a language are counted.  ``entries`` bounds a
    model: the most frequent n-grams of a language are kept.
    """
    rows = train.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    grams = (rows.mapInPandas(_count_grams, "lang string, gram string, n long").groupBy("lang", "gram")
             .agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in grams.withColumn("rank", rank).where(F.col("rank") <= entries).toLocalIterator():
        counts[row["lang"]][row["gram"]] = row["n"]
    return {lang: kneser_ney(counts[lang]) for lang in sorted(counts)}


def identify_language(docs: DataFrame, train: DataFrame, calibration: int = 4_000, lang_col: str = "lang",
                      text_col: str = "text") -> DataFrame:
    """Add struct ``language`` (lang_pred, score, bits, rejected) to every row of ``docs``.

    ``lang_pred`` is the language with the fewest bits per character; ``score``
    runs from 0 to 1.  ``rejected`` marks texts that fit no learnt language:
    they need more bits than 99.5 % of that language's own texts, and a tenth
    more again, measured on at most ``calibration`` training rows (those with
    the smallest text hashes).  A text that is null or has no letter is "und",
    with score 0 and rejected; so is every text if no row is labelled.
    """
    models = fit_language_models(train, lang_col=lang_col, text_col=text_col)
    if not models:
        return docs.withColumn("language", F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                                                    F.lit(None).cast("double").alias("bits"), F.lit(True).alias("rejected")))
    version = hash(tuple((lang, len(m[-1][0]), float(m[-1][1].sum())) for lang, m in models.items()))
    some = (train.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
            .orderBy(F.xxhash64("text"), "text").limit(calibration))
    # Written first, or Spark would identify all rows before it takes the few.
    some = materialize(some, run_dir(docs.sparkSession, "calibration"))
    own = some.select("lang", _identify(models, {}, version)("text").alias("found")).where("lang = found.lang_pred")
    limits = {row["lang"]: 1.1 * row["top"] for row in
              own.groupBy("lang").agg(F.percentile_approx("found.bits", 0.995).alias("top")).collect()}
    return docs.withColumn("language", _identify(models, limits, version)(F.col(text_col)))
