"""Quality rules from tokeniser fertility.

A public vocabulary learnt on clean prose splits clean prose into few, varied
tokens.  Broken encodings fall back to bytes, markup and noise need many short
tokens, and spam repeats the same ones.  Three measures per document show it:
characters per token, the share of byte-fallback tokens, and the entropy of
the token distribution relative to the most it could be.  Each language has
its band for every measure; documents outside are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.hashing import window_codes, word_codes
from corpusflow.llm.vocabularies import blocks, pieces, word_table
from corpusflow.session import materialize, run_dir

SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, token_entropy double")


def repeated_words(words: list[bytes], size: int = 8) -> int:
    """How many words lie in a run of ``size`` words that occurs more than once."""
    runs = window_codes(word_codes(words), size)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    if len(times) == len(runs):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    start = np.flatnonzero(times[which] > 1)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def _entropy(ids: np.ndarray) -> float:
    """Bits of collision entropy: how unlikely two tokens of the text are equal.

    Unlike the plain entropy of the counts it does not grow with the length of the text.
    """
    times = np.unique(ids, return_counts=True)[1]
    pairs = len(ids) * (len(ids) - 1)
    return float(np.log2(pairs / max((times * (times - 1)).sum(), 1))) if pairs else 0.0


def measure_texts(batches: Iterator[pd.Series], vocabulary: bytes) -> Iterator[pd.DataFrame]:
    """MEASURES of each text, counted over the whole text; a null text is an empty one."""
    model = pieces(vocabulary)
    table = word_table(vocabulary, lambda new: model.encode(new, num_threads=1))
    is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    for texts in batches:
        out = []
        for block in blocks(texts):
            documents = [text.encode("utf-8").split() for text in block]
            table.learn(documents)
            for text, words in zip(block, documents):
                lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
                chars = len(text) - sum(map(text.count, " \t\n\r\v\f"))
                ids = np.frombuffer(table.ids(words), "<u4")
                count = max(len(ids), 1)
                out.append((len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                            repeated_words(words), len(ids), chars / count,
                            float(is_byte[ids].sum() / count), _entropy(ids)))
        yield pd.DataFrame(out, columns=[m.split()[0] for m in MEASURES.split(", ")])


#: Least distance from median to quartile taken for a measure, so that a uniform language gets no empty band.
LEAST_SPREAD = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.05}


def fertility_bands(measured: DataFrame) -> DataFrame:
    """Median and quartile distances of each measure per language, over all its documents with 20 or more words."""
    values = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(m) for m in LEAST_SPREAD]
    return measured.where("n_words >= 20").groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(*values)


def _distance(measure: str, lower: bool) -> Column:
    """How far a value lies outside its median on one side, in quartile distances."""
    low, middle, high = (F.col(f"bands.{measure}")[i] for i in range(3))
    value, least = F.col(f"fertility.{measure}"), LEAST_SPREAD[measure]
    if lower:
        return (middle - value) / F.greatest(middle - low, F.lit(least))
    return (value - middle) / F.greatest(high - middle, F.lit(least))


def judge_fertility(docs: DataFrame, vocabulary: bytes, width: float = 4.0, lang_col: str = "lang",
                    text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add struct ``fertility`` (MEASURES, base_failed, kept) to every row.

    ``base_failed``: under 20 words, or over 30 % of the words lie in repeated
    8-word runs.  ``kept`` is false for those, and for documents outside a band
    of their language: entropy more than ``width`` quartile distances low,
    byte share more than that high, or characters per token more than twice
    that off either way.  Bands widen for short texts, whose measures scatter.
    A null text is an empty one and fails; rows without a language share one
    band.  Rows may repeat, and other columns stay as they are, except a column
    called ``fertility``, which is replaced.  With ``keep_text`` off the text
    is left out, which spares writing it.
    """
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return measure_texts(texts, vocabulary)

    measured = docs.withColumn("fertility", F.pandas_udf(measure, MEASURES)(F.col(text_col)))
    measured = materialize(measured if keep_text else measured.drop(text_col),
                           run_dir(docs.sparkSession, "fertility"))
    bands = fertility_bands(measured.select(F.col(lang_col).alias("lang"), "fertility.*"))
    names = [c for c in measured.columns if c != "fertility"]
    joined = measured.select(F.struct(*names).alias("row"), "fertility", F.coalesce(lang_col, F.lit("")).alias("lang")).join(
        F.broadcast(bands.select(F.col("lang").alias("band"), F.struct(*LEAST_SPREAD).alias("bands"))),  # one row for each language
        F.col("lang") == F.col("band"), "left")
    reach = width * F.sqrt(1 + 400 / F.greatest(F.col("fertility.n_tokens"), F.lit(1)))
    outside = ((_distance("token_entropy", True) > reach) | (_distance("byte_share", False) > reach)
               | (_distance("chars_per_token", True) > 2 * reach) | (_distance("chars_per_token", False) > 2 * reach))
    failed = ((F.col("fertility.n_words") < 20)
              | (100 * F.col("fertility.n_repeat_words") > 30 * F.col("fertility.n_words")))
    verdict = F.col("fertility").withField("base_failed", failed).withField(
        "kept", ~failed & ~F.coalesce(outside, F.lit(False)))
    return joined.select("row.*", verdict.alias("fertility"))
