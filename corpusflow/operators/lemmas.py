"""Dictionary jobs that normalise tokens: noun lemmas and stems.

Both work on the distinct terms of a corpus, never per document, and are
joined back to documents by term, in a way that common words do not gather in
one task (see ``joins``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.joins import join_terms


def lemma_candidates(term: Column) -> Column:
    """Singular candidates of a noun: drop 's' (not after 's'), drop 'es', 'ies' -> 'y'."""
    n = F.length(term)
    return F.filter(F.array(
        F.when(term.endswith("s") & ~term.endswith("ss"), term.substr(F.lit(1), n - 1)),
        F.when(term.endswith("es"), term.substr(F.lit(1), n - 2)),
        F.when(term.endswith("ies"), F.concat(term.substr(F.lit(1), n - 3), F.lit("y"))),
    ), lambda c: c.isNotNull())


def fit_lemmas(vocabulary: DataFrame, term_col: str = "term") -> DataFrame:
    """(term, lemma) for every distinct term of ``vocabulary``.

    The lemma is the shortest candidate that is itself in the vocabulary
    (ties by code point), or the term itself.
    """
    vocab = vocabulary.select(F.col(term_col).alias("term")).distinct()
    cands = vocab.select("term", F.explode(lemma_candidates(F.col("term"))).alias("cand"))
    found = cands.join(vocab.select(F.col("term").alias("cand")), "cand", "left_semi")
    best = (found.groupBy("term")
            .agg(F.min(F.struct(F.length("cand").alias("len"), F.col("cand").alias("cand"))).alias("b"))
            .select("term", F.col("b.cand").alias("lemma")))
    return (vocab.join(best, "term", "left")
            .select("term", F.coalesce("lemma", "term").alias("lemma")))


def distinct_tokens(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """The distinct tokens of a corpus as a one-column ``term`` table."""
    return explode_tokens(docs, tokens_col).distinct()


def explode_tokens(docs: DataFrame, tokens_col: str = "tokens", keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per token, as (*keys, term).

    ``explode_outer`` plus a null filter is used instead of ``explode``:
    for ``explode`` Spark infers a ``size(tokens) > 0`` filter and pushes it
    below the projection, which would evaluate a computed token array (the
    whole cleaning pipeline) twice per row.
    """
    return (docs.select(*keys, F.explode_outer(tokens_col).alias("term"))
            .where(F.col("term").isNotNull()))


def _tagged(col: str, index: int):
    """(c, pos, term) structs of one token column, tagged with its index."""
    arr = F.coalesce(F.col(col), F.array().cast("array<string>"))
    return F.transform(arr, lambda t, i: F.struct(F.lit(index).alias("_c"), i.alias("_pos"), t.alias("_term")))


def map_token_columns(docs: DataFrame, key: str, mapping: DataFrame, columns: list[str], from_col: str = "term",
                      to_col: str = "lemma", stored: bool = False) -> DataFrame:
    """Replace the tokens of several array columns through one (term -> form) table.

    All columns are exploded in one pass (tagged by column), joined once to
    the entries that change a term, and regrouped per document in one
    aggregation; order and repeats are kept and every document is returned.
    """
    m = (mapping.select(F.col(from_col).alias("_term"), F.col(to_col).alias("_to"))
         .where(F.col("_term") != F.col("_to")))
    tagged = F.concat(*[_tagged(c, i) for i, c in enumerate(columns)])
    exploded = docs.select(key, F.inline_outer(tagged))
    joined = join_terms(exploded, m, "_term", key, "left", stored)
    tok = F.coalesce(F.col("_to"), F.col("_term"))
    aggs = [F.sort_array(F.collect_list(F.when((F.col("_c") == i) & F.col("_pos").isNotNull(),
                                                F.struct(F.col("_pos"), tok.alias("_tok"))))).alias(f"_s{i}")
            for i in range(len(columns))]
    regrouped = joined.groupBy(key).agg(*aggs)
    return regrouped.select(key, *[F.col(f"_s{i}._tok").alias(c) for i, c in enumerate(columns)])


def map_tokens(docs: DataFrame, key: str, mapping: DataFrame, tokens_col: str = "tokens",
               from_col: str = "term", to_col: str = "lemma", stored: bool = False) -> DataFrame:
    """Replace each token through a (term -> normal form) table, keeping token order.

    Tokens are exploded with their positions, joined to the entries that
    change a term and regrouped per document; every input document is kept,
    empty ones too.  Pass ``stored`` if ``mapping`` is read from storage.
    """
    return map_token_columns(docs, key, mapping, [tokens_col], from_col, to_col, stored)
