"""Film plot jobs: normalisation, word statistics, n-grams and vectorisers.

Every job takes the folder that holds the input tables.  Plots are first
reduced to one row per ``movie_id`` (repeated deliveries are copies); that
aggregation hash-partitions the corpus by ``movie_id``, so the per-document
steps after it (token counts, norms) run without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions import text as tx
from corpusflow.functions.wordlists import ENGLISH_STOP_WORDS
from corpusflow.operators import extract as ex
from corpusflow.operators import lemmas, profile, vocabulary as vb
from corpusflow.operators.joins import join_terms
from corpusflow.operators.ranking import sequential_index, top_k, top_k_per_group
from corpusflow.operators.similarity import most_similar_rows
from corpusflow.session import materialize, run_dir
from corpusflow.sources.tables import read_table

NGRAM_PLOTS_A_TASK = 2_000  # plots whose n-grams one task counts at once


def unique_plots(spark: SparkSession, tables: str) -> DataFrame:
    """One row per movie_id (repeated rows are identical copies)."""
    return read_table(spark, tables, "plots").dropDuplicates(["movie_id"])


def normalize_text(col) -> "F.Column":
    """Drop links, lower-case, tidy white space, then drop tags (tags go last)."""
    return tx.strip_tags(tx.normalize_case_space(tx.strip_urls(col)))


def normalize_plot_text(spark: SparkSession, tables: str) -> DataFrame:
    """Plots normalised for annotation: (movie_id, text); null stays null."""
    return unique_plots(spark, tables).select("movie_id", normalize_text(F.col("plot")).alias("text"))


def top_raw_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k commonest raw white-space tokens over all plots, case and punctuation kept."""
    docs = unique_plots(spark, tables).where(F.col("plot").isNotNull()).select(
        tx.white_space_tokens("plot").alias("tokens"))
    words = (lemmas.explode_tokens(docs).withColumnRenamed("term", "word")
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k(words, [F.desc("n"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def plot_word_count_stats(spark: SparkSession, tables: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of plot lengths in words.

    The word count splits on single spaces, empty pieces included.  Exact
    quartiles use ``percentile``, which aggregates a value-to-frequency map,
    so its state is bounded by the number of distinct lengths.
    """
    wc = (unique_plots(spark, tables).where(F.col("plot").isNotNull())
          .select(tx.space_piece_count("plot").cast("long").alias("wc")))
    return profile.describe_column(wc, "wc")


def ngram_tokens_before_lemmas(plot_col, stop_words=ENGLISH_STOP_WORDS):
    """Letters only, lower case, tidy, no 'br' tokens, no stop words."""
    t = tx.fill_missing(plot_col)
    t = tx.strip_urls(t)
    t = tx.ascii_letters_only(t)
    t = tx.normalize_case_space(t)
    t = tx.strip_tags(t)
    t = tx.letters_only(t)
    tokens = F.filter(tx.split_spaces(t), lambda w: w != "br")
    return tx.drop_tokens(tokens, stop_words)


def _plot_tokens_before_lemmas(spark, tables, stop_words):
    return unique_plots(spark, tables).select(
        "movie_id", ngram_tokens_before_lemmas(F.col("plot"), stop_words).alias("tokens"))


def lemmatize_terms(spark: SparkSession, tables: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(term, lemma) for every distinct cleaned plot token, lemmas from the corpus vocabulary."""
    docs = _plot_tokens_before_lemmas(spark, tables, stop_words)
    return lemmas.fit_lemmas(lemmas.distinct_tokens(docs))


def clean_plots_for_ngrams(spark: SparkSession, tables: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(movie_id, tokens): letters only, lower case, no stop words, lemmatised."""
    docs = _plot_tokens_before_lemmas(spark, tables, stop_words)
    lemma_map = lemmas.fit_lemmas(lemmas.distinct_tokens(docs))
    return lemmas.map_tokens(docs, "movie_id", lemma_map)


def _tagged_ngrams(tokens: str, n: int):
    """The n-grams of ``tokens`` as structs (n, ngram)."""
    return F.transform(tx.ngrams(tokens, n), lambda g: F.struct(F.lit(n).alias("n"), g.alias("ngram")))


def top_ngrams(spark: SparkSession, tables: str, k: int = 20, max_n: int = 4) -> DataFrame:
    """The k commonest n-grams for each n in 1..max_n over cleaned plots.

    One-letter tokens are dropped first; n-grams never cross two plots.
    """
    docs = clean_plots_for_ngrams(spark, tables).select(
        "movie_id", F.filter("tokens", lambda t: F.length(t) > 1).alias("tokens"))
    grams = F.concat(*[_tagged_ngrams("tokens", n) for n in range(1, max_n + 1)])
    counts = (docs.select(F.inline_outer(grams)).where(F.col("ngram").isNotNull())
              .groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k_per_group(counts, ["n"], [F.desc("count"), F.asc("ngram")], k)
    return ranked.select(F.col("n").cast("int"), F.col("rank").cast("int"), "ngram", "count")


def word_cloud_weights(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k commonest cleaned plot words, weighted by count over the top count."""
    counts = (clean_plots_for_ngrams(spark, tables).select(F.explode("tokens").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k(counts, [F.desc("count"), F.asc("word")], k)
    top = F.max("count").over(Window.partitionBy(F.lit(1)))  # over at most k rows
    return ranked.select(F.col("rank").cast("int"), "word", "count", (F.col("count") / top).alias("weight"))


def export_plot_lines(spark: SparkSession, tables: str, out_dir: str | None = None, max_chars: int = 5000) -> DataFrame:
    """Write plots as one document per line for a detector, with the line-to-film map.

    Line i of the output (the part files in name order) holds the text of
    line i.  Returns (line, movie_id, text) read back from the written map.
    """
    out_dir = out_dir or run_dir(spark, "plot_lines")
    docs = unique_plots(spark, tables).where(F.col("plot").isNotNull()).select(
        "movie_id", tx.strip_space(tx.line_ends_to_space(tx.truncate("plot", max_chars))).alias("text"))
    lines = sequential_index(docs, ["movie_id"], "line").select("line", "movie_id", "text")
    lines.write.mode("errorifexists").parquet(f"{out_dir}/line_map")
    written = spark.read.parquet(f"{out_dir}/line_map")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (written.repartitionByRange(n, "line").sortWithinPartitions("line").select("text")
     .write.mode("errorifexists").text(f"{out_dir}/lines"))
    return written


# -- vectorisers ---------------------------------------------------------------

def plot_vectorizer_docs(spark: SparkSession, tables: str) -> DataFrame:
    """(movie_id, tokens): lower-cased runs of two or more word characters; null as ''."""
    return unique_plots(spark, tables).select(
        "movie_id", tx.vectorizer_tokens(tx.fill_missing("plot")).alias("tokens"))


def fit_plot_vocabulary(spark: SparkSession, tables: str, max_df=None, min_df=None,
                        max_features: int | None = None) -> DataFrame:
    """(term, term_id, tf, df) over all plots, with optional pruning and cap."""
    docs = plot_vectorizer_docs(spark, tables)
    return vb.fit_vocabulary(docs, "movie_id", max_df=max_df, min_df=min_df, max_features=max_features)


def _plot_bow(spark, tables):
    docs = plot_vectorizer_docs(spark, tables)
    counts = vb.term_counts(docs, "movie_id")
    vocab = vb.fit_vocabulary(docs, "movie_id", counts=counts)
    return docs, vocab, vb.bag_of_words(counts, vocab, "movie_id")


def bow_binary(spark: SparkSession, tables: str) -> DataFrame:
    """(movie_id, term_id, value=1) for each vocabulary term a plot contains."""
    _, _, bow = _plot_bow(spark, tables)
    return bow.select("movie_id", "term_id", F.lit(1).alias("value"))


def bow_counts(spark: SparkSession, tables: str) -> DataFrame:
    """(movie_id, term_id, count) of each vocabulary term in each plot."""
    _, _, bow = _plot_bow(spark, tables)
    return bow.select("movie_id", "term_id", "count")


def tf_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """(movie_id, term_id, weight): counts over their Euclidean norm per plot."""
    _, _, bow = _plot_bow(spark, tables)
    return vb.tf_weights(bow, "movie_id")


def idf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """(term, term_id, idf): smoothed idf of every plot vocabulary term."""
    docs, vocab, _ = _plot_bow(spark, tables)
    return vb.idf_table(vocab, docs.count())


def tfidf_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """(movie_id, term_id, weight): count * idf, unit Euclidean length per plot."""
    docs, vocab, bow = _plot_bow(spark, tables)
    idf = vb.idf_table(vocab, docs.count())
    return vb.tfidf_weights(bow, idf, "movie_id").select("movie_id", "term_id", "weight")


def similar_films(spark: SparkSession, tables: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """(movie_id, rank, similar_id, similar_name, similarity): the ``k`` films with the most similar plots, by TF-IDF weights.

    The table is written too.  Films without a word in their plot have no rows; names are null for films without metadata.
    """
    found = most_similar_rows(tfidf_vectors(spark, tables), "movie_id", "term_id", "weight", k)
    names = read_table(spark, tables, "films").select(F.col("movie_id").alias("neighbour_id"), F.col("name").alias("similar_name"))
    return materialize(join_terms(found, names, "neighbour_id", "id", "left", stored=True).select(
        F.col("id").alias("movie_id"), "rank", F.col("neighbour_id").alias("similar_id"), "similar_name", "similarity"),
        f"{out_dir or run_dir(spark, 'similar_films')}/films")


def transform_unseen(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF of held-out plots with a vocabulary and idf frozen on training plots.

    Plots split by the seeded hash of movie_id; unknown words are skipped.  The
    fitted idf table is saved under ``out_dir`` for reuse.
    """
    out_dir = out_dir or run_dir(spark, "plot_idf")
    docs = plot_vectorizer_docs(spark, tables).withColumn("split", tx.split_of("movie_id"))
    train = docs.where(F.col("split") == "train")
    vocab = vb.fit_vocabulary(train, "movie_id")
    idf = vb.idf_table(vocab, train.count())
    idf.write.parquet(f"{out_dir}/idf")
    idf = spark.read.parquet(f"{out_dir}/idf")
    held_out = docs.where(F.col("split") != "train")
    bow = vb.bag_of_words(vb.term_counts(held_out, "movie_id"), idf, "movie_id")
    return vb.tfidf_weights(bow, idf, "movie_id")


def plot_ngram_counts(spark: SparkSession, tables: str, stop_words=ENGLISH_STOP_WORDS, max_df: float = 0.8,
                      max_features: int = 10000) -> DataFrame:
    """(movie_id, term_id, term, count) over 1- to 3-word terms, df-pruned and capped."""
    # A task holds the counts of all its plots' terms, many times the size of the texts, so it gets few plots.
    tasks = max(spark.sparkContext.defaultParallelism, -(-read_table(spark, tables, "plots").count() // NGRAM_PLOTS_A_TASK))
    words = unique_plots(spark, tables).repartition(tasks, "movie_id").select(
        "movie_id", tx.drop_tokens(tx.vectorizer_tokens(tx.fill_missing("plot")), stop_words).alias("words"))
    docs = words.select("movie_id", tx.ngram_range("words", 1, 3).alias("tokens"))
    counts = vb.term_counts(docs, "movie_id")
    vocab = vb.fit_vocabulary(docs, "movie_id", max_df=max_df, max_features=max_features, counts=counts)
    return vb.bag_of_words(counts, vocab, "movie_id")


def extract_key_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """(movie_id, key_phrases) of each non-null plot, from a rule-based key phrase detector (RAKE)."""
    docs = unique_plots(spark, tables).where(F.col("plot").isNotNull()).select("movie_id", F.col("plot").alias("text"))
    return ex.key_phrases(docs, "movie_id", "text")


# -- reference SQL (DuckDB) for tests --------------------------------------------
# Python's Unicode white space as an RE2 class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_PLOTS = "(SELECT DISTINCT ON (movie_id) movie_id, plot FROM plots)"

# The 20 commonest raw white-space tokens.
TOP_RAW_WORDS_SQL = f"""
WITH w AS (SELECT unnest(regexp_split_to_array(plot, '{_WS}+')) AS word FROM {_PLOTS} WHERE plot IS NOT NULL),
c AS (SELECT word, COUNT(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 20
"""

# Word-count statistics of plots (pieces between single spaces).
WORD_COUNT_STATS_SQL = f"""
WITH w AS (SELECT len(string_split(plot, ' '))::BIGINT AS wc FROM {_PLOTS} WHERE plot IS NOT NULL)
SELECT COUNT(*)::BIGINT AS n_docs, AVG(wc) AS mean, STDDEV_SAMP(wc) AS std, MIN(wc) AS min,
       quantile_cont(wc, 0.25) AS q25, quantile_cont(wc, 0.5) AS median, quantile_cont(wc, 0.75) AS q75,
       MAX(wc) AS max
FROM w
"""

# Plot normalisation: links, case, white space, then tags.
NORMALIZE_SQL = f"""
SELECT movie_id,
       regexp_replace(
         regexp_replace(regexp_replace(lower(regexp_replace(plot, 'http[^{_WS[1:-1]}]+', '', 'g')),
                                       '^{_WS}+|{_WS}+$', '', 'g'),
                        '{_WS}+', ' ', 'g'),
         '<[^\\n]*?>', '', 'g') AS text
FROM {_PLOTS}
"""

_VOCAB_DOCS = f"""
docs AS (SELECT movie_id, regexp_extract_all(lower(coalesce(plot, '')), '[\\pL\\pN_]{{2,}}') AS tokens FROM {_PLOTS}),
counts AS (SELECT movie_id, term, COUNT(*)::BIGINT AS count FROM (SELECT movie_id, unnest(tokens) AS term FROM docs)
           GROUP BY movie_id, term),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, SUM(count)::BIGINT AS tf,
                 COUNT(*)::BIGINT AS df FROM counts GROUP BY term),
n AS (SELECT COUNT(*) AS n_docs FROM docs)
"""

# Vocabulary of plot terms, numbered alphabetically.
FIT_VOCABULARY_SQL = f"WITH {_VOCAB_DOCS} SELECT term, term_id, tf, df FROM vocab"

# Count bag of words.
BOW_COUNTS_SQL = f"""WITH {_VOCAB_DOCS}
SELECT c.movie_id, v.term_id, c.count FROM counts c JOIN vocab v USING (term)"""

# Binary bag of words.
BOW_BINARY_SQL = f"""WITH {_VOCAB_DOCS}
SELECT c.movie_id, v.term_id, 1 AS value FROM counts c JOIN vocab v USING (term)"""

# Smoothed idf.
IDF_SQL = f"""WITH {_VOCAB_DOCS}
SELECT term, term_id, ln((n_docs + 1.0) / (df + 1)) + 1 AS idf FROM vocab, n"""

# L2-normalised term frequencies.
TF_SQL = f"""WITH {_VOCAB_DOCS}
SELECT c.movie_id, v.term_id, c.count / sqrt(SUM(c.count * c.count) OVER (PARTITION BY c.movie_id)) AS weight
FROM counts c JOIN vocab v USING (term)"""

# L2-normalised TF-IDF.
TFIDF_SQL = f"""WITH {_VOCAB_DOCS},
raw AS (SELECT c.movie_id, v.term_id, c.count * (ln((n_docs + 1.0) / (v.df + 1)) + 1) AS r
        FROM counts c JOIN vocab v USING (term), n)
SELECT movie_id, term_id, r / sqrt(SUM(r * r) OVER (PARTITION BY movie_id)) AS weight FROM raw"""

# Plots as numbered lines: first 5,000 characters, line ends as spaces, stripped.
EXPORT_LINES_SQL = f"""
SELECT (row_number() OVER (ORDER BY movie_id) - 1)::BIGINT AS line, movie_id,
       regexp_replace(translate(substr(plot, 1, 5000), chr(10) || chr(13), '  '), '^{_WS}+|{_WS}+$', '', 'g') AS text
FROM {_PLOTS} WHERE plot IS NOT NULL
"""

_STOP = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
_NGRAM_TOKENS = f"""
pre AS (
  SELECT movie_id, list_filter(string_split(
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(
             regexp_replace(regexp_replace(coalesce(plot, ''), 'http[^{_WS[1:-1]}]+', '', 'g'), '[^a-zA-Z]', ' ', 'g')),
             '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'), '<[^\\n]*?>', '', 'g'), '[^\\pL_]+', ' ', 'g'), '', '', 'g'),
           ' '), lambda t: t <> '' AND t <> 'br' AND NOT list_contains([{_STOP}], t)) AS tokens
  FROM {_PLOTS}),
vocab AS (SELECT DISTINCT unnest(tokens) AS term FROM pre),
cand AS (SELECT term, c FROM (
           SELECT term, unnest([CASE WHEN term LIKE '%s' AND term NOT LIKE '%ss' THEN term[1:-2] END,
                                CASE WHEN term LIKE '%es' THEN term[1:-3] END,
                                CASE WHEN term LIKE '%ies' THEN term[1:-4] || 'y' END]) AS c FROM vocab)
         WHERE c IS NOT NULL AND c IN (SELECT term FROM vocab)),
best AS (SELECT term, c AS lemma FROM (
           SELECT *, row_number() OVER (PARTITION BY term ORDER BY length(c), c) AS rn FROM cand) WHERE rn = 1),
lemmas AS (SELECT v.term, coalesce(b.lemma, v.term) AS lemma FROM vocab v LEFT JOIN best b USING (term)),
pos AS (SELECT movie_id, tokens[p] AS term, p FROM pre, range(1, len(pre.tokens) + 1) r(p)),
mapped AS (SELECT p.movie_id, p.p, l.lemma FROM pos p JOIN lemmas l USING (term)),
clean AS (SELECT d.movie_id, coalesce(list(m.lemma ORDER BY m.p) FILTER (WHERE m.lemma IS NOT NULL), []) AS tokens
          FROM pre d LEFT JOIN mapped m USING (movie_id) GROUP BY d.movie_id)
"""

# Noun lemmas of the distinct cleaned plot tokens.
LEMMATIZE_SQL = f"WITH {_NGRAM_TOKENS} SELECT term, lemma FROM lemmas"

# Cleaned, lemmatised plot tokens in text order.
CLEAN_NGRAM_TOKENS_SQL = f"WITH {_NGRAM_TOKENS} SELECT movie_id, tokens FROM clean"

# The 100 commonest cleaned words with weights relative to the top count.
WORD_CLOUD_SQL = f"""WITH {_NGRAM_TOKENS},
c AS (SELECT w AS word, COUNT(*)::BIGINT AS count FROM (SELECT unnest(tokens) AS w FROM clean) GROUP BY w),
r AS (SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count FROM c)
SELECT rank, word, count, count / (SELECT MAX(count) FROM c) AS weight FROM r WHERE rank <= 100
"""

# The 20 commonest n-grams for n = 1..4 after dropping one-letter tokens.
TOP_NGRAMS_SQL = f"""WITH {_NGRAM_TOKENS},
t AS (SELECT movie_id, list_filter(tokens, lambda x: length(x) > 1) AS tokens FROM clean),
g AS (SELECT n, array_to_string(tokens[i:i + n - 1], ' ') AS ngram
      FROM t, (VALUES (1), (2), (3), (4)) v(n), range(1, len(t.tokens) - v.n + 2) r(i)),
c AS (SELECT n::INT AS n, ngram, COUNT(*)::BIGINT AS count FROM g GROUP BY n, ngram),
r AS (SELECT n, (row_number() OVER (PARTITION BY n ORDER BY count DESC, ngram))::INT AS rank, ngram, count FROM c)
SELECT n, rank, ngram, count FROM r WHERE rank <= 20
"""

# TF-IDF of held-out plots with vocabulary and idf fitted on train plots.
TRANSFORM_UNSEEN_SQL = f"""
WITH docs AS (
  SELECT movie_id, regexp_extract_all(lower(coalesce(plot, '')), '[\\pL\\pN_]{{2,}}') AS tokens,
         (('0x' || substr(md5('324:' || movie_id::VARCHAR), 1, 8))::UBIGINT % 100) < 80 AS is_train
  FROM {_PLOTS}),
counts AS (SELECT movie_id, is_train, term, COUNT(*)::BIGINT AS count
           FROM (SELECT movie_id, is_train, unnest(tokens) AS term FROM docs) GROUP BY ALL),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, COUNT(*) AS df
          FROM counts WHERE is_train GROUP BY term),
n AS (SELECT COUNT(*) AS n_docs FROM docs WHERE is_train),
raw AS (SELECT c.movie_id, v.term_id, c.count, c.count * (ln((n_docs + 1.0) / (v.df + 1)) + 1) AS r
        FROM counts c JOIN vocab v USING (term), n WHERE NOT c.is_train)
SELECT movie_id, term_id, count, r / sqrt(SUM(r * r) OVER (PARTITION BY movie_id)) AS weight FROM raw
"""

# 1- to 3-word term counts per plot, pruned to df <= 0.8 N and capped at 10,000 terms.
PLOT_NGRAM_COUNTS_SQL = f"""
WITH w AS (SELECT movie_id, list_filter(regexp_extract_all(lower(coalesce(plot, '')), '[\\pL\\pN_]{{2,}}'),
                                        lambda t: NOT list_contains([{_STOP}], t)) AS words FROM {_PLOTS}),
g AS (SELECT movie_id, array_to_string(words[i:i + n - 1], ' ') AS term
      FROM w, (VALUES (1), (2), (3)) v(n), range(1, len(w.words) - v.n + 2) r(i)),
counts AS (SELECT movie_id, term, COUNT(*)::BIGINT AS count FROM g GROUP BY movie_id, term),
stats AS (SELECT term, SUM(count) AS tf, COUNT(*) AS df FROM counts GROUP BY term),
kept AS (SELECT term FROM stats WHERE df <= 0.8 * (SELECT COUNT(*) FROM w) ORDER BY tf DESC, term LIMIT 10000),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id FROM kept)
SELECT c.movie_id, v.term_id, c.term, c.count FROM counts c JOIN vocab v USING (term)
"""
