"""Newsgroup post jobs: ingest raw files, strip headers, quotes and signatures,
tokenise for topic modelling, build the document-term matrix and its shards.

Posts are unique by ``post_id``; one newsgroup can hold a large share of all
files, which only matters for per-group aggregates (combined map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as tx
from corpusflow.functions.wordlists import ENGLISH_STOP_WORDS
from corpusflow.operators import lemmas
from corpusflow.operators import vocabulary as vb
from corpusflow.operators.ranking import sequential_index
from corpusflow.session import materialize, run_dir
from corpusflow.sources.files import read_doc_files
from corpusflow.sources.tables import read_table

# Markers of quoted lines: a line is dropped when it contains one of these ...
QUOTE_MARKERS = ("writes in", "writes:", "wrote:", "says:", "said:")
# ... or starts with one of these.
QUOTE_PREFIXES = ("In article", "Quoted from", "|", ">")


def decode_posts(posts: DataFrame) -> DataFrame:
    """(post_id, newsgroup, file_name, text, n_bytes): content decoded as ISO-8859-1."""
    return posts.select("post_id", "newsgroup", "file_name",
                        F.decode("content", "ISO-8859-1").alias("text"),
                        F.length("content").cast("int").alias("n_bytes"))


def ingest_posts(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Decode raw newsgroup files into a UTF-8 text table (empty files kept) and write it."""
    out_dir = out_dir or run_dir(spark, "posts")
    decode_posts(read_table(spark, tables, "posts")).write.parquet(f"{out_dir}/posts_text")
    return spark.read.parquet(f"{out_dir}/posts_text")


def ingest_post_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest a folder tree of raw newsgroup files (``<newsgroup>/<post_id>``) into the UTF-8 text table.

    The group comes from the folder and the id from the file's name (null if
    that is no number); empty files are kept.
    """
    out_dir = out_dir or run_dir(spark, "post_files")
    files = read_doc_files(spark, folder).withColumnRenamed("group", "newsgroup")
    return materialize(files.select(F.col("file_name").try_cast("long").alias("post_id"), "newsgroup", "file_name", "text", "n_bytes"),
                       f"{out_dir}/posts_text")


def newsgroup_post_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per newsgroup: files, empty files and total bytes."""
    posts = read_table(spark, tables, "posts").select("newsgroup", F.length("content").alias("n"))
    return posts.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("n_posts"),
                                          F.count_if(F.col("n") == 0).alias("n_empty"),
                                          F.sum("n").cast("long").alias("n_bytes"))


def strip_header(text: Column) -> Column:
    """The text after the first blank line (LF LF), or '' when there is none."""
    return F.coalesce(F.get(F.split(text, "\n\n", 2), 1), F.lit(""))


def strip_quoting(text: Column) -> Column:
    """Drop quoted and attribution lines (case-sensitive)."""
    def is_quote(line):
        cond = F.lit(False)
        for m in QUOTE_MARKERS:
            cond = cond | line.contains(m)
        for p in QUOTE_PREFIXES:
            cond = cond | line.startswith(p)
        return cond
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~is_quote(line)), "\n")


def strip_footer(text: Column) -> Column:
    """Cut at the last line that is empty once white space and then hyphens are
    stripped; when that line is the first (or there is none) keep the text as is."""
    lines = F.split(tx.strip_space(text), "\n", -1)
    blank = F.transform(lines, lambda line, i: F.when(
        F.regexp_replace(tx.strip_space(line), r"\A-+|-+\z", "") == "", i))
    last = F.array_max(blank)
    return F.when(last > 0, F.array_join(F.slice(lines, F.lit(1), last), "\n")).otherwise(text)


def post_body(text: Column) -> Column:
    """Header, quotes and signature removed, in that order."""
    return strip_footer(strip_quoting(strip_header(text)))


def clean_posts(spark: SparkSession, tables: str) -> DataFrame:
    """(post_id, body) of every post."""
    posts = decode_posts(read_table(spark, tables, "posts", spread=True))
    step1 = posts.select("post_id", strip_header(F.col("text")).alias("t1"))
    step2 = step1.select("post_id", strip_quoting(F.col("t1")).alias("t2"))
    return step2.select("post_id", strip_footer(F.col("t2")).alias("body"))


def topic_tokens_before_lemmas(body: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Lower case, tidy, no tags, letters only, no 'br', words of 3+ characters
    that are not numbers, no stop words."""
    t = tx.word_chars_only(tx.strip_tags(tx.normalize_case_space(body)))
    words = F.filter(tx.word_tokens(t), lambda w: w != "br")
    return tx.drop_tokens(tx.drop_short_or_numeric(words), stop_words)


def post_tokens_before_lemmas(spark: SparkSession, tables: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    bodies = clean_posts(spark, tables)
    return bodies.select("post_id", topic_tokens_before_lemmas(F.col("body"), stop_words).alias("tokens"))


def post_lemmas(spark: SparkSession, tables: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(term, lemma) over the distinct words of the post corpus."""
    return lemmas.fit_lemmas(lemmas.distinct_tokens(post_tokens_before_lemmas(spark, tables, stop_words)))


def clean_posts_for_topics(spark: SparkSession, tables: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(post_id, tokens): content words of each post body, lemmatised against the corpus."""
    docs = post_tokens_before_lemmas(spark, tables, stop_words)
    return lemmas.map_tokens(docs, "post_id", lemmas.fit_lemmas(lemmas.distinct_tokens(docs)))


def topic_token_tables(spark: SparkSession, tables: str, out_dir: str, stop_words=ENGLISH_STOP_WORDS):
    """Materialise the cleaned post tokens once: (tokens with split, lemma map)."""
    before = materialize(post_tokens_before_lemmas(spark, tables, stop_words), f"{out_dir}/tokens_before_lemmas")
    lemma_map = materialize(lemmas.fit_lemmas(lemmas.distinct_tokens(before)), f"{out_dir}/lemmas")
    tokens = materialize(lemmas.map_tokens(before, "post_id", lemma_map, stored=True).withColumn("split", tx.split_of("post_id")),
                         f"{out_dir}/tokens")
    return tokens, lemma_map


def post_matrix(spark: SparkSession, tables: str, out_dir: str, vocab_size: int = 2000, min_known: int = 25):
    """(tokens, vocabulary, matrix, lemma map) of the topic job.

    ``tokens`` is (post_id, tokens, split); the vocabulary holds the
    ``vocab_size`` terms with the highest count over train posts; the matrix is
    (post_id, split, term_id, count) over posts with more than ``min_known``
    in-vocabulary tokens.
    """
    tokens, lemma_map = topic_token_tables(spark, tables, out_dir)
    train = tokens.where(F.col("split") == "train")
    vocab = materialize(vb.fit_vocabulary(train, "post_id", max_features=vocab_size), f"{out_dir}/vocabulary_table")
    counts = vb.term_counts(tokens, "post_id")
    bow = vb.bag_of_words(counts, vocab, "post_id")
    known = bow.groupBy("post_id").agg(F.sum("count").alias("_known")).where(F.col("_known") > min_known)
    matrix = (bow.join(known.select("post_id"), "post_id", "left_semi")
              .join(tokens.select("post_id", "split"), "post_id")
              .select("post_id", "split", "term_id", "count"))
    return tokens, vocab, matrix, lemma_map


def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """One term per line in term_id order (a capped vocabulary, so one file)."""
    vocab.repartition(1).sortWithinPartitions("term_id").select("term").write.text(path)


def post_doc_term_matrix(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """(post_id, split, term_id, count) over the 2,000-term train vocabulary.

    Writes the vocabulary file and the matrix under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "post_matrix")
    _, vocab, matrix, _ = post_matrix(spark, tables, out_dir)
    write_vocabulary(vocab, f"{out_dir}/vocabulary")
    return materialize(matrix, f"{out_dir}/matrix")


def shard_assignments(posts: DataFrame, shards: dict[str, int]) -> DataFrame:
    """(post_id, split, rank, shard): contiguous shards of equal size per split.

    ``rank`` numbers a split's posts by ascending post_id from 0; with N posts
    and n shards, shard = least(rank div (N div n), n - 1), and every post goes
    to the last shard when N < n.  Ranks come from one global sequential
    index over (split, post_id) minus each split's first index, so no split
    is funnelled through one task.
    """
    keyed = posts.where(F.col("split").isin(list(shards))).select("post_id", "split").distinct()
    indexed = sequential_index(keyed, ["split", "post_id"], "_g")
    bounds = indexed.groupBy("split").agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_n"))
    n_shards = F.create_map(*[x for k, v in shards.items() for x in (F.lit(k), F.lit(v))])
    ranked = indexed.join(F.broadcast(bounds), "split").withColumn("rank", F.col("_g") - F.col("_first"))
    n = n_shards[F.col("split")]
    per = F.floor(F.col("_n") / n)
    shard = F.when(per == 0, n - 1).otherwise(F.least(F.floor(F.col("rank") / per), n - 1))
    return ranked.select("post_id", "split", "rank", shard.cast("int").alias("shard"))


def write_training_shards(spark: SparkSession, tables: str, out_dir: str | None = None,
                          train_shards: int = 8, validation_shards: int = 1) -> DataFrame:
    """Write the train and validation matrix rows partitioned by split and shard."""
    out_dir = out_dir or run_dir(spark, "post_shards")
    matrix = post_doc_term_matrix(spark, tables, f"{out_dir}/matrix")
    assigned = shard_assignments(matrix, {"train": train_shards, "validation": validation_shards})
    assigned.write.parquet(f"{out_dir}/assignments")
    assigned = spark.read.parquet(f"{out_dir}/assignments")
    (matrix.join(assigned.select("post_id", "shard"), "post_id")
     .write.partitionBy("split", "shard").parquet(f"{out_dir}/shards"))
    return assigned


# -- reference SQL (DuckDB) for tests --------------------------------------------

# Files, empty files and bytes per newsgroup.
NEWSGROUP_STATS_SQL = """
SELECT newsgroup, COUNT(*)::BIGINT AS n_posts, COUNT_IF(octet_length(content) = 0)::BIGINT AS n_empty,
       SUM(octet_length(content))::BIGINT AS n_bytes
FROM posts GROUP BY newsgroup
"""
