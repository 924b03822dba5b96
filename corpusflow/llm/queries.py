"""The operators applied to whole tables: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.backoff import backoff_scores
from corpusflow.llm.chat import conversation_digests, format_conversations
from corpusflow.llm.collocations import collocations
from corpusflow.llm.decontamination import contaminated_texts, text_key as benchmark_key
from corpusflow.llm.importance import importance_draw
from corpusflow.llm.language import identify_language
from corpusflow.llm.line_frequency import drop_boilerplate_lines, html_lines, url_host
from corpusflow.llm.near_duplicates import near_duplicate_groups, text_key
from corpusflow.llm.packing import pack_along_curve
from corpusflow.llm.quality import judge_fertility
from corpusflow.llm.substrings import remove_repeated_strings
from corpusflow.llm.token_counts import cached_token_counts
from corpusflow.llm.token_store import stored_documents, write_token_store
from corpusflow.llm.vocabularies import vocabulary_file
from corpusflow.session import run_dir
from corpusflow.sources.tables import read_table


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut into pieces of 4096-token sequences, similar documents side by side."""
    return pack_along_curve(read_table(spark, tables, "documents"), vocabulary_file("word_bpe_49k.json")).drop("ids")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as a prefix tree, and digest each as read back from its tokens."""
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    stream, paths = format_conversations(turns, vocabulary)
    return conversation_digests(stream, paths, vocabulary)


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document, and whether the fertility rules keep it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "text")
    judged = judge_fertility(docs, vocabulary_file("piece_bpe_32k.model"), keep_text=False)
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    more = ["n_tokens", "chars_per_token", "byte_share", "token_entropy"]
    return judged.select("doc_id", *[F.col(f"fertility.{name}") for name in first + more])


def find_contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the items found in them."""
    docs = read_table(spark, tables, "documents")
    found = contaminated_texts(docs, read_table(spark, tables, "benchmark"))
    keyed = docs.select("doc_id", benchmark_key("text").alias("text_key"))
    return keyed.join(found, "text_key").select("doc_id", F.col("items").alias("item_ids"), "equal_words")


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 1024 of them.

    The run starts with an empty cache; pass a folder to ``cached_token_counts``
    to keep counts from run to run.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = read_table(spark, tables, "documents").select("doc_id", "text", size.alias("n_bytes"))
    counted = cached_token_counts(docs, vocabulary_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Stupid-backoff score of every document under the n-gram counts of all of them."""
    return backoff_scores(read_table(spark, tables, "documents"))


def cut_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that repeat anywhere."""
    cut = remove_repeated_strings(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def clean_page_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The text of every web page without the lines that a tenth of its host's pages share."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", html_lines(F.col("html")).alias("text"))
    return drop_boilerplate_lines(pages, url_host(F.col("url")))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near copies at a similarity of 0.85, and whether it is the one to keep."""
    docs = read_table(spark, tables, "documents")
    groups = near_duplicate_groups(docs, percent=85)
    group = F.coalesce("component_id", "doc_id")
    return docs.select("doc_id", text_key("text").alias("text_key")).join(groups, "text_key").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), group.alias("component_id"),
        (F.col("doc_id") == group).alias("kept"))


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score",
                        "language.bits", "language.rejected")


def draw_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Importance of every document for the benchmark's wording, and the twentieth of them drawn by it."""
    drawn = importance_draw(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def mine_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables, "documents"))


def store_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to a new store, and digest each document as read back from it."""
    folder = run_dir(spark, "token-store")
    write_token_store(read_table(spark, tables, "documents"), vocabulary_file("byte_bpe_50k.json"), folder)
    return stored_documents(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
