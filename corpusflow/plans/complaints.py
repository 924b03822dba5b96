"""What each product's negative reviews complain about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.joins import join_terms
from corpusflow.operators.ranking import top_k_per_group
from corpusflow.plans.reviews import ingest_reviews, review_tokens, stem_tokens
from corpusflow.session import materialize, run_dir


def telling_terms(counts: DataFrame, sizes: DataFrame, group: str, k: int = 10) -> DataFrame:
    """(group, rank, term, n_with, n_docs, score): the ``k`` terms that set each group's documents apart most.

    ``counts`` has the number of documents ``n_with`` for each group and term,
    ``sizes`` all documents ``n_docs`` of each group.  Terms are ranked by the
    log-likelihood ratio of being in a document of the group or of any other, among
    those with a larger share in the group; ties go to the smaller term.
    """
    total = sizes.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    everywhere = counts.groupBy("term").agg(F.sum("n_with").alias("_everywhere"))
    # Common terms are in most groups and large groups have most terms, so neither join gathers rows by its key.
    found = join_terms(join_terms(counts, everywhere, "term", group), sizes, group, "term")
    here, there = F.col("n_docs"), F.lit(total) - F.col("n_docs")
    elsewhere = F.col("_everywhere") - F.col("n_with")
    found = found.where((there > 0) & (F.col("n_with") * there > elsewhere * here))

    def part(count, documents, with_it):
        share = count * F.lit(float(total)) / (documents.cast("double") * with_it)
        return F.when(count > 0, count * F.log(share)).otherwise(0.0)
    with_term, without = F.col("_everywhere"), F.lit(total) - F.col("_everywhere")
    score = 2 * (part(F.col("n_with"), here, with_term) + part(here - F.col("n_with"), here, without)
                 + part(elsewhere, there, with_term) + part(there - elsewhere, there, without))
    ranked = top_k_per_group(found.withColumn("score", F.round(score, 9)), [group], [F.desc("score"), F.asc("term")], k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "term", "n_with", "n_docs", "score")


def product_complaint_terms(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the ten words that set each product's negative reviews apart from those of other products."""
    out_dir = out_dir or run_dir(spark, "complaints")
    negative = ingest_reviews(spark, tables, out_dir).where("is_positive = 0")
    words = stem_tokens(negative.select("review_id", review_tokens(F.col("review_text")).alias("tokens")), "review_id", ["tokens"])
    terms = negative.select("review_id", "product_id").join(words, "review_id").select(
        "product_id", F.explode_outer(F.array_distinct(F.split("tokens", " "))).alias("term")).where("term != ''")
    counts = materialize(terms.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("n_with")), f"{out_dir}/counts")
    sizes = negative.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_docs"))
    report = telling_terms(counts, sizes, "product_id").withColumnRenamed("n_docs", "n_negative")
    return materialize(report, f"{out_dir}/report")
