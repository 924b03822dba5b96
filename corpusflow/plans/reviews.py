"""Product review jobs: ingest, profile, clean, split, featurise, train and score.

Reviews arrive as deliveries; the current version of a review is its latest
delivery.  Selecting it is one ``groupBy(review_id)`` with ``max_by``, which
also hash-partitions the table by review_id for the steps after it.  A hot
product holding a large share of rows only matters for per-product
aggregates, which combine partial counts map-side before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as tx
from corpusflow.functions.wordlists import ENGLISH_STOP_WORDS, SENTIMENT_KEEP_WORDS, review_stop_words
from corpusflow import models
from corpusflow.operators import lemmas, profile, stems
from corpusflow.operators.ranking import sequential_index
from corpusflow.session import materialize, run_dir
from corpusflow.sources.tables import SCHEMAS, read_table

REVIEW_COLUMNS = [f.name for f in SCHEMAS["reviews"].fields]
SPLITS = ("train", "validation", "test")
TRAIN_ROWS_A_TASK = 50_000  # reviews that one task keeps in memory and reads in each pass of the training


# -- ingest and profile ----------------------------------------------------------

def current_versions(deliveries: DataFrame) -> DataFrame:
    """The latest delivery (by received_at) of each review; exact repeats collapse."""
    latest = deliveries.groupBy("review_id").agg(
        F.max_by(F.struct(*REVIEW_COLUMNS), "received_at").alias("r"))
    return latest.select("r.*")


def label_check(df: DataFrame) -> DataFrame:
    """Add ``reason``: why a current version is quarantined, null when it is valid,
    and turn NaN votes into null."""
    reason = (F.when(F.col("is_positive").isNull(), F.lit("missing label"))
              .when(~F.col("is_positive").isin(0, 1), F.lit("label out of range")))
    return (df.withColumn("log_votes", F.when(F.isnan("log_votes"), F.lit(None)).otherwise(F.col("log_votes")))
            .withColumn("reason", reason))


def clean_current_reviews(deliveries: DataFrame) -> DataFrame:
    """Current versions with NaN votes as null and a quarantine ``reason`` column."""
    return label_check(current_versions(deliveries))


def ingest_reviews(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-version table and the quarantined rows; return the valid reviews."""
    out_dir = out_dir or run_dir(spark, "reviews")
    checked = clean_current_reviews(read_table(spark, tables, "reviews"))
    (checked.withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
     .write.partitionBy("status").parquet(f"{out_dir}/checked"))
    stored = spark.read.parquet(f"{out_dir}/checked")
    return stored.where(F.col("status") == "valid").select(*REVIEW_COLUMNS)


def valid_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """The valid current reviews, computed lazily (nothing written)."""
    checked = clean_current_reviews(read_table(spark, tables, "reviews"))
    return checked.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS)


def review_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per column of the raw table: Spark type, row count and missing values (null or NaN)."""
    return profile.null_counts(read_table(spark, tables, "reviews"))


def review_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows per non-null label value, repeats included."""
    return profile.value_counts(read_table(spark, tables, "reviews"), "is_positive")


def split_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """(review_id, split) by the seeded MD5 bucket of review_id (80/10/10)."""
    return (read_table(spark, tables, "reviews").select("review_id").distinct()
            .select("review_id", tx.split_of("review_id").alias("split")))


def negative_share_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: valid current reviews, negative ones and their share."""
    return (valid_reviews(spark, tables).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("is_positive") == 0).alias("n_negative"))
            .withColumn("negative_share", F.col("n_negative") / F.col("n_reviews")))


# -- cleaning ---------------------------------------------------------------------

def review_tokens(text_col, stop_words=ENGLISH_STOP_WORDS, keep_words=SENTIMENT_KEEP_WORDS):
    """The content-word tokens of a review text, before stemming."""
    t = tx.strip_tags(tx.normalize_case_space(tx.fill_missing(text_col)))
    kept = tx.drop_short_or_numeric(tx.word_tokens(t))
    return tx.drop_tokens(kept, review_stop_words(stop_words, keep_words))


def stem_tokens(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Stem the token arrays in ``columns`` and join each back with spaces."""
    stemmed = docs.select(key, *[stems.stem_arrays(F.coalesce(c, F.array().cast("array<string>"))).alias(c) for c in columns])
    return stemmed.select(key, *[F.array_join(c, " ").alias(c) for c in columns])


def clean_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """(review_id, clean_text): stemmed content words of each current review, space-joined."""
    current = current_versions(read_table(spark, tables, "reviews"))
    docs = current.select("review_id", review_tokens(F.col("review_text")).alias("tokens"))
    return stem_tokens(docs, "review_id", ["tokens"]).select("review_id", F.col("tokens").alias("clean_text"))


def stem_terms(spark: SparkSession, tables: str) -> DataFrame:
    """(term, stem) for every distinct review token that cleaning keeps."""
    current = current_versions(read_table(spark, tables, "reviews"))
    docs = current.select("review_id", review_tokens(F.col("review_text")).alias("tokens"))
    return stems.fit_stems(lemmas.distinct_tokens(docs))


# -- features, training and scoring ----------------------------------------------

def _binary_vocabulary(docs: DataFrame, tokens_col: str, k: int) -> list[str]:
    """The k terms in most documents (ties by term), in alphabetical order.

    The list is bounded by k, so it is collected and used as a literal.
    """
    df = (docs.select(F.explode(F.array_distinct(tokens_col)).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    top = df.orderBy(F.desc("df"), F.asc("term")).limit(k).collect()
    return sorted(r["term"] for r in top)


def _presence(tokens_col: str, vocab: list[str]):
    # One expression a term: inside a lambda, Spark would work out the tokens again for each term.
    return F.array(*[F.when(F.array_contains(tokens_col, t), 1.0).otherwise(0.0) for t in vocab]).cast("array<double>")


def _scaled(col, lo: float | None, hi: float | None):
    """(x - lo) / (hi - lo), with a divisor of 1 when the bounds are equal; not clipped."""
    lo = lo if lo is not None else 0.0
    hi = hi if hi is not None else lo
    span = (hi - lo) if hi != lo else 1.0
    return ((col - F.lit(lo)) / F.lit(span)).cast("double")


def with_review_terms(rows: DataFrame) -> DataFrame:
    """Add ``summary_terms`` and ``review_terms``: the vectoriser tokens of the
    cleaned (stemmed) summary and review text.  Rows without a review_id are left out."""
    row = F.struct(*rows.columns).alias("_row")
    docs = rows.where(F.col("review_id").isNotNull()).select(row, review_tokens(F.col("summary")).alias("summary_tokens"),
                                                             review_tokens(F.col("review_text")).alias("review_tokens"))
    cleaned = stem_tokens(docs, "_row", ["summary_tokens", "review_tokens"])
    return cleaned.select("_row.*", tx.vectorizer_tokens("summary_tokens").alias("summary_terms"),
                          tx.vectorizer_tokens("review_tokens").alias("review_terms"))


@dataclass
class ReviewFeaturizer:
    """Fitted state of the 202-value review features (all learned on train rows)."""
    mean_votes: float
    time_lo: float | None
    time_hi: float | None
    votes_lo: float | None
    votes_hi: float | None
    summary_vocab: list[str]
    review_vocab: list[str]

    def transform(self, rows: DataFrame) -> DataFrame:
        """(review_id, label, features) plus the other columns of ``rows``, which
        must carry the review columns and the term columns of :func:`with_review_terms`."""
        filled = F.coalesce(F.col("log_votes"), F.lit(self.mean_votes))
        features = F.concat(
            F.array(_scaled(F.col("review_time"), self.time_lo, self.time_hi),
                    _scaled(filled, self.votes_lo, self.votes_hi)),
            _presence("summary_terms", self.summary_vocab), _presence("review_terms", self.review_vocab))
        return rows.withColumn("label", F.when(F.col("is_positive") == 0, 1).otherwise(0)) \
                   .withColumn("features", features)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = ([("mean_log_votes", None, self.mean_votes), ("review_time_min", None, self.time_lo),
                 ("review_time_max", None, self.time_hi), ("log_votes_min", None, self.votes_lo),
                 ("log_votes_max", None, self.votes_hi)]
                + [("summary_term", t, float(i)) for i, t in enumerate(self.summary_vocab)]
                + [("review_term", t, float(i)) for i, t in enumerate(self.review_vocab)])
        spark.createDataFrame(rows, "name string, term string, value double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReviewFeaturizer":
        rows = spark.read.parquet(path).collect()  # bounded: 5 values and the two capped vocabularies
        values = {r["name"]: r["value"] for r in rows if r["term"] is None}
        vocab = {k: [r["term"] for r in sorted((r for r in rows if r["name"] == k), key=lambda r: r["value"])]
                 for k in ("summary_term", "review_term")}
        return cls(values["mean_log_votes"], values["review_time_min"], values["review_time_max"],
                   values["log_votes_min"], values["log_votes_max"], vocab["summary_term"], vocab["review_term"])


def fit_featurizer(train: DataFrame, n_summary: int = 50, n_review: int = 150) -> ReviewFeaturizer:
    """Fit the vote mean, numeric bounds and both vocabularies on train rows."""
    mean_votes = train.agg(F.avg("log_votes")).first()[0]
    mean_votes = float(mean_votes) if mean_votes is not None else 0.0
    b = (train.withColumn("log_votes", F.coalesce("log_votes", F.lit(mean_votes)))
         .agg(F.min("review_time"), F.max("review_time"), F.min("log_votes"), F.max("log_votes")).first())
    as_float = [float(v) if v is not None else None for v in b]
    return ReviewFeaturizer(mean_votes, *as_float, _binary_vocabulary(train, "summary_terms", n_summary),
                            _binary_vocabulary(train, "review_terms", n_review))


def build_review_features(spark: SparkSession, tables: str, out_dir: str, n_summary: int = 50,
                          n_review: int = 150) -> DataFrame:
    """(review_id, split, label, features) with every fitted value learned on train rows.

    Saves the fitted vote mean, numeric bounds and both vocabularies under
    ``out_dir/fitted``.
    """
    reviews = ingest_reviews(spark, tables, f"{out_dir}/ingest").withColumn("split", tx.split_of("review_id"))
    rows = materialize(with_review_terms(reviews), f"{out_dir}/rows")
    featurizer = fit_featurizer(rows.where(F.col("split") == "train"), n_summary, n_review)
    featurizer.save(spark, f"{out_dir}/fitted")
    return featurizer.transform(rows).select("review_id", "split", "label", "features")


def review_features(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The 202-value feature vector of each valid review (fitted on train rows only)."""
    return build_review_features(spark, tables, out_dir or run_dir(spark, "review_features"))


def split_metrics(scored: DataFrame) -> DataFrame:
    """Per split: rows, accuracy, and precision and recall of the negative class."""
    pred = F.col("p_negative") >= 0.5
    actual = F.col("label") == 1
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(pred == actual, 1.0).otherwise(0.0)).alias("accuracy"),
        F.try_divide(F.count_if(pred & actual), F.count_if(pred)).cast("double").alias("precision"),
        F.try_divide(F.count_if(pred & actual), F.count_if(actual)).cast("double").alias("recall"))


def negative_class_metrics(scored: DataFrame, beta: float = 1.0) -> DataFrame:
    """One row per split with log loss, accuracy, and precision, recall and F-beta of the negative class.

    ``scored`` has split, is_positive and p_negative.  Values that would divide by zero are null.
    """
    negative, called = F.col("is_positive") == 0, F.col("p_negative") >= 0.5
    given = F.greatest(F.when(negative, F.col("p_negative")).otherwise(1 - F.col("p_negative")), F.lit(1e-15))
    hits = F.count_if(negative & called)
    rows = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(negative).alias("n_negative"), (-F.avg(F.log(given))).alias("log_loss"),
        F.avg((negative == called).cast("double")).alias("accuracy"),
        F.try_divide(hits, F.count_if(called)).cast("double").alias("precision"),
        F.try_divide(hits, F.count_if(negative)).cast("double").alias("recall"))
    squared = beta * beta
    return rows.withColumn("f_beta", F.try_divide((1 + squared) * F.col("precision") * F.col("recall"),
                                                  squared * F.col("precision") + F.col("recall")))


def classifier_metrics(spark: SparkSession, tables: str, beta: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Write and return the stored sentiment model's metrics on the valid reviews of each split."""
    labels = valid_reviews(spark, tables).select("review_id", "is_positive", tx.split_of("review_id").alias("split"))
    scored = score_reviews(spark, tables).join(labels, "review_id")
    return materialize(negative_class_metrics(scored, beta), f"{out_dir or run_dir(spark, 'classifier_metrics')}/metrics")


def score_features(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add p_negative, the model's probability of a negative review."""
    vec = features.withColumn("fv", array_to_vector("features"))
    out = model.transform(vec)
    return out.withColumn("p_negative", vector_to_array("probability")[1]).drop("fv", "rawPrediction",
                                                                                "probability", "prediction")


def training_rows(features: DataFrame, rows_a_task: int = TRAIN_ROWS_A_TASK) -> DataFrame:
    """(label, fv) of the train rows, dealt evenly to as many partitions as they need.

    Stored features compress so well that a scan puts very many of them into one
    partition.  Most of a review's values are 0, so its vector is kept sparse.
    """
    train = features.where(F.col("split") == "train").select("label", array_to_vector("features").alias("_dense"))
    sparse = VectorAssembler(inputCols=["_dense"], outputCol="fv").transform(train).select("label", "fv")
    tasks = max(features.sparkSession.sparkContext.defaultParallelism, -(-features.count() // rows_a_task))
    return sparse.repartition(tasks)


def train_sentiment(spark: SparkSession, tables: str, out_dir: str, reg_grid=(0.0, 0.01, 0.1)):
    """Fit logistic regression on train rows for each regularisation in the grid,
    keep the one with the best validation accuracy, and save it.

    Returns (features, model, path of the saved model).
    """
    features = build_review_features(spark, tables, f"{out_dir}/features")
    features.write.parquet(f"{out_dir}/feature_rows")
    features = spark.read.parquet(f"{out_dir}/feature_rows")
    train = training_rows(features).cache()
    best = None
    for reg in reg_grid:
        model = LogisticRegression(featuresCol="fv", labelCol="label", regParam=reg, maxIter=50).fit(train)
        acc = (split_metrics(score_features(model, features.where(F.col("split") == "validation")))
               .first())
        acc = acc["accuracy"] if acc is not None else 0.0
        if best is None or acc > best[0]:
            best = (acc, reg, model)
    train.unpersist()
    model_path = f"{out_dir}/model"
    best[2].save(model_path)
    return features, LogisticRegressionModel.load(model_path), model_path


def review_sentiment_training(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The whole sentiment job; returns accuracy, precision and recall per split.

    Without ``out_dir`` the trained model becomes a new version in the model store.
    """
    stored = out_dir is None
    out_dir = out_dir or models.new_version(spark, "sentiment", tables)
    features, model, _ = train_sentiment(spark, tables, out_dir)
    metrics = split_metrics(score_features(model, features))
    metrics.write.parquet(f"{out_dir}/metrics")
    if stored:
        models.mark_complete(spark, out_dir)
    return spark.read.parquet(f"{out_dir}/metrics")


def sentiment_model_dir(spark: SparkSession, tables: str) -> str:
    """The newest stored sentiment model for ``tables``; one is trained if none exists."""
    path = models.latest_version(spark, "sentiment", tables)
    if path is None:
        review_sentiment_training(spark, tables)
        path = models.latest_version(spark, "sentiment", tables)
    return path


def score_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """(review_id, p_negative, is_negative) for every valid review, with the stored model."""
    featurizer, model = load_sentiment(spark, sentiment_model_dir(spark, tables))
    rows = with_review_terms(valid_reviews(spark, tables))
    return score_features(model, featurizer.transform(rows)).select(
        "review_id", "p_negative", (F.col("p_negative") >= 0.5).alias("is_negative"))


def load_sentiment(spark: SparkSession, out_dir: str) -> tuple[ReviewFeaturizer, LogisticRegressionModel]:
    """The featurizer and classifier saved by :func:`train_sentiment` under ``out_dir``."""
    return (ReviewFeaturizer.load(spark, f"{out_dir}/features/fitted"),
            LogisticRegressionModel.load(f"{out_dir}/model"))


def assign_negative_reviews(spark: SparkSession, tables: str, agents: int = 20, out_dir: str | None = None) -> DataFrame:
    """Find the negative ones among all current reviews, labelled or not, and deal them out to customer service agents.

    Writes and returns (review_id, product_id, p_negative, agent).  Agents are
    numbered from 0, and their shares differ by one review at most.
    """
    out_dir = out_dir or run_dir(spark, "assigned_reviews")
    featurizer, model = load_sentiment(spark, sentiment_model_dir(spark, tables))
    current = clean_current_reviews(read_table(spark, tables, "reviews"))
    scored = score_features(model, featurizer.transform(with_review_terms(current)))
    negative = materialize(scored.where(F.col("p_negative") >= 0.5).select("review_id", "p_negative"), f"{out_dir}/negative")
    numbered = sequential_index(negative, ["review_id"], "place").join(current.select("review_id", "product_id"), "review_id")
    return materialize(numbered.select("review_id", "product_id", "p_negative", (F.col("place") % agents).cast("int").alias("agent")),
                       f"{out_dir}/assignments")


# -- reference SQL (DuckDB) for tests: the same results stated as queries ----------

# Raw rows per non-null label value.
LABEL_COUNTS_SQL = """
SELECT is_positive, COUNT(*)::BIGINT AS n_rows
FROM reviews WHERE is_positive IS NOT NULL GROUP BY is_positive
"""

# Seeded MD5 bucket split of every distinct review id.
SPLIT_SQL = """
SELECT review_id,
       CASE WHEN b < 80 THEN 'train' WHEN b < 90 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT DISTINCT review_id,
             (('0x' || substr(md5('324:' || review_id::VARCHAR), 1, 8))::UBIGINT % 100) AS b
      FROM reviews)
"""

# Valid current reviews per product and their negative share.
NEGATIVE_SHARE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC) AS rn
                 FROM reviews) WHERE rn = 1)
SELECT product_id, COUNT(*)::BIGINT AS n_reviews, COUNT_IF(is_positive = 0)::BIGINT AS n_negative,
       COUNT_IF(is_positive = 0) / COUNT(*) AS negative_share
FROM cur WHERE is_positive IN (0, 1) GROUP BY product_id
"""

# Current versions with valid labels, NaN votes as null.
INGEST_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC) AS rn
                 FROM reviews) WHERE rn = 1)
SELECT review_id, product_id, review_text, summary, verified, review_time,
       CASE WHEN isnan(log_votes) THEN NULL ELSE log_votes END AS log_votes, is_positive, received_at
FROM cur WHERE is_positive IN (0, 1)
"""

# Rows, type and missing values (null, or NaN for doubles) of each raw column.
PROFILE_SQL = """
SELECT 'review_id' AS column_name, 'bigint' AS spark_type, COUNT(*)::BIGINT AS n_rows,
       COUNT_IF(review_id IS NULL)::BIGINT AS n_null FROM reviews
UNION ALL SELECT 'product_id', 'bigint', COUNT(*), COUNT_IF(product_id IS NULL) FROM reviews
UNION ALL SELECT 'review_text', 'string', COUNT(*), COUNT_IF(review_text IS NULL) FROM reviews
UNION ALL SELECT 'summary', 'string', COUNT(*), COUNT_IF(summary IS NULL) FROM reviews
UNION ALL SELECT 'verified', 'boolean', COUNT(*), COUNT_IF(verified IS NULL) FROM reviews
UNION ALL SELECT 'review_time', 'bigint', COUNT(*), COUNT_IF(review_time IS NULL) FROM reviews
UNION ALL SELECT 'log_votes', 'double', COUNT(*), COUNT_IF(log_votes IS NULL OR isnan(log_votes)) FROM reviews
UNION ALL SELECT 'is_positive', 'int', COUNT(*), COUNT_IF(is_positive IS NULL) FROM reviews
UNION ALL SELECT 'received_at', 'timestamp', COUNT(*), COUNT_IF(received_at IS NULL) FROM reviews
"""
