"""Load reviews month by month into a keyed table, and report what each load changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.plans import reviews as rv
from corpusflow.sources.keyed import KeyedTable
from corpusflow.sources.tables import SCHEMAS, read_table


def review_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of current reviews at ``path``; those with an invalid label keep the ``reason`` and are filtered on reading."""
    schema = spark.createDataFrame([], SCHEMAS["reviews"]).withColumn("reason", F.lit(None).cast("string")).schema
    return KeyedTable(spark, path, schema, "review_id", "received_at")


def stage_months(spark: SparkSession, tables: str, folder: str) -> list:
    """Write all deliveries to ``folder`` by month of arrival (UTC), and return the months, oldest first."""
    utc = F.to_utc_timestamp("received_at", F.current_timezone())
    (read_table(spark, tables, "reviews").withColumn("month", F.trunc(utc, "month"))
     .write.partitionBy("month").parquet(folder))
    return [row[0] for row in spark.read.parquet(folder).select("month").distinct().orderBy("month").collect()]


def month_batch(spark: SparkSession, folder: str, month) -> DataFrame:
    """The newest delivery in ``month`` of each review, with the reason if its label is invalid."""
    deliveries = spark.read.parquet(folder).where(F.col("month") == F.lit(month)).drop("month")
    return rv.clean_current_reviews(deliveries)


def version_report(table: KeyedTable) -> DataFrame:
    """One row per version: its valid reviews, and those added, replaced and removed since the version before.

    The table's sources must be the months it was loaded by.
    """
    loads = table.versions().select("version", F.col("source").cast("date").alias("batch_month"))
    numbers = [row[0] for row in loads.select("version").orderBy("version").collect()]  # one for each month
    if not numbers:
        numbers_read = [table.read().withColumn("version", F.lit(0))]
    else:
        numbers_read = [table.read(number).withColumn("version", F.lit(number)) for number in numbers]
    states = reduce(DataFrame.unionByName, numbers_read).where(F.col("reason").isNull()).select(
        "version", "review_id", "received_at", "is_positive")
    by_review = Window.partitionBy("review_id").orderBy("version")
    known = F.coalesce(F.lag("version").over(by_review) == F.col("version") - 1, F.lit(False))
    stays = F.coalesce(F.lead("version").over(by_review) == F.col("version") + 1, F.lit(False))
    changed = F.lag("received_at").over(by_review) != F.col("received_at")
    marked = states.select("version", "is_positive", known.alias("known"), (known & changed).alias("replaced"), stays.alias("stays"))
    own = marked.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("is_positive") == 0).alias("n_negative"),
        F.count_if(~F.col("known")).alias("n_added"), F.count_if("replaced").alias("n_replaced"))
    gone = marked.groupBy((F.col("version") + 1).alias("version")).agg(F.count_if(~F.col("stays")).alias("n_removed"))
    return loads.join(own, "version", "left").join(gone, "version", "left").na.fill(0).select(
        "version", "batch_month", "n_reviews", "n_negative", "n_added", "n_replaced", "n_removed")
