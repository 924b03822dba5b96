"""Generic table profiling: shape, value counts, missing values, describe, first rows.

Each is one aggregation (partial aggregation map-side, then a small merge),
so profiling a very large table costs one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """(n_rows, n_columns) of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))


def value_counts(df: DataFrame, column: str, name: str = "n_rows") -> DataFrame:
    """(value, n_rows) for each non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, spark_type, n_rows, n_null) for every column; NaN counts as missing
    for floating columns, empty strings do not."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        missing = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).alias(f.name))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("spark_type"),
                 F.col(f.name).alias("n_null")) for f in fields]))
    return df.agg(*aggs).select(F.col("_rows").alias("n_rows"), stacked.alias("c")).select(
        "c.column_name", "c.spark_type", "n_rows", "c.n_null")


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max of a
    numeric column.  Exact quartiles use ``percentile``, whose state is a
    value-to-frequency map bounded by the number of distinct values."""
    c = F.col(column)
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.where(c.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"), q.alias("_q"), F.max(c).alias("max"),
    ).select("n_docs", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q75"), "max")


def first_n(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-k, merged in one task)."""
    return df.orderBy(*order).limit(n)
