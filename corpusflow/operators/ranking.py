"""Positions and top-k without funnelling a whole table through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def sequential_index(df: DataFrame, order_cols: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``order_cols``.

    ``order_cols`` must be unique.  The table is range-partitioned and sorted
    within partitions, each partition numbers its rows, and a prefix sum over
    the per-partition counts (one value per partition, so bounded) gives the
    offsets.  No global window moves every row into one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop("_mid", "_part", "_local", "_offset")


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    ``row_number`` with a ``<= k`` filter is planned as a window group limit,
    which keeps only k rows per group before the window sort.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (a total order), numbered 1..k.

    ``orderBy().limit()`` becomes a per-partition top-k merged in one task,
    which holds at most k rows per partition; numbering then runs on k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
