"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.session import materialize, run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (src, dst) with its component.

    Returns (node, label), one row per node that has an edge to another node;
    the label is the smallest node reachable.  Each round points every
    node's neighbours at the smallest node around it (alternating stars), so
    the number of rounds grows with the logarithm of the component size.  A
    round is written to the shared folder, which cuts the lineage, and no node
    list is ever gathered in one place: only minima are aggregated.
    Self-loops, repeated edges and nulls are ignored.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    pairs = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .where("src != dst").distinct())
    pairs = materialize(pairs, f"{folder}/0")
    mark, turn = None, 0
    while True:
        turn += 1
        # Large star: neighbours above a node point at the smallest node around it.
        both = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = (both.join(low, "src").where("dst > src")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        # Small star: a node and its neighbours below it point at the smallest of them.
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (large.join(low, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .union(low.select("src", F.col("low").alias("dst"))).where("src != dst").distinct())
        pairs = materialize(small, f"{folder}/{turn}")
        seen = pairs.agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
        if mark == (seen["n"], seen["h"]):
            break
        mark = (seen["n"], seen["h"])
    roots = pairs.select(F.col("dst").alias("node")).distinct().withColumn("label", F.col("node"))
    return pairs.select(F.col("src").alias("node"), F.col("dst").alias("label")).union(roots)
