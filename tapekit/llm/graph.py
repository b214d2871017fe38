"""Connected components of a large graph, as joins and aggregates.

Alternates two steps until nothing changes: every node points its larger
neighbours at its smallest neighbour (large star), then its smaller ones
(small star). The number of steps grows with the logarithm of the longest
chain. Each step is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapekit.functions.joins import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Relink neighbours of each node ``a`` to the smallest node it knows."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (long columns ``a`` and ``b``).

    ``root`` is the smallest node of the component; roots themselves and nodes
    without an edge are not listed.
    """
    spark = edges.sparkSession
    now = materialize(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a > b").distinct(), "links")
    state = None
    while True:
        # The same set of links twice in a row is a fixed point: stars around the roots.
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        now = materialize(spark, _star(_star(now, larger=True), larger=False), "links")
