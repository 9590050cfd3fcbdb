"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.sinks.scratch import checkpoint_root


def _toward_least(edges: DataFrame, keep_node: bool) -> DataFrame:
    """Each row (a, b) becomes (b, m), where m is the least node next to a, or a itself."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    moved = edges.join(least, "a")
    if keep_node:
        # Small star: edges point down; a's smaller neighbours and a itself move to the least.
        moved = moved.select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("m").alias("b"))
    else:
        # Large star: a's larger neighbours move to the least.
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b), both long, with the least node it is connected to.

    Returns one row (node, component) per node that has an edge to another node. Rounds of large
    stars and small stars turn each component into a star around its least node; the number of
    rounds grows with the logarithm of a component's size. Each round works on a checkpoint of the
    previous one, so a lost executor costs one round at most. Null nodes and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        mark = seen
        both = now.union(now.select("b", "a"))
        now = _toward_least(_toward_least(both, keep_node=False), keep_node=True).checkpoint()
