"""Connected components of a graph given as pairs, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import staged


#: Tasks that the edges of one node are dealt to; a large component hangs on one node.
SHARES = 8


def _with_least(edges: DataFrame) -> DataFrame:
    """Add ``m``: the smallest of u and its neighbours.

    The shares multiply the rows of the smaller side, which Spark doesn't foresee; the join is a shuffled one, so that
    they are never gathered for a broadcast.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    return edges.withColumn("share", F.pmod(F.hash("v"), F.lit(SHARES))).join(least.hint("merge"), ["u", "share"]).drop("share")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    near = _with_least(edges)
    return near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(near.select("u", F.col("m").alias("v")))


def connect(pairs: DataFrame) -> DataFrame:
    """id and component (smallest id reachable) of every id in ``pairs`` (a, b).

    Both steps keep the components and shorten paths to the smallest id; when they change nothing more,
    every node hangs on its component's smallest id.  Nodes that pair only with themselves are left out.
    """
    edges = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    edges, before = staged(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = staged(_small_star(_large_star(edges)).filter("u != v").distinct(), "components")
    roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
