"""Connected components of a graph given as a table of links.

Every round links each node's neighbours to the smallest node it can see
(first the larger neighbours, then the smaller ones) until only stars remain,
each around the smallest node of its component. Minima are aggregated before
the shuffle and hubs meet their links in an ordinary join, which adaptive
execution splits, so a node with very many links doesn't end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import stored


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
            .select("col.*").where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; ``edges`` has two bigint columns of linked nodes.

    A component is named by its smallest node. Nodes without links, null ends
    and links of a node to itself give no row.
    """
    left, right = edges.columns
    edges = stored(edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                   .where("a <> b").distinct())
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = mark
        edges = stored(_link_smaller(_link_larger(edges)))
