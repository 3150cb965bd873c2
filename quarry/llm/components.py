"""Connected components of a graph given as links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``; the result has one row per linked
    ``node`` with the ``root`` of its component, one of its nodes.

    In each round every node joins its smallest neighbour if that is smaller
    than itself, and the links are rewritten to what their ends joined; links
    that became loops go.  The graph shrinks until none is left, in about as
    many rounds as the logarithm of its size.  Nothing is collected: links and
    labels stay in tables, one pair per round.
    """
    edges = stored(links.where("a <> b").distinct(), "links")
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .select("node", F.col("node").alias("root")), "labels")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")).where("new < old")
        joined = stored(joined, "joined")
        labels = stored(
            labels.join(joined, labels.root == joined.old, "left")
            .select("node", F.coalesce("new", "root").alias("root")), "labels")
        for end in ("a", "b"):
            edges = edges.join(joined, edges[end] == joined.old, "left").drop("old").withColumn(
                end, F.coalesce("new", end)).drop("new")
        edges = stored(edges.where("a <> b").distinct(), "links")
    return labels
