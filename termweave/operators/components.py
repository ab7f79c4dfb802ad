"""Connected components of a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) from links ``a``, ``b`` of longs.

    Each round points a node's larger neighbours, then its smaller ones, at the
    smallest node among them, until every component is a star around its smallest
    node.  The number of rounds grows with the logarithm of a component's size.
    Needs a checkpoint folder.  Nodes without links are absent.
    """
    def smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
        least = edges.groupBy(F.col(node).alias("hub")).agg(F.least(F.min(other), F.min(node)).alias("least"))
        return edges.join(least, F.col(node) == F.col("hub"))

    def pairs(edges: DataFrame, *kinds: tuple[str, str]) -> DataFrame:
        return edges.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in kinds))))

    def unsettled(edges: DataFrame) -> bool:
        """Whether a node has two smaller neighbours, or neighbours on both sides."""
        ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                             F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
        counted = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return counted.agg(F.bool_or(F.expr("up > 1 or up = 1 and down = 1"))).first()[0] or False

    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while unsettled(edges):
        large = smallest(pairs(edges, ("a", "b"), ("b", "a")), "a", "b").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        edges = (pairs(smallest(large, "a", "b"), ("b", "least"), ("a", "least"))
                 .where("a <> b").distinct().checkpoint())
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
