"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.operators.lineage import materialize


def _rewire(edges: DataFrame, upper_only: bool) -> DataFrame:
    """Connect every node's neighbours to the smallest node among them.

    With ``upper_only`` only larger neighbours move, otherwise only smaller
    ones do; each keeps the components, and in turn they flatten every
    component into a star around its smallest node.
    """
    if upper_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("root").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        moved = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; root is the smallest reachable.

    ``edges`` has two long columns, one row per link in either direction;
    repeated links, loops and null ends are allowed and add nothing.  The
    number of passes grows with the logarithm of the longest chain.  Each pass
    is written to shared storage, so neither a lost executor nor the plan's
    length matters, and a node with very many links only meets its
    pre-aggregated minimum.
    """
    a, b = edges.columns
    edges = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                        .distinct(), "edges")
    seen = None
    while True:
        edges = materialize(_rewire(_rewire(edges, True), False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
