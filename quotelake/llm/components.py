"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import stored


def _starred(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them (or the node itself).

    With ``larger_only`` the neighbours above the node move, else those below it.
    """
    if larger_only:
        seen = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        seen = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = seen.join(least, "node")
    moved = moved.filter("other > node") if larger_only else moved.union(least.select("node", F.col("node"), "least").toDF("node", "other", "least"))
    return moved.filter("other != least").select(F.col("least").alias("a"), F.col("other").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """doc and component (the smallest node reachable) of each node in ``links`` (a, b).

    Alternates two steps that hang nodes on smaller neighbours until each
    component is a star around its smallest node; every round is stored, and only
    a count and a checksum reach the driver.
    """
    edges = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        # A star forest: no node hangs on one node and holds another, or hangs on two.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("b").alias("doc"), F.col("a").alias("component"))
        state = now
        edges = stored(_starred(_starred(edges, True), False), "links")
