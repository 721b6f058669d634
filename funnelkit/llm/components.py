"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node of its neighbourhood.

    With ``larger``, a node passes on its larger neighbours only; without, it
    passes on itself and its smaller neighbours.  Alternating both turns every
    component into a star around its smallest node.
    """
    both = links.select("a", "b").union(links.select("b", "a")) if larger else links.select("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is its smallest node.

    Nodes without a link to another node are left out, as are links with a
    null end.  Each step is written to the shared folder, so the plan does not
    grow; the number of steps grows with the logarithm of the longest chain.
    """
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = None
    while True:
        links = stored(_stars(_stars(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        mark = now
