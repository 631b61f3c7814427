"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progress_analytics.plans.checkpoints import write_through


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select(F.col("b"), F.col("a")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = both.where(F.col("b") > F.col("a")).join(smallest, "a")
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _point_down(links: DataFrame) -> DataFrame:
    """Links each node's smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where(F.col("b") > F.col("low"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter, links with a null are ignored.  Each
    pass replaces links by links to smaller nodes until every node points at
    its component's smallest one, which takes a number of passes that grows
    with the logarithm of the longest chain.  Minima are combined before they
    are shuffled, so a node with very many links stays cheap.  Every pass is
    written to the shared checkpoint folder, which also cuts the plan.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = write_through(
        links.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(high.alias("a"), low.alias("b"))
        .distinct()
    )

    def state(frame: DataFrame) -> tuple:
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        return tuple(frame.agg(F.count("*"), mark).first())

    before = state(links)
    while before[0]:
        links = write_through(_point_down(_point_to_smallest(links)))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
