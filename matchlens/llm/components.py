"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.staging import staged

#: A node in more than this share of all links is hot. There can be no more than twice its inverse of them.
HOT_SHARE = 1 / 4096


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``edges`` has integer columns ``a`` and ``b`` in any direction; repeated edges and loops
    are allowed, rows with a NULL end are ignored. Nodes appear if they have an edge to
    another node. Each round first links every node's larger neighbours, then its smaller
    ones, to the smallest node around it (the alternating star method). The number of
    rounds grows with the logarithm of the graph's longest path, and no hot node's
    neighbours are ever gathered in one place.
    """
    spark = edges.sparkSession
    links = staged(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .distinct(), "components")
    size = _size(links)
    while True:
        larger = staged(spark, _link_larger(links, size[0]), "components")
        links = staged(spark, _link_smaller(larger, size[0]), "components")
        before, size = size, _size(links)
        if size == before:
            return links


def _size(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.hash("node", "component").cast("decimal(38,0)"))).first())


def _link_larger(links: DataFrame, n_links: int) -> DataFrame:
    """Points each node's larger neighbours at the smallest of the node and all its neighbours."""
    both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    return (_with_lowest(both, _lowest(both), n_links).where("component > node")
            .select(F.col("component").alias("node"), F.least("node", "lowest").alias("component")).distinct())


def _link_smaller(links: DataFrame, n_links: int) -> DataFrame:
    """Points each node, and its smaller neighbours, at the smallest of them."""
    lowest = _lowest(links)
    others = (_with_lowest(links, lowest, n_links).where("component > lowest")
              .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
    return others.unionByName(lowest.select("node", F.col("lowest").alias("component"))).distinct()


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("component").alias("lowest"), F.count("*").alias("n"))


def _with_lowest(links: DataFrame, lowest: DataFrame, n_links: int) -> DataFrame:
    """Adds each node's ``lowest``. Links of hot nodes, whose number is bounded, stay where they are."""
    hot = F.broadcast(lowest.where(F.col("n") > n_links * HOT_SHARE).select("node", "lowest"))
    others = links.join(hot, "node", "left_anti").join(lowest.select("node", "lowest"), "node")
    return links.join(hot, "node").unionByName(others)
