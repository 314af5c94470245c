"""Connected components by alternating large-star and small-star rounds
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

Each round is a partial aggregation (the smallest neighbour of every node)
and a join back to the edges.  The aggregate is stored before it is joined:
Spark splits a hub node's rows among tasks only when both sides of the join
are plain shuffles, not when one keeps the layout of an aggregation.  Rounds repeat until a large-star round changes no edge;
the number of rounds grows with the logarithm of the component size, not with
its diameter.  Edges are checkpointed every round to keep the lineage short.

Items linked through a shared attribute (emails sharing a serial number) are
first turned into a star per attribute value — every item points to the
smallest item carrying that value — so no group ever emits all its pairs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import reliable_checkpoint

log = logging.getLogger(__name__)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node connects its larger neighbours to its smallest neighbour
    (itself included)."""
    nb = _both_ways(edges)
    m = reliable_checkpoint(nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return (nb.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node connects itself and its smaller neighbours to the smallest
    of them."""
    nb = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = reliable_checkpoint(nb.groupBy("u").agg(F.min("v").alias("m")))
    linked = nb.join(m, "u")
    moved = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge, ``component`` being the
    smallest node of its connected component."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    e = reliable_checkpoint(e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                            .distinct())
    rounds = 0
    while True:
        rounds += 1
        large = reliable_checkpoint(_large_star(e))
        small = reliable_checkpoint(_small_star(large))
        log.info("component round %d", rounds)
        if _same_edges(small, e):
            break
        e = small
    # Converged edges form stars around each component's smallest node.
    stars = _both_ways(e)
    return (stars.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
            .withColumnRenamed("u", "node"))


def bipartite_components(pairs: DataFrame, item: str, attr: str,
                         nodes: DataFrame | None = None) -> DataFrame:
    """``(item, component)`` where ``component`` is the smallest item of the
    item's component; items are linked when they share an attribute value.
    ``nodes`` (one ``item`` column) adds items without links."""
    links = pairs.select(item, attr).where(F.col(item).isNotNull() & F.col(attr).isNotNull()).distinct()
    links = reliable_checkpoint(links)
    heads = reliable_checkpoint(links.groupBy(attr).agg(F.min(item).alias("_head")))
    edges = (links.join(heads, attr).where(F.col(item) != F.col("_head"))
             .select(F.col(item).alias("src"), F.col("_head").alias("dst")))
    comp = connected_components(edges)
    items = links.select(item) if nodes is None else nodes.select(item).unionByName(links.select(item))
    return (items.distinct().join(comp.withColumnRenamed("node", item), item, "left")
            .select(item, F.coalesce("component", F.col(item)).alias("component")))
