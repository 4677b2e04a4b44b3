"""Connected components of a link table, as a series of joins and aggregates.

Alternates the "large star" and "small star" steps of Kiveris et al. (Connected Components
in MapReduce and Beyond, 2014): every node links its neighbours to the smallest node it
knows, until each component is a star around its smallest node. The rounds grow with the
logarithm of a component's width, and no node's neighbours are ever gathered in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpwise.llm.rows import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node next to it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of one ordered type).

    ``component`` is the smallest node that the links reach. Links with a null end and
    links of a node to itself say nothing and are left out; so a node that has only
    such links is not in the result. No links give an empty result.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = cut_lineage(links.where(a != b)
                        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .distinct())
    mark = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
                          F.countDistinct("low")).first()
        if tuple(found) == mark or not found[0]:
            break
        mark = tuple(found)
        edges = cut_lineage(_small_star(_large_star(edges)))
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())
