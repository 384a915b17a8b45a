"""Connected components of a link table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for each node of `links` that is linked to another one.

    The component is its smallest node. Each round links every node's larger
    neighbours to its smallest neighbour, then its smaller neighbours likewise
    (alternating large and small stars), until each component is a star around
    its smallest node. The number of rounds grows with the logarithm of a
    component's size, the number of links never grows, and each round is a
    written table, so a lost executor costs one round at most. A node with very
    many links only appears in map-side combined minimums and in joins that
    adaptive execution can split.

    Links with a null end and links of a node to itself are left out. An empty
    table gives an empty result.
    """
    links = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select("hi", "lo").distinct())
    links = cut_lineage(links)
    state = _state(links)
    while state[0]:
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            links.select("lo", "hi"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = (both.where(F.col("other") > F.col("node")).join(least, "node")
                 .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi")
        links = small.select("hi", F.col("least").alias("lo")).union(
            small.where(F.col("lo") != F.col("least")).select("lo", "least")).distinct()
        links = cut_lineage(links)
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct())
