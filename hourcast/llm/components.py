"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; a component is named by its smallest node.

    Large-star and small-star steps alternate until the links stop changing:
    each node's neighbours move to its smallest neighbour, which takes a
    logarithmic number of rounds even on long chains. Each round is written to
    shared storage. Links in both directions, repeated links and self-links
    are allowed; rows with a null end are ignored. An empty table has no
    components.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "components")
    state = _digest(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, keep_larger=True)
        edges = written(_to_smallest(large, keep_larger=False), "components")
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones only, or all) to its smallest neighbour.

    The join key of the smallest neighbours is recomputed, so both sides of
    the join are shuffled for it and adaptive execution can split a hub.
    """
    smallest = (edges.groupBy("a").agg(F.min("b").alias("b"))
                .select((F.col("a") + 0).alias("node"), F.least("a", "b").alias("root")))
    moved = edges.join(smallest, edges.a == smallest.node)
    if keep_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(smallest.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    return moved.where("a > b").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
