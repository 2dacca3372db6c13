"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_parent(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, two bigint columns; the
    component is the smallest node that can be reached.

    Every step rewires links towards smaller nodes, first from each node's larger
    neighbours, then from its smaller ones, so that chains halve and a component ends
    as a star around its smallest node: about log(n) steps.  Steps are aggregations
    with partial sums and joins against one row per node, so a node with very many
    links is split like any skewed key.  Each step is checkpointed.  Links of a node
    to itself and links with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = _to_parent(_to_smallest(links)).checkpoint()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
