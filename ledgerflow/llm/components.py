"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root


def _with_least(links: DataFrame) -> DataFrame:
    """Links with the smallest partner of their first end as ``least``; a busy end is combined before the join."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``; a component is named by its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) link nodes to the
    smallest one they know until only stars are left, in about
    log(nodes) rounds. No group of links is ever held together; each round is
    checkpointed, so a lost executor costs one round at most. Links to itself,
    repeated links and links with nulls change nothing.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_least(both).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = _with_least(large)
        links = (small.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
