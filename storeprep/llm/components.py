"""Connected components of a graph given as links, for graphs of any size.

Large-star and small-star steps in turn: every node links its larger neighbours, then itself and its
smaller neighbours, to the smallest node it sees. Chains shorten by halves, so a few rounds suffice,
and no step gathers the neighbours of a node. Each round is written to the session's shared
checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; root is the smallest node of its component."""
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select("b", "m").union(least.select("a", "m"))
        links = small.toDF("a", "b").where("a <> b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node").transform(_with_roots)
        before = now


def _with_roots(found: DataFrame) -> DataFrame:
    return found.union(found.select("root", "root").distinct())
