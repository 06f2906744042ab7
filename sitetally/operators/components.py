"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.sinks.tables import saved


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % 1_000_000_007)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b): the smallest node it reaches.

    Each step hangs nodes on smaller neighbours until every component is a star around its smallest
    node, which takes about as many steps as the logarithm of the longest chain. Steps only join and
    aggregate link rows, so no component meets in one task. Self-links and repeated links are harmless.
    """
    pairs = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node > to").distinct())
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        large = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(smallest, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        pairs = saved(small.unionByName(smallest.withColumnRenamed("least", "to")).distinct())
        after = _state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select("to").distinct()
    return pairs.unionByName(roots.select(F.col("to").alias("node"), "to")).withColumnRenamed("to", "component")
