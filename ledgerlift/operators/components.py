"""Connected components of a link table, for merges that are transitive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every linked node but the lowest of each component.

    The component is the lowest node that can be reached. Each round first links
    every node's higher neighbours to its lowest neighbour, then every node's lower
    neighbours to the lowest of them. Chains shrink by a factor per round, so a
    chain of a thousand nodes needs about a dozen rounds, and the loop ends when a
    round leaves the links as they were. Minima are combined map-side and a hub's
    links stay a join that adaptive execution can split. Every round is
    checkpointed, so a lost executor costs one round. NULL nodes link nothing.
    """
    links = (edges.filter(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")))
    links = links.distinct().checkpoint(eager=True)
    before = _state(links)
    while before[0]:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        lowest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        raised = (both.join(lowest, "u").filter("v > u")
                  .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        roots = raised.groupBy("hi").agg(F.min("lo").alias("m"))
        links = (raised.join(roots, "hi")
                 .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))))
                         .alias("e"))
                 .select("e.hi", "e.lo").filter("hi != lo").distinct().checkpoint(eager=True))
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
