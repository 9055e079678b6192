"""Connected components of a graph given as a table of links.

The links are rewritten in rounds until they form stars.  In a round, each node
first sends its larger neighbours to its smallest neighbour, and then all its
smaller ones.  Both steps keep what is connected connected, and the number of
rounds grows with the logarithm of the longest chain.  The smallest neighbour
is an aggregate with partial results on every task, and the join with it has
one row for each node on one side, so that a node with very many links is split
like any skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize_observed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached.  Links with a null
    end are ignored; a node linked only with itself is its own component.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    sums = {"links": F.count("*"), "mark": F.bit_xor(F.xxhash64("a", "b"))}
    stars, seen = materialize_observed(stars, "components", **sums)
    while True:
        both = stars.union(stars.select("b", "a"))
        large = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Now every link leads from a larger to a smaller node.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("link")).select("link.*")
        before = seen
        stars, seen = materialize_observed(small.where("a <> b").distinct(), "components", **sums)
        if seen == before:
            break
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres).union(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))
