"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.store import kept


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of the edges ``a``, ``b``; nodes of one component share the root.

    In every round each node points to the neighbour that comes first in a random but fixed order,
    and the nodes pointed to carry on with the edges that remain between them.  A constant share of
    the nodes drops out per round, so long chains take few rounds as well.
    """
    left = kept(edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps = []
    while not left.isEmpty():
        round_ = F.lit(len(steps))
        both = left.union(left.select("b", "a")).toDF("node", "other")
        place = lambda c: F.struct(F.xxhash64(F.col(c), round_).alias("place"), F.col(c).alias("to"))
        first = both.groupBy("node").agg(F.least(F.min(place("other")), F.min(place("node")))["to"].alias("to"))
        step = kept(first, "step")
        steps.append(step)
        moved = left.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
        left = kept(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct(), "edges")
    if not steps:
        return left.toDF("node", "root")
    found = steps[-1].toDF("node", "root")
    for step in reversed(steps[:-1]):
        later = found.toDF("to", "root")
        found = step.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return found
