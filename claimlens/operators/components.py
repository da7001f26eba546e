"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.common import materialize


def connected(links: DataFrame) -> DataFrame:
    """node and its component's smallest node, from links between columns a and b.

    Every node moves to its smallest neighbour, and on to that one's. Then the links between the places
    reached are all that is left to do, far fewer each time, until there are none.
    """
    left = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    found = None
    while found is None or not left.isEmpty():
        both = left.union(left.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("next"))
        onward = step.select(F.col("node").alias("next"), F.col("next").alias("place"))
        moved = materialize(step.join(onward, "next").select("node", "place"))
        if found is None:
            found = moved.select("node", F.col("place").alias("component"))
        else:
            later = moved.select(F.col("node").alias("component"), "place")
            found = materialize(found.join(later, "component", "left").select("node", F.coalesce("place", "component").alias("component")))
        ends = left.join(moved.withColumnsRenamed({"node": "a", "place": "x"}), "a").join(moved.withColumnsRenamed({"node": "b", "place": "y"}), "b")
        left = materialize(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return found
