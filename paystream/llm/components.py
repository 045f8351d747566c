"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id of ``a, b``: the smallest id reachable.

    Every id takes the smallest label among its own and its neighbours', then
    the label of that label, until nothing changes. The rounds grow with the
    logarithm of the longest path. Labels stay in tables; only the number of
    changed ids reaches the driver.
    """
    edges = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("c")).select(F.col("a").alias("id"), F.least("a", "c").alias("component")), "labels")
    while True:
        near = (edges.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        step = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("id").alias("at"), F.col("component").alias("to"))
        after = stored(step.join(jump, F.col("new") == F.col("at")).select("id", "old", F.least("new", "to").alias("component")), "labels")
        if after.where("component <> old").isEmpty():
            return after.select("id", "component")
        labels = after.select("id", "component")
