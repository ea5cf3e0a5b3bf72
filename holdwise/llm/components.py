"""Connected components of links between documents or vectors, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links (a, b)``.

    In each step an id takes the smallest label among its neighbours, and then
    the label of that label, so that long chains shorten by doubling.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    moved = True
    while moved:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        best = labels.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("best"))
        above = labels.select(F.col("id").alias("at"), F.col("component").alias("root"))
        labels = saved(best.join(above, F.col("best") == F.col("at")).select(
            "id", F.col("root").alias("component"), (F.col("root") < F.col("component")).alias("moved")), "labels")
        moved = not labels.where("moved").isEmpty()
        labels = labels.drop("moved")
    return labels
