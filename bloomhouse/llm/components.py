"""Connected components of a graph that is too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomhouse.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """The component of every node of `links` (a, b): node, component (its smallest node).

    Each round a node takes the smallest label among its neighbours, then the label of that label, so labels
    travel ever longer distances.  Only labels are shuffled, one row for a node; each round is written.
    """
    both = written(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        F.col("a") != F.col("b")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                     "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("at")).agg(
            F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("at")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = lower.select(F.col("node").alias("to"), F.col("component").alias("beyond"))
        moved = written(lower.join(jump, F.col("component") == F.col("to"), "left").select(
            "node", "before", F.least("component", F.coalesce("beyond", "component")).alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("before") != F.col("component")).isEmpty():
            return labels
