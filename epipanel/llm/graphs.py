"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from epipanel.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b): the smallest node it can reach.

    Each round takes the smallest label among neighbours, then the label of
    that label, so the number of rounds grows with the logarithm of a chain.
    """
    ends = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(ends.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (ends.join(labels, ends["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("old"),
                         F.least("component", "near").alias("next")))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        labels = stored(lower.join(jump, "next").select(
            "node", F.least("next", "far").alias("component"),
            (F.least("next", "far") < F.col("old")).alias("changed")), "labels")
        if not labels.where("changed").limit(1).count():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
