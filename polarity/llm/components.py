"""Connected components of a link table, computed on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it is joined with.

    Each step takes the smallest label among the neighbours and then the label's
    own label, so long chains shorten by half; both are kept by ``checkpoint()``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select(
        "id", F.least("id", "near").alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near")))
        closer = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        jumps = labels.select(F.col("id").alias("label"), F.col("component").alias("jump"))
        moved = closer.join(jumps, "label").select("id", "before", F.least("label", "jump").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where(F.col("before") != F.col("component")).isEmpty():
            return labels
