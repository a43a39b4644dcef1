"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.session import shared_dir


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (u, v; any ordered type); the label is its component's smallest node.

    In each round a node takes the smallest label among its neighbours and then
    the label of that label, so labels travel twice as far every time. Rounds are
    checkpointed in the shared folder; the loop ends when no label changes.
    """
    shared_dir(links.sparkSession)
    both = links.select("u", "v").union(links.select("v", "u")).distinct().checkpoint()
    labels = both.groupBy(F.col("u").alias("node")).agg(F.least(F.first("u"), F.min("v")).alias("label")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("node", "v"), "v").groupBy(F.col("u").alias("node"))
                .agg(F.min("label").alias("near")))
        closer = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("label").alias("further"))
        moved = closer.join(further, "near", "left").select(
            "node", F.least("near", "further").alias("label"), (F.least("near", "further") != F.col("label")).alias("changed")).checkpoint()
        labels = moved.select("node", "label")
        if moved.filter("changed").isEmpty():
            return labels
