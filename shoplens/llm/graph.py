"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder, so that lost executors cost no rework."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``links`` (``a``, ``b``); a component is named by its smallest id.

    Each pass takes the smallest label among a node's neighbours and then the label of that label, so that the
    number of passes grows with the logarithm of a chain's length.
    """
    edges = settled(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = settled(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")))
    while True:
        near = edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lowered = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("via"), "component")
        heads = labels.select(F.col("id").alias("head"), F.col("component").alias("beyond"))
        moved = settled(lowered.join(heads, F.col("via") == F.col("head")).select("id", F.least("via", "beyond").alias("next"), "component"))
        labels = moved.select("id", F.col("next").alias("component"))
        if moved.filter(F.col("next") < F.col("component")).isEmpty():
            return labels
