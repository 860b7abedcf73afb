"""Connected components: of a few rows in memory, and of any number of links in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.session import materialize, new_run_dir


def join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest row of its group) after linking the rows ``a`` with ``b``."""
    while True:
        left, right = label[a], label[b]
        open_links = left != right
        if not open_links.any():
            return label
        a, b = a[open_links], b[open_links]
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``) but the components' first.

    The component is its smallest node. Links are turned towards smaller nodes in rounds, first
    from each node's larger and then from its smaller neighbours, until every node points straight
    at the smallest one. A round is two joins on a node with its smallest neighbour, so no task
    holds all neighbours of a node; its links are written to the shared checkpoint folder.
    """
    spark = links.sparkSession

    def store(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.distinct(), new_run_dir(spark, "components"))

    down = store(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        tops = down.groupBy("u").agg(F.count("*").alias("n"), F.min("v").alias("v"))
        bent = tops.where("n > 1").select("u").unionAll(
            down.select("v").join(down.select(F.col("u").alias("v")), "v", "left_semi"))
        if bent.isEmpty():
            return down.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = down.unionAll(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        down = store(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        down = store(down.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionAll(least.select("u", "m")))
