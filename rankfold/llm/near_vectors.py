"""Near-duplicate vectors: cosine links within equal labels, found by searching graphs of shards."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.components import connected_components
from rankfold.llm.vector_graph import VectorGraph
from rankfold.session import materialize, new_run_dir


def near_vector_components(vectors: DataFrame, least: float = 0.93, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label",
                           shard_rows: int = 8192) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``least`` or more.

    Returns ``vec_id, n_links, component_id, kept``: how many other vectors are linked directly,
    the smallest id reachable by links, and whether that is the vector itself.

    Equal vectors are searched once and counted as often as they occur. The others are dealt into
    shards of about ``shard_rows``; a navigable small-world graph is built per shard, and the
    vectors of every shard of a label search the graphs of all of them. Beams widen until an audit
    against the whole shard finds 99 % of the partners, so links may be missed but never invented:
    cosines are computed in double precision.

    Vectors that are null or zero, or hold null or non-finite numbers, and rows with a null label
    link with nothing; so do vectors of different lengths. An empty table gives an empty result,
    and columns besides the three are not read.
    """
    spark = vectors.sparkSession
    numbers = F.col(vector).cast("array<double>")
    square = F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x * x)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          numbers.alias("v"), F.xxhash64(numbers).alias("hash"), F.size(numbers).alias("dim"),
                          ((square > 0) & (square < float("inf"))).alias("valid"))
    same = ["label", "dim", "hash"]
    usable = rows.where("valid and label is not null and vec_id is not null")
    distinct = materialize(usable.groupBy(*same).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("v").alias("v")),
        new_run_dir(spark, "distinct-vectors"))
    shards = distinct.groupBy("label", "dim").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first")
        v = np.stack(rows["v"].to_numpy()).astype(np.float64)
        v /= np.abs(v).max(axis=1, keepdims=True)  # squares of tiny numbers would vanish
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        graph = pickle.dumps((rows["first"].to_numpy(), rows["copies"].to_numpy(), VectorGraph(v)))
        return rows.iloc[:1][["label", "dim", "shard"]].assign(graph=graph)

    kind = dict(rows.dtypes)["label"]
    graphs = materialize(distinct.join(shards, ["label", "dim"]).withColumn(
        "shard", F.pmod(F.xxhash64("first"), F.col("shards")).cast("int")
    ).groupBy("label", "dim", "shard").applyInPandas(
        build, f"label {kind}, dim int, shard int, graph binary"), new_run_dir(spark, "vector-graphs"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, _, asking = pickle.loads(rows["asking"].iloc[0])
        others, copies, graph = pickle.loads(rows["graph"].iloc[0])
        n_links, group = graph.link(asking.vectors, least, copies, own=rows["shard"].iloc[0] == rows["from"].iloc[0])
        every = np.concatenate([ids, others])
        smallest = np.full(len(every), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, every)
        return pd.DataFrame({"a": every, "b": smallest[group],
                             "n_links": np.concatenate([n_links, np.zeros(len(others), np.int64)])})

    asking = graphs.select("label", "dim", F.col("shard").alias("from"), F.col("graph").alias("asking"))
    found = materialize(graphs.join(asking, ["label", "dim"]).groupBy("label", "dim", "shard", "from").applyInPandas(
        search, "a long, b long, n_links long"), new_run_dir(spark, "vector-links"))
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    classes = distinct.select(*same, "first").join(counts, "first").join(components, "first", "left").select(
        *same, "n_links", F.coalesce("component", "first").alias("component"))
    linked = rows.where("valid and label is not null and vec_id is not null").join(classes, same).select(
        "vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where("not coalesce(valid, false) or label is null or vec_id is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
