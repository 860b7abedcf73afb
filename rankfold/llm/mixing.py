"""Mixing sources to target weights by repeating or leaving out whole documents at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.words import bind
from rankfold.session import materialize, new_run_dir

# exp(-rate) must stay far from underflow, so larger rates are drawn as a sum of equal parts.
MAX_RATE_PER_DRAW = 64.0


def uniform(seed: int, *keys: Column) -> Column:
    """A value in [0, 1) that depends only on the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def poisson_table(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... far enough for any double."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 24).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"),
                        F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + p)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["sums"])


def source_rates(docs: DataFrame, weights: DataFrame | None = None, source: str = "source",
                 text: str = "text", temperature: float = 0.7) -> DataFrame:
    """How often a document of each source should appear on average: ``(_source, rate)``.

    Sizes are characters over the whole table, with one more per document so that empty texts
    count. ``weights`` has columns ``source`` and ``weight``; sources it does not name, or with a
    null or negative weight, get weight 0. Without ``weights`` the weight is the size to the power
    ``temperature``, which lifts small sources. The mixed table has the size of the input.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.length(F.coalesce(F.col(text), F.lit(""))).cast("double") + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("_given")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").select(
            "_source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    stored = materialize(weighted, new_run_dir(spark, "source-weights"))
    total = stored.agg(F.sum("size"), F.sum("weight")).first()
    if not total[1]:
        return stored.select("_source", F.lit(0.0).alias("rate"))
    return stored.select(
        "_source", (F.col("weight") / total[1] * total[0] / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id",
                source: str = "source", text: str = "text", seed: int = 42,
                temperature: float = 0.7) -> DataFrame:
    """Repeat every document a Poisson number of times so that sources meet their weights.

    The number of copies is the inverse of the Poisson distribution with the source's mean rate at
    a value hashed from the seed and ``key``, so it does not depend on partitions or retries. The
    result has the columns of ``docs`` plus ``copy`` (from 1) and ``mean_copies`` (replacing
    columns of these names), in an order that is random over the whole table.

    Rows with equal keys get equal numbers of copies; null keys count as one key, and a null source
    is a source of its own. An empty table gives an empty result.
    """
    own = [c for c in docs.columns if c not in ("copy", "mean_copies")]
    rates = source_rates(docs, weights, source, text, temperature)
    parts = F.greatest(F.ceil(F.col("rate") / MAX_RATE_PER_DRAW), F.lit(1)).cast("int")
    tables = rates.select("_source", "rate", parts.alias("_parts"),
                          bind(F.col("rate") / parts, poisson_table).alias("_sums"))
    joined = docs.select(*own).join(tables, F.col(source).eqNullSafe(F.col("_source")))
    draws = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
        lambda n, k: n + bind(uniform(seed, F.col(key), k),
                              lambda u: F.size(F.filter("_sums", lambda c: c <= u))))
    copies = joined.withColumn("_copies", draws).where(F.col("_copies") > 0).select(
        *own, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"),
        F.col("rate").alias("mean_copies"))
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.col("copy"))
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
