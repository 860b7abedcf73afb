"""Turning raw rating events into the dense interaction table the ranker trains on.

Keys are compared exactly as stored: no trimming or case folding, and ``''`` is a key. Only rows with
a null user or movie key are dropped. Any rating value (null, zero, negative) and any type value is
still a positive interaction for the ranker, which learns from implicit feedback.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.ordering import latest_key
from rankfold.operators.indexing import Indexed, dense_index

RATING_COLUMNS = ("rating", "type", "rating_timestamp")


def require_columns(df: DataFrame, names) -> None:
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")


def select_ratings(df: DataFrame, user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """Project onto the five rating columns and drop rows with a null user or movie key."""
    require_columns(df, (user_col, item_col) + RATING_COLUMNS)
    return (df.select(user_col, item_col, *RATING_COLUMNS)
              .where(F.col(user_col).isNotNull() & F.col(item_col).isNotNull()))


def latest_ratings(selected: DataFrame, user_col: str = "user_id", item_col: str = "movie_id",
                   with_timestamp: bool = False) -> DataFrame:
    """One row per (user, movie): the newest rating; null times oldest, ties to the higher rating.

    Implemented as ``max`` of a (timestamp, rating) struct per pair, which Spark pre-aggregates
    before the shuffle, so repeated and re-rated pairs shrink map-side.
    """
    w = F.max(latest_key()).alias("_w")
    out = selected.groupBy(user_col, item_col).agg(w)
    cols = [F.col(user_col), F.col(item_col), F.col("_w.rating").alias("rating")]
    if with_timestamp:
        cols.append(F.col("_w.ts").alias("rating_timestamp"))
    return out.select(*cols)


def item_support(latest: DataFrame, item_col: str = "movie_id") -> DataFrame:
    """Distinct users per movie (``latest`` has one row per pair)."""
    return latest.groupBy(item_col).agg(F.count(F.lit(1)).alias("n_users"))


def supported_items(latest: DataFrame, threshold: int = 1, item_col: str = "movie_id") -> DataFrame:
    """Movies rated by strictly more than ``threshold`` distinct users: (movie, n_users)."""
    return item_support(latest, item_col).where(F.col("n_users") > F.lit(threshold))


def keep_supported(latest: DataFrame, supported: DataFrame, item_col: str = "movie_id") -> DataFrame:
    """Latest ratings of supported movies only; one pass, not repeated until stable."""
    kept = latest.join(supported.select(item_col), on=item_col, how="left_semi")
    return kept.select(*latest.columns)


def index_items(supported: DataFrame, item_col: str = "movie_id", path: str | None = None) -> Indexed:
    """Number supported movies 1..M in ascending key order (binary order for strings)."""
    return dense_index(supported.select(item_col), [item_col], "id", path)


def index_users(kept: DataFrame, user_col: str = "user_id", path: str | None = None) -> Indexed:
    """Number the users that keep at least one rating 1..U in ascending key order."""
    return dense_index(kept.select(user_col).distinct(), [user_col], "id", path)


def encode_interactions(kept: DataFrame, user_index: DataFrame, item_index: DataFrame,
                        user_col: str = "user_id", item_col: str = "movie_id",
                        keep_keys: bool = False) -> DataFrame:
    """Replace raw keys by dense numbers: (u, i, rating), optionally keeping the raw keys.

    Join strategy is left to adaptive execution: the index tables are written files with exact
    sizes, so a small one is broadcast, and a hot user or movie is split by the skew-join rule.
    """
    users = user_index.select(F.col(user_col), F.col("id").alias("u"))
    items = item_index.select(F.col(item_col), F.col("id").alias("i"))
    joined = kept.join(users, on=user_col).join(items, on=item_col)
    cols = ["u", "i"] + ([user_col, item_col] if keep_keys else []) + ["rating"]
    return joined.select(*cols)


def index_interactions(encoded: DataFrame, path: str | None = None) -> Indexed:
    """Number interactions e = 1..N in ascending (u, i) order, so they can be drawn by number."""
    idx = dense_index(encoded, ["u", "i"], "e", path)
    cols = ["e"] + [c for c in encoded.columns]
    return Indexed(idx.df.select(*cols), idx.count)


def eval_size(n_users: int, batch_size: int, scale: float = 100.0) -> int:
    """Evaluation bag size: floor(scale * sqrt(U)) rounded up to whole batches."""
    raw = int(math.floor(scale * math.sqrt(n_users)))
    return -(-raw // batch_size) * batch_size


def dataset_stats(interactions: DataFrame, batch_size: int = 1000) -> DataFrame:
    """One row: N, U, M of the prepared data and the evaluation bag size they imply."""
    agg = interactions.agg(F.count(F.lit(1)).alias("n_interactions"),
                           F.count_distinct("u").alias("n_users"),
                           F.count_distinct("i").alias("n_items"))
    raw = F.floor(F.lit(100.0) * F.sqrt(F.col("n_users").cast("double")))
    size = (F.ceil(raw / F.lit(float(batch_size))) * F.lit(batch_size)).cast("bigint")
    return agg.select("n_interactions", "n_users", "n_items", size.alias("eval_size"))


def user_item_sets(interactions: DataFrame) -> DataFrame:
    """Each user's seen movie numbers, sorted, with the user's degree.

    A user's set is bounded by the catalog size M, not by the number of events.
    """
    return (interactions.groupBy("u")
            .agg(F.sort_array(F.collect_set("i")).alias("items"))
            .select("u", "items", F.size("items").cast("bigint").alias("degree")))


def user_degrees(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))


def negative_acceptance(interactions: DataFrame, n_items: int | None = None) -> DataFrame:
    """Chance that a uniform (interaction, movie) draw is a valid triple: 1 - sum deg^2 / (N M)."""
    deg = user_degrees(interactions)
    totals = deg.agg(F.sum("degree").cast("bigint").alias("n_interactions"),
                     F.sum(F.col("degree") * F.col("degree")).cast("bigint").alias("sum_sq_degree"))
    if n_items is None:
        n_items = int(interactions.agg(F.count_distinct("i")).first()[0])
    totals = totals.withColumn("n_items", F.lit(n_items).cast("bigint"))
    denom = F.col("n_interactions").cast("double") * F.col("n_items").cast("double")
    acc = F.when(F.col("n_interactions") > 0,
                 F.lit(1.0) - F.col("sum_sq_degree").cast("double") / denom)
    return totals.select(F.coalesce("n_interactions", F.lit(0)).cast("bigint").alias("n_interactions"),
                         F.col("n_items").cast("bigint").alias("n_items"),
                         F.coalesce("sum_sq_degree", F.lit(0)).cast("bigint").alias("sum_sq_degree"),
                         acc.alias("acceptance"))


def item_support_counts(selected: DataFrame, threshold: int = 1, user_col: str = "user_id",
                        item_col: str = "movie_id") -> DataFrame:
    """Per movie: raw row count, distinct users and whether it passes the support threshold.

    Counted in two aggregation levels: rows per (movie, user) first, so a blockbuster's events are
    combined map-side before its per-movie totals are formed.
    """
    pairs = selected.groupBy(item_col, user_col).agg(F.count(F.lit(1)).alias("_n"))
    out = pairs.groupBy(item_col).agg(F.sum("_n").cast("bigint").alias("n_events"),
                                      F.count(F.lit(1)).alias("n_users"))
    return out.withColumn("supported", F.col("n_users") > F.lit(threshold))
