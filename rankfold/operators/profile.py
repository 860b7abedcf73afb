"""Profiles of the raw rating events: per-type quality, catalog orphans and approximate counts.

Approximate operators run in one pass with bounded memory per task: HyperLogLog sketches for
distinct counts, a heavy-hitter sketch for popular movies and ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.operators.prepare import select_ratings

RATINGS_PER_TASK = 250_000  # of a report


def ratings_profile(ratings: DataFrame) -> DataFrame:
    """One row per type value as stored (null is its own group): counts, nulls and time range."""
    ts = F.col("rating_timestamp")
    return ratings.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rating_id").alias("n_ids"),
        F.count_if(F.col("user_id").isNull()).alias("n_null_user"),
        F.count_if(F.col("movie_id").isNull()).alias("n_null_movie"),
        F.count_if(F.col("rating").isNull()).alias("n_null_rating"),
        F.count_if(ts.isNull()).alias("n_null_ts"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )


def orphan_ratings_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie keys absent from the catalog (exact match), with counts and first/last time.

    Ratings are counted per movie before the anti join, so a movie with a large share of all rows
    meets the catalog as a single row.
    """
    counted = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("rating_timestamp").alias("first_ts"),
        F.max("rating_timestamp").alias("last_ts"),
    )
    return counted.join(movies.select("movie_id"), on="movie_id", how="left_anti")


def approx_item_support(ratings: DataFrame, rsd: float = 0.01, exact_below: int = 150) -> DataFrame:
    """Per movie: distinct rating users, estimated with a HyperLogLog++ sketch (relative sd ``rsd``).

    Movies whose estimate is at most ``exact_below`` are then counted exactly in a second pass
    over their rows only (pairs combined map-side first), so small counts are exact while a large
    movie's memory stays bounded by its sketch.
    """
    sel = select_ratings(ratings).select("movie_id", "user_id")
    est = sel.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"))
    small = est.where(F.col("n_users_est") <= F.lit(float(exact_below))).select("movie_id")
    exact = (sel.distinct().join(small, on="movie_id", how="left_semi")
                .groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("_exact")))
    return (est.join(exact, on="movie_id", how="left")
               .select("movie_id", F.coalesce("_exact", "n_users_est").alias("n_users_est")))


def approx_dataset_stats(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pairs, users and movies from three sketches in one pass."""
    sel = select_ratings(ratings)
    return sel.agg(
        F.approx_count_distinct(F.struct("user_id", "movie_id"), rsd).cast("double").alias("n_pairs_est"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("n_movies_est"),
    )


def approx_user_degree_quantiles(ratings: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                                 accuracy: int = 10000) -> DataFrame:
    """Quantiles of distinct movies per user (rank error at most 1/accuracy of the users).

    Degrees come from distinct (user, movie) pairs, combined map-side, so a very active user only
    adds one row per movie before the per-user count.
    """
    sel = select_ratings(ratings)
    degrees = (sel.select("user_id", "movie_id").distinct()
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("degree")))
    qs = list(quantiles)
    est = degrees.agg(F.percentile_approx("degree", qs, accuracy).alias("est"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("est").alias("degree_est"))
    return (est.select(F.inline(pairs))
               .select(F.col("q").cast("double"), F.col("degree_est").cast("double")))


def approx_popular_items(ratings: DataFrame, report_share: float = 0.0075,
                         counters: int = 16_384) -> DataFrame:
    """Movies holding at least about ``report_share`` of the rating rows, with estimated row counts.

    One pass with Spark's heavy-hitter sketch of ``counters`` counters: an estimate is off by at
    most 3.5 / counters of all rows, so with the defaults every movie with 1 % of the rows is
    reported and none below 0.5 %.
    """
    most = int(2 / report_share)  # more than can hold such a share
    found = ratings.where(F.col("movie_id").isNotNull()).agg(
        F.expr(f"approx_top_k(movie_id, {most}, {counters})").alias("top"),
        F.count(F.lit(1)).alias("total"))
    rows = found.select(F.inline("top"), "total").where(F.col("count") >= report_share * F.col("total"))
    return rows.select(F.col("item").alias("movie_id"), F.col("count").cast("double").alias("n_rows_est"))


def ratings_report(ratings: DataFrame) -> DataFrame:
    """Ratings and users by type, month (UTC) and whole score, with all subtotals.

    ``by_type``, ``by_month`` and ``by_score`` tell a subtotal (false) from a null value (true). Rows
    with equal ``rating_id`` are one rating. Each user's ratings are counted first. A user's rows then
    meet in one task, which forms the eight groupings of them, so these are never moved. There are as
    many tasks as keep each to about ``RATINGS_PER_TASK`` ratings.
    """
    month = F.date_trunc("month", F.to_utc_timestamp("rating_timestamp", F.current_timezone())).cast("date")
    score = F.floor(F.when(~F.isnan("rating"), F.col("rating"))).cast("double")
    keys = ["type", "month", "score"]
    flags = [f"by_{c}" for c in keys]
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // RATINGS_PER_TASK))
    once = ratings.select("rating_id", "user_id", "type", month.alias("month"), score.alias("score")
                          ).repartition(tasks, "rating_id").dropDuplicates(["rating_id"])
    per_user = once.repartition(tasks, *keys, "user_id").groupBy(*keys, "user_id").agg(F.count("*").alias("n"))
    groupings = F.array(*[F.struct(*[F.lit(x).alias(by) for x, by in zip(chosen, flags)])
                          for chosen in product((True, False), repeat=len(keys))])
    grouped = per_user.repartition(tasks, "user_id").select("*", F.inline(groupings)).select(
        *flags, *[F.when(F.col(by), F.col(c)).alias(c) for by, c in zip(flags, keys)], "user_id", "n")
    return grouped.groupBy(*flags, *keys, "user_id").agg(F.sum("n").alias("n")).groupBy(*flags, *keys).agg(
        F.sum("n").alias("n_ratings"), F.count("user_id").alias("n_users"))
