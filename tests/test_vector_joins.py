"""Joins with vectors that are computed from ids: these look small to Spark and must not be broadcast."""

from pyspark.sql import functions as F

from rankfold.operators import factors as FA
from rankfold.session import materialize, new_run_dir


def _index(spark, key):
    numbers = spark.range(1, 50).select(F.col("id").cast("string").alias(key), "id")
    return materialize(numbers, new_run_dir(spark, "index"))


def _broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_user_vectors_are_decoded_without_a_broadcast(spark):
    index = _index(spark, "user_id")
    decoded = FA.decode_user_factors(FA.init_user_factors(index), index)
    assert _broadcasts(decoded) == 0
    assert decoded.count() == 49


def test_movie_vectors_are_decoded_without_a_broadcast(spark):
    index = _index(spark, "movie_id")
    decoded = FA.decode_item_factors(FA.init_item_factors(index), index)
    assert _broadcasts(decoded) == 0
    assert decoded.count() == 49


def test_scoring_pairs_broadcasts_no_user_vectors(spark):
    users, movies = _index(spark, "user_id"), _index(spark, "movie_id")
    pairs = users.select(F.col("id").alias("u"), F.col("id").alias("i"))
    scored = FA.score_pairs(pairs, FA.init_user_factors(users), FA.init_item_factors(movies), 25)
    assert _broadcasts(scored) == 1
    assert scored.count() == 49
