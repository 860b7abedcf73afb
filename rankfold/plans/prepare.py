"""The preparation pipeline: raw ratings to the indexed interaction table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.operators import prepare as P
from rankfold.session import materialize, new_run_dir


@dataclass
class Prepared:
    """Everything the sampler and trainer need from preparation.

    ``interactions`` has columns (e, u, i, <user key>, <item key>, rating) with e = 1..N in (u, i)
    order; the two index tables map raw keys to dense ids. All three are written tables.
    """

    interactions: DataFrame
    user_index: DataFrame
    item_index: DataFrame
    n_interactions: int
    n_users: int
    n_items: int
    user_col: str
    item_col: str
    run_dir: str

    def stats(self) -> tuple[int, int, int]:
        return self.n_interactions, self.n_users, self.n_items


def prepare_interactions(ratings: DataFrame, support_threshold: int = 1,
                         user_col: str = "user_id", item_col: str = "movie_id",
                         run_dir: str | None = None) -> Prepared:
    """Latest rating per pair, supported movies only, dense ids for users, movies and pairs.

    Null keys are dropped before support is counted. Movies are numbered 1..M and the remaining
    users 1..U in ascending key order; pairs e = 1..N in ascending (u, i).
    """
    spark = ratings.sparkSession
    run_dir = run_dir or new_run_dir(spark, "prepare")
    selected = P.select_ratings(ratings, user_col, item_col)
    # Written once: support counting, user numbering and encoding all read it.
    latest = materialize(P.latest_ratings(selected, user_col, item_col), f"{run_dir}/latest")
    supported = P.supported_items(latest, support_threshold, item_col)
    items = P.index_items(supported, item_col, f"{run_dir}/item_index")
    kept = P.keep_supported(latest, items.df, item_col)
    users = P.index_users(kept, user_col, f"{run_dir}/user_index")
    encoded = P.encode_interactions(kept, users.df, items.df, user_col, item_col, keep_keys=True)
    inter = P.index_interactions(encoded, f"{run_dir}/interactions")
    return Prepared(inter.df, users.df, items.df, inter.count, users.count, items.count,
                    user_col, item_col, run_dir)


def keep_core(latest: DataFrame, threshold: int = 1, user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """The largest part of ``latest`` in which every user has more than ``threshold`` movies and every
    movie more than ``threshold`` users.

    Dropping a user can leave a movie with too few, and the other way round, so users and movies below
    the limit go in turns until none is left. Each turn writes the shrunken table and reads it again.
    """
    spark = latest.sparkSession
    folder = new_run_dir(spark, "core")
    pairs = materialize(latest, f"{folder}/turn=0")
    left, turn = pairs.count(), 0
    while left:
        turn += 1
        for key in (user_col, item_col):
            few = pairs.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") <= threshold)
            # Written, so that a movie with very many users is split in the join.
            pairs = pairs.join(materialize(few.select(key), f"{folder}/{key}-turn={turn}"), key, "left_anti")
        pairs = materialize(pairs.select(*latest.columns), f"{folder}/turn={turn}")
        before, left = left, pairs.count()
        if left == before:
            break
    return pairs
