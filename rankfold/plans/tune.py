"""Choosing vector length, learning rate and regularization by training several models.

The latest ratings are split by a keyed hash of the (user, movie) pair into a training part and a
held-out part. Every candidate trains on the training part from the same starting seed and is
scored on the same held-out triples: each held-out rated movie against a movie the user rated in
neither part. Candidates are ranked by held-out accuracy (share of triples ordered correctly).
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.config import RankConfig
from rankfold.functions.random import keyed_choice, keyed_uniform
from rankfold.operators.factors import init_item_factors, init_user_factors
from rankfold.operators.gradients import evaluation_loss, ranking_accuracy
from rankfold.operators.indexing import dense_index
from rankfold.operators.prepare import latest_ratings, select_ratings
from rankfold.plans import training as TR
from rankfold.plans.prepare import prepare_interactions
from rankfold.session import materialize, new_run_dir

RESULT_SCHEMA = T.StructType([
    T.StructField("k", T.LongType()), T.StructField("learning_rate", T.DoubleType()),
    T.StructField("reg_scale", T.DoubleType()), T.StructField("steps", T.LongType()),
    T.StructField("train_loss", T.DoubleType()), T.StructField("heldout_loss", T.DoubleType()),
    T.StructField("heldout_accuracy", T.DoubleType()), T.StructField("rank", T.LongType()),
])

def split_ratings(ratings: DataFrame, holdout: float, seed: int,
                  user_col: str = "user_id", item_col: str = "movie_id"):
    """(train ratings, held-out latest pairs): a pair is held out when its keyed draw < holdout."""
    sel = select_ratings(ratings, user_col, item_col)
    draw = keyed_uniform(seed, "holdout", F.xxhash64(user_col, item_col), F.lit(0))
    flagged = sel.withColumn("_out", draw < F.lit(holdout))
    train = flagged.where(~F.col("_out")).drop("_out")
    held = latest_ratings(flagged.where(F.col("_out")).drop("_out"), user_col, item_col)
    return train, held


def heldout_triples(held: DataFrame, seen: DataFrame, n_items: int, seed: int, folder: str,
                    draws: int = 20) -> DataFrame:
    """(n, u, i, j): every pair of ``held`` (e, u, i) with a movie j that its user has not rated.

    ``seen`` holds all rated pairs (u, i) once. A pair whose draw is a rated movie draws again; only
    users who rated nearly every movie can still lack one after ``draws`` draws, and such pairs are
    left out.
    """
    known = seen.select("u", F.col("i").alias("j"), F.lit(True).alias("known"))
    open_pairs, parts = held.select("e", "u", "i"), []
    for turn in range(draws):
        j = keyed_choice(seed, "heldout", F.lit(turn), F.col("e"), n_items)
        drawn = materialize(open_pairs.withColumn("j", j).join(known, on=["u", "j"], how="left"),
                            f"{folder}/draw={turn}")
        parts.append(drawn.where("known is null").select(F.col("e").alias("n"), "u", "i", "j"))
        open_pairs = drawn.where("known").select("e", "u", "i")
        if open_pairs.isEmpty():
            break
    return reduce(DataFrame.unionAll, parts)


def tune(ratings: DataFrame, base: RankConfig, ks=(8, 25), learning_rates=(0.05, 0.5),
         reg_scales=(1.0,), holdout: float = 0.1,
         user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """Train every (k, learning rate, regularization scale) candidate; one result row each."""
    spark = ratings.sparkSession
    run_dir = new_run_dir(spark, "tune")
    train_ratings, held = split_ratings(ratings, holdout, base.seed, user_col, item_col)
    prepared = prepare_interactions(train_ratings, base.support_threshold, user_col, item_col,
                                    f"{run_dir}/prepare")
    uid = prepared.user_index.select(user_col, F.col("id").alias("u"))
    iid = prepared.item_index.select(item_col, F.col("id").alias("i"))
    held_pairs = held.join(uid, on=user_col).join(iid, on=item_col).select("u", "i")
    held_ix = dense_index(held_pairs, ["u", "i"], "e", f"{run_dir}/heldout")
    seen = prepared.interactions.select("u", "i").unionByName(held_ix.df.select("u", "i"))
    triples = heldout_triples(held_ix.df, seen, prepared.n_items, base.seed, f"{run_dir}/heldout_triples")
    # All candidates train on the same batches and are watched on the same bag, so both are drawn once.
    *_, bag, shared = TR.start_run(prepared, base, f"{run_dir}/shared")
    batches = TR.Batches(prepared, base, TR.acceptance_rate(prepared), shared)
    rows = []
    for k, lr, scale in product(ks, learning_rates, reg_scales):
        cfg = base.with_(k=k, learning_rate=lr, user_reg=base.user_reg * scale,
                         pos_reg=base.pos_reg * scale, neg_reg=base.neg_reg * scale,
                         bias_reg=base.bias_reg * scale)
        uf = init_user_factors(prepared.user_index, k, base.seed)
        itf = init_item_factors(prepared.item_index, k, base.seed)
        result = TR.train(prepared, uf, itf, bag, cfg, f"{run_dir}/k={k}-lr={lr}-reg={scale}", batches=batches)
        h_loss = evaluation_loss(triples, result.user_factors, result.item_factors, cfg, held_ix.count).first()
        h_acc = ranking_accuracy(triples, result.user_factors, result.item_factors, k, held_ix.count).first()
        rows.append((k, float(lr), float(scale), cfg.steps, float(result.losses[-1][3]),
                     float(h_loss["loss"]), float(h_acc["accuracy"] or 0.0)))
    order = sorted(range(len(rows)), key=lambda r: (-rows[r][6], rows[r][5]))
    ranked = [rows[r] + (pos + 1,) for pos, r in enumerate(order)]
    return spark.createDataFrame(ranked, RESULT_SCHEMA)
