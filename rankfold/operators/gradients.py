"""Per-triple quantities of the BPR objective and the synchronous mini-batch update.

For a triple (u, i, j) with user vector p, item vectors q_i, q_j and biases b_i, b_j:

    x = p . (q_i - q_j) + b_i - b_j          z = 1 / (1 + exp(x))
    du  = eta * (z (q_i - q_j) - lambda_u p)
    di  = eta * (z p - lambda_p q_i)          dj  = eta * (-z p - lambda_n q_j)
    dbi = eta * (z - lambda_b b_i)            dbj = eta * (-z - lambda_b b_j)
    r   = lambda_u |p|^2 + lambda_p |q_i|^2 + lambda_n |q_j|^2 + lambda_b (b_i^2 + b_j^2)

Every entity adds the mean of its updates over all its appearances in the batch (an item's
positive and negative roles pooled); entities not in the batch are untouched, bit for bit. The
reported loss on a bag of triples is sum(z) + 0.5 * sum(r).

The column expressions depend only on the configuration, so they are built once and reused by
every step (they stay unresolved until a DataFrame uses them).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.config import RankConfig
from rankfold.functions.vectors import array_sql, num, q, sq_norm, sq_norm_sql, vec_add
from rankfold.operators.factors import attach_combined, attach_factors, margin, split_factors
from rankfold.session import broadcast_if_bounded


def _lit(x: float):
    return F.lit(float(x))


@lru_cache(maxsize=64)
def weight_columns(k: int | None):
    """(x, z) columns; z refers to a column named x, so add x first."""
    return margin(k), F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("x")))


def triple_weights(joined: DataFrame, k: int | None = None) -> DataFrame:
    """Append the margin x and the logistic weight z = 1 / (1 + exp(x)) (0 or 1 at |x| = 1000)."""
    x, z = weight_columns(k)
    return joined.withColumn("x", x).withColumn("z", z)


@lru_cache(maxsize=64)
def penalty(cfg: RankConfig, k: int | None = None):
    if k is not None:
        return F.expr(
            f"((({num(cfg.user_reg)} * {sq_norm_sql('uv', k)}) + ({num(cfg.pos_reg)} * {sq_norm_sql('iv', k)}))"
            f" + ({num(cfg.neg_reg)} * {sq_norm_sql('jv', k)}))"
            f" + ({num(cfg.bias_reg)} * ((`ib` * `ib`) + (`jb` * `jb`)))")
    return (_lit(cfg.user_reg) * sq_norm("uv") + _lit(cfg.pos_reg) * sq_norm("iv")
            + _lit(cfg.neg_reg) * sq_norm("jv")
            + _lit(cfg.bias_reg) * (F.col("ib") * F.col("ib") + F.col("jb") * F.col("jb")))


def triple_penalties(joined: DataFrame, cfg: RankConfig, k: int | None = None) -> DataFrame:
    """(n, r): weighted squared norms of everything a triple touches."""
    return joined.select("n", penalty(cfg, k).alias("r"))


@lru_cache(maxsize=64)
def user_update(cfg: RankConfig, k: int | None):
    """du[d] = eta * (z * (iv[d] - jv[d]) - lambda_u * uv[d])."""
    eta, lu = num(cfg.learning_rate), num(cfg.user_reg)
    if k is not None:
        return F.expr(array_sql(
            lambda d: f"({eta} * ((`z` * (`iv`[{d}] - `jv`[{d}])) - ({lu} * `uv`[{d}])))", k))
    z = F.col("z")
    return F.transform(F.arrays_zip("uv", "iv", "jv"),
                       lambda s: _lit(cfg.learning_rate) * (z * (s["iv"] - s["jv"]) - _lit(cfg.user_reg) * s["uv"]))


@lru_cache(maxsize=64)
def pos_update(cfg: RankConfig, k: int | None):
    """di[d] = eta * (z * uv[d] - lambda_p * iv[d])."""
    eta, lp = num(cfg.learning_rate), num(cfg.pos_reg)
    if k is not None:
        return F.expr(array_sql(lambda d: f"({eta} * ((`z` * `uv`[{d}]) - ({lp} * `iv`[{d}])))", k))
    z = F.col("z")
    return F.zip_with("uv", "iv", lambda p, qv: _lit(cfg.learning_rate) * (z * p - _lit(cfg.pos_reg) * qv))


@lru_cache(maxsize=64)
def neg_update(cfg: RankConfig, k: int | None):
    """dj[d] = eta * (-z * uv[d] - lambda_n * jv[d])."""
    eta, ln = num(cfg.learning_rate), num(cfg.neg_reg)
    if k is not None:
        return F.expr(array_sql(lambda d: f"({eta} * (((- `z`) * `uv`[{d}]) - ({ln} * `jv`[{d}])))", k))
    z = F.col("z")
    return F.zip_with("uv", "jv", lambda p, qv: _lit(cfg.learning_rate) * (-z * p - _lit(cfg.neg_reg) * qv))


@lru_cache(maxsize=64)
def pos_bias_update(cfg: RankConfig):
    return _lit(cfg.learning_rate) * (F.col("z") - _lit(cfg.bias_reg) * F.col("ib"))


@lru_cache(maxsize=64)
def neg_bias_update(cfg: RankConfig):
    return _lit(cfg.learning_rate) * (-F.col("z") - _lit(cfg.bias_reg) * F.col("jb"))


def user_gradients(weighted: DataFrame, cfg: RankConfig, k: int | None = None) -> DataFrame:
    """(n, u, du) for every triple."""
    return weighted.select("n", "u", user_update(cfg, k).alias("du"))


def item_gradients(weighted: DataFrame, cfg: RankConfig, k: int | None = None) -> DataFrame:
    """(n, i, j, di, dj) for every triple."""
    return weighted.select("n", "i", "j", pos_update(cfg, k).alias("di"), neg_update(cfg, k).alias("dj"))


def bias_gradients(weighted: DataFrame, cfg: RankConfig) -> DataFrame:
    """(n, i, j, dbi, dbj) for every triple."""
    return weighted.select("n", "i", "j", pos_bias_update(cfg).alias("dbi"),
                           neg_bias_update(cfg).alias("dbj"))


def pool_item_gradients(item_grads: DataFrame, bias_grads: DataFrame) -> DataFrame:
    """Two rows per triple, (n, role, id, dv, db): role 'pos' under i and role 'neg' under j."""
    both = item_grads.join(bias_grads.select("n", "dbi", "dbj"), on="n")
    return _stack_roles(both)


def _stack_roles(df: DataFrame) -> DataFrame:
    roles = F.array(
        F.struct(F.lit("pos").alias("role"), F.col("i").alias("id"), F.col("di").alias("dv"),
                 F.col("dbi").alias("db")),
        F.struct(F.lit("neg").alias("role"), F.col("j").alias("id"), F.col("dj").alias("dv"),
                 F.col("dbj").alias("db")),
    )
    return df.select("n", F.inline(roles))


def mean_vector_by_key(df: DataFrame, key, vector: str, k: int, out: str = "mean",
                       count: str | None = "n") -> DataFrame:
    """Element-wise mean of ``vector`` per key, with a fixed-width partial aggregate per position.

    Rows whose vector is null or not of length k are ignored. A NaN in any averaged row makes that
    position NaN. Each position is an ordinary ``avg``, so Spark combines rows map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    v = F.col(vector)
    valid = df.where(v.isNotNull() & (F.size(v) == F.lit(k)))
    aggs = [F.expr(f"avg({q(vector)}[{d}]) AS `_m{d}`") for d in range(k)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    out_df = valid.groupBy(*keys).agg(*aggs)
    cols = keys + ([count] if count else []) + [F.expr(array_sql(lambda d: f"`_m{d}`", k)).alias(out)]
    return out_df.select(*cols)


def mean_bias_updates(pooled: DataFrame) -> DataFrame:
    """(id, n, db): mean bias update per movie over both roles; duplicates count each time."""
    return pooled.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.avg("db").alias("db"))


def user_mean_updates(user_grads: DataFrame, k: int) -> DataFrame:
    """(id, dv): mean user update per user over its batch rows.

    Updates always have length k, so no validity filter is applied (a filter would be pushed below
    the projection and copy the whole gradient expression into it).
    """
    aggs = [F.expr(f"avg(`du`[{d}]) AS `_m{d}`") for d in range(k)]
    out = user_grads.groupBy(F.col("u").alias("id")).agg(*aggs)
    return out.select("id", F.expr(array_sql(lambda d: f"`_m{d}`", k)).alias("dv"))


def item_mean_updates(pooled: DataFrame, k: int) -> DataFrame:
    """(id, dv, db): mean vector and bias update per movie over both roles."""
    aggs = [F.expr(f"avg(`dv`[{d}]) AS `_m{d}`") for d in range(k)] + [F.avg("db").alias("db")]
    out = pooled.groupBy("id").agg(*aggs)
    return out.select("id", F.expr(array_sql(lambda d: f"`_m{d}`", k)).alias("dv"), "db")


def apply_user_updates(user_factors: DataFrame, updates: DataFrame, k: int | None = None,
                       max_updates: int | None = None) -> DataFrame:
    """v + dv for users with an update; every other user keeps v bit for bit."""
    upd = updates.select("id", "dv")
    if max_updates is not None:
        upd = broadcast_if_bounded(upd, max_updates, 32 + 8 * (k or 64))
    j = user_factors.join(upd, on="id", how="left")
    v = F.when(F.col("dv").isNull(), F.col("v")).otherwise(vec_add("v", "dv", k))
    return j.select("id", v.alias("v"))


def apply_item_updates(item_factors: DataFrame, updates: DataFrame, k: int | None = None,
                       max_updates: int | None = None) -> DataFrame:
    """v + dv and b + db for movies with updates; others keep v and b bit for bit."""
    upd = updates.select("id", "dv", F.col("db").alias("_db"))
    if max_updates is not None:
        upd = broadcast_if_bounded(upd, max_updates, 40 + 8 * (k or 64))
    j = item_factors.join(upd, on="id", how="left")
    v = F.when(F.col("dv").isNull(), F.col("v")).otherwise(vec_add("v", "dv", k))
    b = F.when(F.col("_db").isNull(), F.col("b")).otherwise(F.col("b") + F.col("_db"))
    return j.select("id", v.alias("v"), b.alias("b"))


def step_updates(batch: DataFrame, factors: DataFrame, cfg: RankConfig,
                 max_rows: int | None = None, factor_rows: int | None = None) -> DataFrame:
    """Mean updates of one batch as (entity, id, dv, db), all read from the factors before the step.

    Each triple yields three rows (its user, its positive and its negative movie) and a single
    aggregation averages them per entity, so a movie's two roles are pooled. Per-triple vector
    math uses compact higher-order array functions: a batch is small, and a plan that stays small
    is planned quickly at every step. Both forms give identical doubles.
    """
    k = cfg.k
    if factor_rows is not None:
        joined = attach_combined(batch, factors, k, factor_rows)
    else:
        users, items = split_factors(factors)
        joined = attach_factors(batch, users, items, k, max_rows)
    x, z = weight_columns(None)
    weighted = joined.withColumn("x", x).withColumn("z", z)
    per_triple = weighted.select(
        "u", "i", "j",
        user_update(cfg, None).alias("du"),
        pos_update(cfg, None).alias("di"), neg_update(cfg, None).alias("dj"),
        pos_bias_update(cfg).alias("dbi"), neg_bias_update(cfg).alias("dbj"),
    )
    rows = F.array(
        F.struct(F.lit("user").alias("entity"), F.col("u").alias("id"), F.col("du").alias("dv"),
                 F.lit(None).cast("double").alias("db")),
        F.struct(F.lit("item").alias("entity"), F.col("i").alias("id"), F.col("di").alias("dv"),
                 F.col("dbi").alias("db")),
        F.struct(F.lit("item").alias("entity"), F.col("j").alias("id"), F.col("dj").alias("dv"),
                 F.col("dbj").alias("db")),
    )
    stacked = per_triple.select(F.inline(rows))
    aggs = [F.expr(f"avg(`dv`[{d}]) AS `_m{d}`") for d in range(k)] + [F.avg("db").alias("db")]
    out = stacked.groupBy("entity", "id").agg(*aggs)
    return out.select("entity", "id", F.expr(array_sql(lambda d: f"`_m{d}`", k)).alias("dv"), "db")


def apply_updates(factors: DataFrame, updates: DataFrame, k: int | None = None,
                  max_updates: int | None = None) -> DataFrame:
    """Add mean updates to a combined (entity, id, v, b) table; untouched rows stay bit for bit."""
    upd = updates.select("entity", "id", "dv", F.col("db").alias("_db"))
    if max_updates is not None:
        upd = broadcast_if_bounded(upd, max_updates, 48 + 8 * (k or 64))
    j = factors.join(upd, on=["entity", "id"], how="left")
    v = F.when(F.col("dv").isNull(), F.col("v")).otherwise(vec_add("v", "dv", k))
    b = F.when(F.col("_db").isNull(), F.col("b")).otherwise(F.col("b") + F.col("_db"))
    return j.select("entity", "id", v.alias("v"), b.alias("b"))


def train_step(batch: DataFrame, factors: DataFrame, cfg: RankConfig,
               max_rows: int | None = None) -> DataFrame:
    """One synchronous mini-batch update of the combined (entity, id, v, b) factor table."""
    updates = step_updates(batch, factors, cfg, max_rows)
    bound = None if max_rows is None else 3 * max_rows
    return apply_updates(factors, updates, cfg.k, bound)


def evaluation_loss(bag: DataFrame, user_factors: DataFrame | None, item_factors: DataFrame | None,
                    cfg: RankConfig, max_rows: int | None = None,
                    factor_rows: int | None = None, combined: DataFrame | None = None) -> DataFrame:
    """One row (ranking_loss, penalty, loss) = (sum z, sum r, sum z + 0.5 sum r) over the bag.

    The bag is evaluated with compact higher-order array expressions (see :func:`step_updates`).
    """
    if combined is not None:
        joined = attach_combined(bag, combined, cfg.k, factor_rows)
    else:
        joined = attach_factors(bag, user_factors, item_factors, cfg.k, max_rows)
    x, z = weight_columns(None)
    scored = joined.withColumn("x", x).select(z.alias("z"), penalty(cfg, None).alias("r"))
    agg = scored.agg(F.sum("z").alias("ranking_loss"), F.sum("r").alias("penalty"))
    return agg.select(F.coalesce("ranking_loss", F.lit(0.0)).alias("ranking_loss"),
                      F.coalesce("penalty", F.lit(0.0)).alias("penalty"),
                      (F.coalesce("ranking_loss", F.lit(0.0))
                       + F.lit(0.5) * F.coalesce("penalty", F.lit(0.0))).alias("loss"))


def ranking_accuracy(bag: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                     k: int | None = None, max_rows: int | None = None) -> DataFrame:
    """One row (n_triples, n_correct, accuracy): share of triples with margin x > 0."""
    joined = attach_factors(bag, user_factors, item_factors, k, max_rows)
    x = margin(k)
    agg = joined.select((x > F.lit(0.0)).cast("long").alias("ok")).agg(
        F.count(F.lit(1)).alias("n_triples"), F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("n_correct"))
    return agg.select("n_triples", "n_correct",
                      (F.col("n_correct") / F.col("n_triples")).alias("accuracy"))


def popularity_accuracy(bag: DataFrame, interactions: DataFrame) -> DataFrame:
    """One row (n_triples, n_correct, accuracy) for the popularity scorer on a bag of triples.

    A movie's score is its number of users among the interactions; a triple is ordered correctly
    when its positive movie has strictly more users than its negative one. This is the baseline a
    trained model's :func:`ranking_accuracy` should beat. Movie counts are one row per movie, so
    they join the bag without touching the interactions again.
    """
    pop = interactions.groupBy("i").agg(F.count(F.lit(1)).alias("_p"))
    pi = pop.select(F.col("i"), F.col("_p").alias("_pi"))
    pj = pop.select(F.col("i").alias("j"), F.col("_p").alias("_pj"))
    t = bag.join(pi, on="i", how="left").join(pj, on="j", how="left")
    ok = (F.coalesce(F.col("_pi"), F.lit(0)) > F.coalesce(F.col("_pj"), F.lit(0))).cast("long")
    agg = t.select(ok.alias("ok")).agg(F.count(F.lit(1)).alias("n_triples"),
                                       F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("n_correct"))
    return agg.select("n_triples", "n_correct", (F.col("n_correct") / F.col("n_triples")).alias("accuracy"))
