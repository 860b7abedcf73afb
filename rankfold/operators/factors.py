"""Factor tables: initialisation, lookups for triples and pair scoring.

User factors are (id, v); item factors are (id, v, b). Users carry no bias. Training keeps both in
one table (entity, id, v, b) so a step writes a single snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.random import random_vector
from rankfold.functions.vectors import dot, dot_sql, vec_sub
from rankfold.session import BROADCAST_LIMIT_BYTES, broadcast_if_bounded


def with_random_vector(df: DataFrame, key: str, k: int = 25, name: str = "v", low: float = 0.0,
                       high: float = 1.0, seed: int = 42, tag: str | None = None) -> DataFrame:
    """Append ``name``: k independent uniform values on [low, high) determined by (seed, key)."""
    return df.withColumn(name, random_vector(seed, tag or name, key, k, low, high))


def init_user_factors(user_index: DataFrame, k: int = 25, seed: int = 42) -> DataFrame:
    """Starting user vectors (id, v), uniform on [0, 1); independent of item vectors."""
    return user_index.select(F.col("id"), random_vector(seed, "user", "id", k).alias("v"))


def init_item_factors(item_index: DataFrame, k: int = 25, seed: int = 42) -> DataFrame:
    """Starting item vectors and zero biases (id, v, b)."""
    return item_index.select(F.col("id"), random_vector(seed, "item", "id", k).alias("v"),
                             F.lit(0.0).alias("b"))


def combine_factors(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Stack users and items into one (entity, id, v, b) table; users get a null bias."""
    users = user_factors.select(F.lit("user").alias("entity"), "id", "v",
                                F.lit(None).cast("double").alias("b"))
    items = item_factors.select(F.lit("item").alias("entity"), "id", "v", F.col("b").cast("double"))
    return users.unionByName(items)


def split_factors(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = factors.where(F.col("entity") == "user").select("id", "v")
    items = factors.where(F.col("entity") == "item").select("id", "v", "b")
    return users, items


def _row_bytes(k: int | None, vectors: int) -> int:
    return 64 + vectors * 8 * (k or 64)


def attach_factors(triples: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                   k: int | None = None, max_rows: int | None = None,
                   factor_rows: int | None = None) -> DataFrame:
    """Add uv, (iv, ib) and (jv, jb) to every triple; duplicates keep their own rows.

    When the number of triples has a known bound (a batch or the evaluation bag), the factor rows
    they need are gathered first: each factor table is scanned once and semi-joined with the
    broadcast id lists of the triples (8 bytes per id), so no factor table is ever shuffled. The
    gathered rows (at most one user and two movies per triple) are broadcast back when their
    bounded size allows, otherwise joined to the triples by a shuffle of triple-sized tables.
    Without a bound, plain joins are left to adaptive execution. ``factor_rows`` bounds the factor
    tables themselves (already gathered for these triples); they are then broadcast directly.
    """
    if factor_rows is not None:
        users = broadcast_if_bounded(user_factors, factor_rows, _row_bytes(k, 1))
        items = broadcast_if_bounded(item_factors, factor_rows, _row_bytes(k, 1))
        return _join_factors(triples, users, items)
    if max_rows is not None and 2 * max_rows * 16 <= BROADCAST_LIMIT_BYTES:
        return _attach_gathered(triples, user_factors, item_factors, k, max_rows)
    users = user_factors.select(F.col("id").alias("u"), F.col("v").alias("uv"))
    pos = item_factors.select(F.col("id").alias("i"), F.col("v").alias("iv"), F.col("b").alias("ib"))
    neg = item_factors.select(F.col("id").alias("j"), F.col("v").alias("jv"), F.col("b").alias("jb"))
    t = triples.join(users, on="u").join(pos, on="i").join(neg, on="j")
    lead = ["step"] if "step" in triples.columns else []
    return t.select(*lead, "n", "u", "i", "j", "uv", "iv", "ib", "jv", "jb")


def _attach_gathered(triples: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                     k: int | None, max_rows: int) -> DataFrame:
    # Repeated ids are harmless in a semi join, so the id lists are broadcast as they are.
    user_ids = F.broadcast(triples.select(F.col("u").alias("id")))
    item_ids = F.broadcast(triples.select(F.explode(F.array("i", "j")).alias("id")))
    users = (user_factors.join(user_ids, on="id", how="left_semi")
             .select(F.col("id").alias("u"), F.col("v").alias("uv")))
    items = item_factors.join(item_ids, on="id", how="left_semi")
    users = broadcast_if_bounded(users.select(F.col("u").alias("id"), F.col("uv").alias("v")),
                                 max_rows, _row_bytes(k, 1))
    items = broadcast_if_bounded(items, 2 * max_rows, _row_bytes(k, 1))
    return _join_factors(triples, users, items)


def _join_factors(triples: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    users = user_factors.select(F.col("id").alias("u"), F.col("v").alias("uv"))
    items = item_factors
    pos = items.select(F.col("id").alias("i"), F.col("v").alias("iv"), F.col("b").alias("ib"))
    neg = items.select(F.col("id").alias("j"), F.col("v").alias("jv"), F.col("b").alias("jb"))
    t = triples.join(users, on="u").join(pos, on="i").join(neg, on="j")
    lead = ["step"] if "step" in triples.columns else []
    return t.select(*lead, "n", "u", "i", "j", "uv", "iv", "ib", "jv", "jb")


def attach_combined(triples: DataFrame, factors: DataFrame, k: int | None, factor_rows: int) -> DataFrame:
    """As :func:`attach_factors`, from one small (entity, id, v, b) table holding every row the
    triples read. The table is broadcast once (its size bound is ``factor_rows``) and looked up
    three times by (entity, id)."""
    g = broadcast_if_bounded(factors.select("entity", "id", "v", "b"), factor_rows, _row_bytes(k, 1))
    gu = g.select(F.col("entity").alias("_ue"), F.col("id").alias("u"), F.col("v").alias("uv"))
    gi = g.select(F.col("entity").alias("_ie"), F.col("id").alias("i"), F.col("v").alias("iv"),
                  F.col("b").alias("ib"))
    gj = g.select(F.col("entity").alias("_je"), F.col("id").alias("j"), F.col("v").alias("jv"),
                  F.col("b").alias("jb"))
    t = (triples.withColumn("_ue", F.lit("user")).withColumn("_ie", F.lit("item"))
                .withColumn("_je", F.lit("item"))
                .join(gu, on=["_ue", "u"]).join(gi, on=["_ie", "i"]).join(gj, on=["_je", "j"]))
    lead = ["step"] if "step" in triples.columns else []
    return t.select(*lead, "n", "u", "i", "j", "uv", "iv", "ib", "jv", "jb")


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                k: int | None = None) -> DataFrame:
    """score = p_u . q_i + b_i for each (u, i); pairs without both factor rows are dropped.

    User vectors are merged, see :func:`decode_user_factors`.
    """
    users = user_factors.select(F.col("id").alias("u"), F.col("v").alias("_pu"))
    items = item_factors.select(F.col("id").alias("i"), F.col("v").alias("_qi"), F.col("b").alias("_bi"))
    joined = pairs.join(users.hint("merge"), on="u").join(items, on="i")
    return joined.select("u", "i", (dot("_pu", "_qi", k) + F.col("_bi")).alias("score"))


def decode_user_factors(user_factors: DataFrame, user_index: DataFrame,
                        user_col: str = "user_id") -> DataFrame:
    """Put the original user keys back: (user key, v).

    The two sides are merged. Vectors computed from ids look as small as the ids to Spark, which would
    collect them on the driver to broadcast them.
    """
    return user_index.join(user_factors.hint("merge"), on="id").select(user_col, "v")


def decode_item_factors(item_factors: DataFrame, item_index: DataFrame,
                        item_col: str = "movie_id") -> DataFrame:
    """Put the original movie keys back: (movie key, v, b); merged as in :func:`decode_user_factors`."""
    return item_index.join(item_factors.hint("merge"), on="id").select(item_col, "v", "b")


def margin(k: int | None = None):
    """x = uv . (iv - jv) + ib - jb."""
    if k is not None:
        text = dot_sql("uv", lambda d: f"(`iv`[{d}] - `jv`[{d}])", k)
        return F.expr(f"(({text} + `ib`) - `jb`)")
    return dot(F.col("uv"), vec_sub(F.col("iv"), F.col("jv"))) + F.col("ib") - F.col("jb")
