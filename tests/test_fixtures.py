"""Small hand-built inputs with known answers: preparation, one training step, edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.config import RankConfig
from rankfold.operators import factors as FA
from rankfold.operators import gradients as G
from rankfold.operators import prepare as P
from rankfold.operators.sampling import SamplingError, sample_triples
from rankfold.plans.prepare import prepare_interactions
from rankfold.plans import training as TR

SCHEMA = "user_id string, movie_id string, rating double, type string, rating_timestamp timestamp"


def ts(day):
    return dt.datetime(2020, 1, day)


def small_ratings(spark):
    rows = [("u1", "m1", 5.0, "explicit", ts(1)), ("u1", "m1", 3.0, "explicit", ts(3)),
            ("u1", "m2", 4.0, "implicit", ts(2)), ("u2", "m1", 2.0, "explicit", ts(1)),
            ("u2", "m3", 1.0, "explicit", ts(2)), ("u3", "m2", 4.0, "explicit", ts(1)),
            ("u3", "m3", 5.0, "implicit", ts(4)), ("u4", "m4", 5.0, "explicit", ts(1)),
            ("u4", "m4", 4.0, "explicit", ts(2))]
    return spark.createDataFrame(rows, SCHEMA)


def test_prepare_small_table(spark):
    p = prepare_interactions(small_ratings(spark), 1)
    assert p.stats() == (6, 3, 3)
    rows = sorted(tuple(r) for r in p.interactions.select("e", "u", "i", "rating").collect())
    assert rows == [(1, 1, 1, 3.0), (2, 1, 2, 4.0), (3, 2, 1, 2.0), (4, 2, 3, 1.0),
                    (5, 3, 2, 4.0), (6, 3, 3, 5.0)]
    assert P.eval_size(3, 4) == 176 and P.eval_size(3, 1000) == 1000


def test_sampled_triples_are_valid_and_cover_all(spark):
    p = prepare_interactions(small_ratings(spark), 1)
    acc = TR.acceptance_rate(p)
    batch = sample_triples(p.interactions, p.n_interactions, p.n_items, 600, 7, 1, acc).collect()
    assert len(batch) == 600 and sorted(r["n"] for r in batch) == list(range(1, 601))
    triples = {(r["u"], r["i"], r["j"]) for r in batch}
    assert triples == {(1, 1, 3), (1, 2, 3), (2, 1, 2), (2, 3, 2), (3, 2, 1), (3, 3, 1)}


def test_edge_cases_of_latest(spark):
    rows = [("a", "x", 1.0, "t", ts(1)), ("a", "x", 2.0, "t", ts(1)),      # tie: higher wins
            ("b", "x", 7.0, "t", None), ("b", "x", 1.0, "t", ts(1)),      # null time loses
            ("c", "x", None, "t", ts(2)), ("c", "x", 0.0, "t", ts(2)),    # null rating lowest
            (None, "x", 1.0, "t", ts(1)), ("d", None, 1.0, "t", ts(1)),   # null keys dropped
            ("10", "y", -1.0, "t", ts(1)), ("9", "y", 0.0, "t", ts(1)), (" 9", "y", 1.0, "t", ts(1))]
    df = spark.createDataFrame(rows, SCHEMA)
    latest = {(r[0], r[1]): r[2] for r in P.latest_ratings(P.select_ratings(df)).collect()}
    assert latest[("a", "x")] == 2.0 and latest[("b", "x")] == 1.0 and latest[("c", "x")] == 0.0
    assert len(latest) == 6
    p = prepare_interactions(df, 1)
    ids = {r["user_id"]: r["id"] for r in p.user_index.collect()}
    assert ids[" 9"] < ids["10"] < ids["9"]


def test_support_equal_to_threshold_is_dropped(spark):
    rows = [("a", "x", 1.0, "t", ts(1)), ("b", "x", 1.0, "t", ts(1)), ("a", "y", 1.0, "t", ts(1))]
    latest = P.latest_ratings(P.select_ratings(spark.createDataFrame(rows, SCHEMA)))
    assert {r["movie_id"] for r in P.supported_items(latest, 1).collect()} == {"x"}
    assert P.supported_items(latest, 2).count() == 0


def _factors(spark):
    users = spark.createDataFrame([(1, [0.1, 0.2]), (2, [0.3, 0.4]), (3, [0.5, 0.6])], "id long, v array<double>")
    items = spark.createDataFrame([(1, [0.6, 0.1], 0.1), (2, [0.2, 0.7], -0.2), (3, [0.4, 0.3], 0.0),
                                   (4, [0.9, 0.9], 0.5)], "id long, v array<double>, b double")
    batch = spark.createDataFrame([(1, 1, 1, 3), (2, 1, 2, 3), (3, 2, 1, 2)], "n long, u long, i long, j long")
    return users, items, batch


@pytest.mark.parametrize("k", [2, None])
def test_one_training_step(spark, k):
    cfg = RankConfig(k=2)
    users, items, batch = _factors(spark)
    joined = FA.attach_factors(batch, users, items, k)
    w = {r["n"]: (r["x"], r["z"]) for r in G.triple_weights(joined, k).collect()}
    assert w[1][0] == pytest.approx(0.08, abs=1e-12) and w[1][1] == pytest.approx(0.480010660, abs=1e-8)
    assert w[2][1] == pytest.approx(0.534942945, abs=1e-8) and w[3][1] == pytest.approx(0.455121108, abs=1e-8)
    loss = G.evaluation_loss(batch, users, items, cfg).first()
    assert loss["ranking_loss"] == pytest.approx(1.470074713, abs=1e-8)
    assert loss["penalty"] == pytest.approx(0.006069000, abs=1e-8)
    assert loss["loss"] == pytest.approx(1.473109213, abs=1e-8)
    new = G.train_step(batch, FA.combine_factors(users, items), cfg, 3)
    got = {(r["entity"], r["id"]): (r["v"], r["b"]) for r in new.collect()}
    expect = {("user", 1): ([0.099700339, 0.202899376], None), ("user", 2): ([0.309027422, 0.386246367], None),
              ("user", 3): ([0.5, 0.6], None), ("item", 1): ([0.604523435, 0.106936264], 0.123368294),
              ("item", 2): ([0.197907449, 0.698065754], -0.197984454),
              ("item", 3): ([0.397456616, 0.294920732], -0.025373840), ("item", 4): ([0.9, 0.9], 0.5)}
    assert set(got) == set(expect)
    for key, (v, b) in expect.items():
        assert got[key][0] == pytest.approx(v, abs=1e-8)
        assert (got[key][1] is None) if b is None else got[key][1] == pytest.approx(b, abs=1e-8)
    assert got[("user", 3)][0] == [0.5, 0.6] and got[("item", 4)] == ([0.9, 0.9], 0.5)
    nu, ni = FA.split_factors(new)
    after = G.evaluation_loss(batch, nu, ni, cfg).first()
    assert after["ranking_loss"] == pytest.approx(1.440429732, abs=1e-8)
    assert after["penalty"] == pytest.approx(0.006100352, abs=1e-8)


def test_extreme_margins_give_finite_weights(spark):
    df = spark.createDataFrame([(1, 1, 1, 2, [1.0], [1000.0], 0.0, [0.0], 0.0),
                                (2, 1, 1, 2, [1.0], [-1000.0], 0.0, [0.0], 0.0)],
                               "n long,u long,i long,j long,uv array<double>,iv array<double>,ib double,jv array<double>,jb double")
    z = {r["n"]: r["z"] for r in G.triple_weights(df, 1).collect()}
    assert z == {1: 0.0, 2: 1.0}


def test_duplicate_triples_count_twice(spark):
    cfg = RankConfig(k=2)
    users, items, _ = _factors(spark)
    once = spark.createDataFrame([(1, 1, 1, 3), (2, 2, 1, 2)], "n long, u long, i long, j long")
    twice = spark.createDataFrame([(1, 1, 1, 3), (2, 1, 1, 3), (3, 2, 1, 2)], "n long, u long, i long, j long")
    l1 = G.evaluation_loss(once, users, items, cfg).first()
    l2 = G.evaluation_loss(twice, users, items, cfg).first()
    single = G.evaluation_loss(once.where("n = 1"), users, items, cfg).first()
    assert l2["ranking_loss"] == pytest.approx(l1["ranking_loss"] + single["ranking_loss"], abs=1e-12)


def test_no_negative_or_empty_input_fails(spark):
    full = [(u, m, 1.0, "t", ts(1)) for u in ("a", "b") for m in ("x", "y")]
    p = prepare_interactions(spark.createDataFrame(full, SCHEMA), 1)
    assert TR.acceptance_rate(p) == 0.0
    with pytest.raises(SamplingError):
        TR.start_run(p, RankConfig(k=2, steps=1))
    empty = prepare_interactions(spark.createDataFrame([], SCHEMA), 1)
    assert empty.stats() == (0, 0, 0)
    with pytest.raises(SamplingError):
        TR.start_run(empty, RankConfig(k=2, steps=1))


def test_keyed_randomness_ignores_partitioning(spark):
    idx = spark.range(1, 301).select(F.col("id"))
    a = {r["id"]: r["v"] for r in FA.init_user_factors(idx.repartition(7), 4, 3).collect()}
    b = {r["id"]: r["v"] for r in FA.init_user_factors(idx.coalesce(1), 4, 3).collect()}
    c = {r["id"]: r["v"] for r in FA.init_user_factors(idx, 4, 4).collect()}
    items = {r["id"]: r["v"] for r in FA.init_item_factors(idx, 4, 3).collect()}
    assert a == b and a != c and a != items
    flat = [x for v in a.values() for x in v]
    assert all(0.0 <= x < 1.0 for x in flat)
    assert abs(sum(flat) / len(flat) - 0.5) < 0.05
    assert all(len(set(v)) == 4 for v in a.values())
