"""The core of the ratings against a plain loop, on chains that fall apart one pair at a time too."""

import random

import pytest

from rankfold.plans.prepare import keep_core


def plain_core(pairs, t):
    while True:
        users, movies = [[p[k] for p in pairs] for k in (0, 1)]
        left = {(u, m) for u, m in pairs if users.count(u) > t and movies.count(m) > t}
        if left == pairs:
            return left
        pairs = left


@pytest.mark.parametrize("threshold", [1, 3])
def test_equals_plain_loop(spark, threshold):
    rng = random.Random(threshold)
    pairs = {(f"u{rng.randrange(40)}", f"m{int(rng.random() ** 2 * 30)}") for _ in range(150)}
    pairs |= {(f"c{k}", f"d{k + x}") for k in range(4) for x in (0, 1)}
    table = spark.createDataFrame([(u, m, None) for u, m in pairs], "user_id string, movie_id string, rating double")
    assert {tuple(r[:2]) for r in keep_core(table, threshold).collect()} == plain_core(pairs, threshold)
    assert keep_core(table.limit(0), threshold).count() == 0
