"""Similar movies against all comparisons, ties and needless comparisons included."""

import os

import numpy as np
import pytest

from rankfold.operators.similar import BLOCKS, similar_movies, usable_vectors
from rankfold.plans import jobs
from rankfold.session import scratch_root

SCHEMA = "movie_id string, v array<double>, b double"


def most_similar(movies, n):
    rows = []
    for i, v in movies.items():
        cosines = [(round(float(v @ w / np.sqrt((v @ v) * (w @ w))), 9), j) for j, w in movies.items() if j != i]
        rows += [(i, rank, j, c) for rank, (c, j) in enumerate(sorted(cosines, key=lambda x: (-x[0], x[1]))[:n], 1)]
    return rows


@pytest.mark.parametrize("group, spread", [(512, 1.0), (8, 0.05), (8, 1.0)])
def test_equals_all_comparisons(spark, group, spread):
    rng = np.random.default_rng(3)
    centres = 3 * rng.normal(size=(12, 4))
    movies = {f"m{a:03d}": centres[a % 12] + spread * rng.normal(size=4) for a in range(150)}
    movies |= {f"é{a}": movies["m000"] * 4.0 ** a for a in range(14)}  # ties beyond the tenth place
    table = spark.createDataFrame([(i, v.tolist(), None) for i, v in movies.items()], SCHEMA)
    found = similar_movies(usable_vectors(table, 4), 10, group)
    got, want = sorted(map(tuple, found.rows.collect())), sorted(most_similar(movies, 10))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=1.5e-9)
    assert found.skipped > (0.1 if spread < 1 else -1)


def test_vectors_are_sent_once_per_block(spark):
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(f"m{a:03d}", rng.normal(size=4).tolist(), None) for a in range(200)], SCHEMA)
    root = scratch_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    similar_movies(usable_vectors(table, 4), 3, group_movies=2)
    folder, = [f"{root}/{name}" for name in set(os.listdir(root)) - before if name.startswith("similar-movies-")]
    # A row per group in each cell, where there was one per pair of groups.
    groups = spark.read.parquet(f"{folder}/groups").count()
    assert groups > 50 and spark.read.parquet(f"{folder}/compared").count() <= (BLOCKS + 1) * groups


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", [1.0, 0.0], 1.0), ("b", [1e-200, 1e-200], None), ("c", [1e200, 0.0], 0.0), ("d", [0.0, 0.0], 0.0),
            ("e", None, 0.0), ("f", [nan, 1.0], 0.0), ("g", [inf, 1.0], 0.0), ("h", [1.0], 0.0), ("i", [None, 1.0], 0.0),
            ("j", [1.0, 1.0], 0.0), ("j", [1.0, 1.0], 0.0)]
    usable = usable_vectors(spark.createDataFrame(rows, SCHEMA), 2)
    got = {(r["movie_id"], r["rank"]): (r["similar_id"], r["similarity"]) for r in similar_movies(usable).rows.collect()}
    assert got == {("a", 1): ("c", 1.0), ("a", 2): ("b", 0.707106781), ("b", 1): ("a", 0.707106781),
                   ("b", 2): ("c", 0.707106781), ("c", 1): ("a", 1.0), ("c", 2): ("b", 0.707106781)}
    assert similar_movies(usable.limit(1)).rows.count() == 0
    assert similar_movies(usable.limit(0)).rows.count() == 0


def test_job_on_tables(spark, data_root):
    rows = jobs.similar_movies(spark, os.path.join(data_root, "odd")).collect()
    ranks = {}
    for r in rows:
        ranks.setdefault(r["movie_id"], []).append(r["rank"])
    assert ranks and all(sorted(x) == list(range(1, len(x) + 1)) and len(x) <= 10 for x in ranks.values())
