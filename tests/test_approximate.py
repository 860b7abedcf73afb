"""Approximate counts stay within their stated error bounds of the exact values."""

import os

import pytest

from rankfold.plans import jobs
from rankfold.plans import jobs_sql
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_item_support_estimates(spark, folder):
    est = {r["movie_id"]: r["n_users_est"] for r in jobs.approx_item_support(spark, folder).collect()}
    exact = dict(duck(folder).execute(jobs_sql.EXACT_ITEM_SUPPORT_SQL).fetchall())
    assert set(est) == set(exact)
    errs = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errs) <= 0.25
    assert sum(e <= 0.10 for e in errs) >= 0.99 * len(errs)
    small = [m for m in exact if exact[m] <= 100]
    assert all(est[m] == exact[m] for m in small)


def test_dataset_stats_estimates(spark, folder):
    row = jobs.approx_dataset_stats(spark, folder).first()
    pairs, users, movies = duck(folder).execute(jobs_sql.EXACT_DATASET_STATS_SQL).fetchall()[0]
    assert abs(row["n_pairs_est"] - pairs) <= 0.05 * pairs
    assert abs(row["n_users_est"] - users) <= 0.05 * users
    assert abs(row["n_movies_est"] - movies) <= 0.05 * movies


def test_popular_items(spark, folder):
    got = {r["movie_id"]: r["n_rows_est"] for r in jobs.approx_popular_items(spark, folder).collect()}
    exact = dict(duck(folder).execute(jobs_sql.EXACT_MOVIE_ROWS_SQL).fetchall())
    total = sum(exact.values())
    assert len(got) <= 200
    for m, c in exact.items():
        if c >= 0.01 * total:
            assert m in got
        if c < 0.005 * total:
            assert m not in got
    for m, e in got.items():
        assert abs(e - exact[m]) <= 0.001 * total


def test_degree_quantiles(spark, folder):
    rows = jobs.approx_user_degree_quantiles(spark, folder).collect()
    degrees = sorted(d for _, d in duck(folder).execute(jobs_sql.EXACT_USER_DEGREES_SQL).fetchall())
    n = len(degrees)
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        below = sum(d < r["degree_est"] for d in degrees)
        upto = sum(d <= r["degree_est"] for d in degrees)
        target = r["q"] * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n
