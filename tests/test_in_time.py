"""Joins by time against comparing every pair of rows. All rows are made up."""

import datetime as dt
import random
from itertools import product

from rankfold.operators.in_time import latest_before, rated_together

START = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
RATINGS = "user_id string, movie_id string, rating_timestamp timestamp"


def test_newest_event_before_each_moment_across_slices(spark):
    rng = random.Random(5)
    keys = ["busy"] * 6 + ["calm", "absent"]
    events = [(rng.choice(keys[:-1]), rng.randrange(-60, 60), rng.choice("abc")) for _ in range(150)]
    moments = [(n, rng.choice([*keys, None]), rng.randrange(-70, 70)) for n in range(120)]
    found = latest_before(spark.createDataFrame(moments, "n int, user string, at long"),
                          spark.createDataFrame(events, "user string, at long, value string"), ["user"], slice_width=7)
    expected = {n: max(((t, v) for u, t, v in events if u == user and t < at), default=None) for n, user, at in moments}
    rows = found.collect()
    assert len(rows) == len(moments)
    assert {r["n"]: r["found"] and tuple(r["found"]) for r in rows} == expected


def test_pairs_within_an_hour_count_each_user_once(spark):
    rng = random.Random(6)
    rows = [(rng.choice("uvw"), rng.choice("abcde"), START + dt.timedelta(minutes=30 * rng.randrange(60)))
            for _ in range(60)]
    hour = dt.timedelta(hours=1)
    close = {(a[1], b[1], a[0]) for a, b in product(rows, rows)
             if a[0] == b[0] and a[1] < b[1] and abs(a[2] - b[2]) <= hour}
    expected = {(a, b): sum(x[:2] == (a, b) for x in close) for a, b, _ in close}
    odd = [(None, "a", START), ("u", None, START), ("u", "z", None)]
    found = rated_together(spark.createDataFrame(rows + rows[:9] + odd, RATINGS)).collect()
    assert {(r["movie_a"], r["movie_b"]): r["n_users"] for r in found} == expected and len(found) == len(expected)
    assert rated_together(spark.createDataFrame([], RATINGS)).count() == 0
