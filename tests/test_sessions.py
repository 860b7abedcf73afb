"""Sessions from a stream of events that arrive out of order. All events are made up."""

import datetime as dt
import random

from rankfold.streaming.sessions import read_sessions, user_sessions_stream

START = dt.datetime(2024, 3, 1, 10)
EVENTS = "event_id long, user_id long, ts timestamp_ntz"


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def arrive(spark, base, name, rows):
    """Let one more file arrive and run the stream until it is drained."""
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(f"{base}/in/{name}")
    events = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
    user_sessions_stream(events, f"{base}/out", f"{base}/checkpoint", "2 hours").awaitTermination()
    return sorted(tuple(r) for r in read_sessions(spark, f"{base}/out").collect())


def test_late_events_join_sessions_across_restarts(spark, tmp_path):
    base = str(tmp_path)
    assert arrive(spark, base, "a", [(1, 1, at(0)), (2, 1, at(50)), (3, 2, at(0)), (4, 2, at(30)), (5, 3, None)]) == []
    # Event 6 is late and closes the gap of user 1; event 3 is repeated.
    assert arrive(spark, base, "b", [(6, 1, at(25)), (3, 2, at(0)), (7, 2, at(59.99))]) == []
    closed = arrive(spark, base, "c", [(8, None, at(600))])
    assert closed == [(1, at(0), at(50), 3), (2, at(0), at(0), 1), (2, at(30), at(59.99), 2)]
    # Too late by now: nothing that was written changes.
    assert arrive(spark, base, "d", [(9, 1, at(55)), (10, None, at(900))]) == closed


def test_stream_equals_a_walk_over_sorted_events(spark, tmp_path):
    rng = random.Random(7)
    rows = [(n, rng.randrange(4), at(rng.randrange(110))) for n in range(40)]
    expected = []
    for user in range(4):
        for n, _, ts in sorted((r for r in rows if r[1] == user), key=lambda r: r[2]):
            if expected and expected[-1][0] == user and ts - expected[-1][2] < dt.timedelta(minutes=30):
                expected[-1] = (user, expected[-1][1], ts, expected[-1][3] + 1)
            else:
                expected.append((user, ts, ts, 1))
    arrive(spark, str(tmp_path), "a", rows[:20])
    assert arrive(spark, str(tmp_path), "b", rows[20:] + [(99, None, at(900))]) == expected
