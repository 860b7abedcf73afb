"""Stream jobs: restart from a checkpoint, late and replayed events, de-duplicated requests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from rankfold.operators.upsert import LatestTable
from rankfold.sources.checked import RATINGS_SCHEMA


def _t(day):
    return dt.datetime(2024, 1, day)


ROWS_A = [(1, "u1", "m1", 3.0, "explicit", _t(5)), (2, "u1", "m2", 4.0, "explicit", _t(6)),
          (3, "u2", "m1", 5.0, "explicit", _t(6)), (4, None, "m1", 1.0, "explicit", _t(6))]
# The second file holds a late event (older than the stored one), a replay and a new pair.
ROWS_B = [(5, "u1", "m1", 1.0, "explicit", _t(1)), (3, "u2", "m1", 5.0, "explicit", _t(6)),
          (6, "u3", "m2", 2.0, "implicit", None), (7, "u1", "m2", 9.0, "explicit", _t(7))]


def _write(spark, rows, path):
    spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.parquet(path)


def _state(query):
    """The number of stateful steps of a finished stream, the partitions of each and where they are kept."""
    steps = query.lastProgress["stateOperators"]
    return len(steps), {s["numShufflePartitions"] for s in steps}, all(
        any(name.startswith("rocksdb") for name in s["customMetrics"]) for s in steps)


def test_lost_state_is_an_error_and_not_an_empty_table(spark):
    base = tempfile.mkdtemp(prefix="latest-table-")
    spark.createDataFrame(ROWS_A, RATINGS_SCHEMA).write.parquet(f"{base}/delta-00000002-x")
    with pytest.raises(IOError):
        LatestTable(spark, base).read()


def test_latest_table_deltas_and_compaction(spark):
    base = tempfile.mkdtemp(prefix="latest-table-")
    table = LatestTable(spark, f"{base}/t", compact_every=2)
    table.initialise(spark.createDataFrame(ROWS_A, RATINGS_SCHEMA))
    c1 = table.merge(spark.createDataFrame(ROWS_B, RATINGS_SCHEMA))
    assert (c1["inserted"], c1["updated"], c1["dropped_null_key"]) == (1, 1, 0)
    assert len(table.state()["deltas"]) == 1
    c2 = table.merge(spark.createDataFrame(ROWS_B, RATINGS_SCHEMA))
    assert (c2["inserted"], c2["updated"]) == (0, 0)
    assert table.state()["deltas"] == []
    got = {(r[0], r[1]): (r[2], r[3]) for r in table.read().collect()}
    assert got[("u1", "m1")] == (3.0, _t(5)) and got[("u1", "m2")] == (9.0, _t(7))
    assert len(got) == 4
