"""Source checks that need no external system: JDBC arguments and schema-checked loading."""

import tempfile

import pytest

from rankfold.sources.checked import load_ratings_checked, read_ratings_checked
from rankfold.sources.jdbc import read_ratings_jdbc


def test_partitioned_jdbc_read_needs_bounds(spark):
    # The URL is made up for the test; the call fails on its arguments before connecting.
    with pytest.raises(ValueError):
        read_ratings_jdbc(spark, "jdbc:example://nowhere/db", "ratings", {"user": "x"},
                          partition_column="rating_id", lower_bound=1)


def test_missing_required_column_fails(spark):
    path = tempfile.mkdtemp(prefix="ratings-files-") + "/r"
    spark.createDataFrame([(1, "u", "m", 1.0)], "rating_id long, user_id string, movie_id string, rating double") \
        .write.parquet(path)
    with pytest.raises(ValueError, match="type"):
        read_ratings_checked(spark, path)


def test_checked_load_splits_rows(spark):
    base = tempfile.mkdtemp(prefix="ratings-files-")
    rows = [(1, "u", "m", 1.0, "x", None), (2, None, "m", None, None, None), (2, None, "m", None, None, None),
            (3, " u", "", -1.0, "Explicit", None)]
    spark.createDataFrame(rows, "rating_id long, user_id string, movie_id string, rating double, "
                                "type string, rating_timestamp timestamp").write.parquet(f"{base}/r")
    result = load_ratings_checked(spark, f"{base}/r", f"{base}/out")
    assert result.counts == {"ok": 2, "null_key": 2}
    assert sorted(r["rating_id"] for r in result.quarantine.collect()) == [2, 2]
    assert sorted(r["rating_id"] for r in result.usable.collect()) == [1, 3]
