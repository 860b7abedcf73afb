"""Total order that picks the latest rating of a user-movie pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_key(ts: str = "rating_timestamp", rating: str = "rating") -> Column:
    """Struct whose maximum is the latest row: newest timestamp, then higher rating.

    Struct comparison treats a null field as smaller than any value, which is exactly the rule
    "null timestamps are oldest, null ratings lowest". ``max`` over this struct is an ordinary
    aggregate, so Spark combines it map-side before the shuffle.
    """
    return F.struct(F.col(ts).alias("ts"), F.col(rating).alias("rating"))
