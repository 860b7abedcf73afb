"""Joins of events by time: the newest event before a moment, and events close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600 * 1_000_000  # times are microseconds
DAY = 24 * HOUR


def rating_events(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, at`` of rating rows that have all three; ``at`` is in microseconds."""
    return ratings.select("user_id", "movie_id", F.unix_micros("rating_timestamp").alias("at")).dropna()


def latest_before(moments: DataFrame, events: DataFrame, by: list[str], slice_width: int = DAY) -> DataFrame:
    """Add ``found`` to every row of ``moments``: the greatest ``(at, value)`` of the events before ``at``.

    Events belong to moments with equal ``by`` columns; an event at the moment itself is not before
    it. Without such an event, or with a null in ``by``, ``found`` is null. Time is cut into slices,
    so the events of one busy key are spread over many tasks; between slices only each one's last
    event is passed on.
    """
    def sliced(rows: DataFrame) -> DataFrame:
        return rows.withColumn("slice", F.floor(F.col("at") / slice_width))

    event = F.struct("at", "value")
    asked = sliced(moments).select(*by, "slice", "at", F.struct(*moments.columns).alias("moment"))
    both = asked.unionByName(sliced(events).select(*by, "slice", "at", event.alias("event")),
                             allowMissingColumns=True)
    earlier = Window.rangeBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(*by, "slice").agg(F.max("event").alias("event"))
    passed_on = ends.select(*by, "slice", F.max("event").over(
        earlier.partitionBy(*by).orderBy("slice")).alias("before")).where("before is not null")
    near = both.withColumn("near", F.max("event").over(earlier.partitionBy(*by, "slice").orderBy("at")))
    return near.where("moment is not null").join(passed_on, [*by, "slice"], "left").select(
        "moment.*", F.coalesce("near", "before").alias("found"))


def request_outcomes(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """What each request's user had rated last at that moment, and when they then rated the movie.

    Returns one row per ``request_id`` with its ``user_id, movie_id, requested_at``;
    ``last_movie_id, last_rated_at`` of the user's newest rating before the request (the greatest
    movie id among equally new ones); and ``rated_at``, the first rating of the requested movie by
    the user at or after it. What does not exist is null.
    """
    requests = requests.select("request_id", "user_id", "movie_id", "requested_at").dropDuplicates(["request_id"])
    events = rating_events(ratings)
    before = latest_before(requests.withColumn("at", F.unix_micros("requested_at")),
                           events.select("user_id", "at", F.col("movie_id").alias("value")), ["user_id"])
    seen = before.withColumn("last", F.col("found")).drop("found")
    # With time reversed, the first rating at or after the request is the newest one before it.
    after = latest_before(seen.withColumn("at", 1 - F.col("at")), events.select(
        "user_id", "movie_id", (-F.col("at")).alias("at"), F.lit(None).cast("string").alias("value")),
        ["user_id", "movie_id"])
    return after.select(
        "request_id", "user_id", "movie_id", "requested_at", F.col("last.value").alias("last_movie_id"),
        F.timestamp_micros("last.at").alias("last_rated_at"), F.timestamp_micros(-F.col("found.at")).alias("rated_at"))


def rated_together(ratings: DataFrame, within: int = HOUR) -> DataFrame:
    """``movie_a, movie_b, n_users``: pairs of movies that users rated at most ``within`` apart.

    Time is cut into slices of that width. Two ratings of one slice are always close enough, and those
    of neighbouring slices are if the last of one and the first of the other are. So a user's
    ratings of a movie count as one row per slice, and only equal and neighbouring slices are joined.
    """
    visits = rating_events(ratings).withColumn("slice", F.floor(F.col("at") / within)).groupBy(
        "user_id", "slice", "movie_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    later = visits.select("user_id", F.explode(F.array("slice", F.col("slice") - 1)).alias("slice"),
                          F.col("slice").alias("own"), F.col("movie_id").alias("other"), F.col("first").alias("next"))
    same = (F.col("own") == F.col("slice")) & (F.col("movie_id") < F.col("other"))
    neighbours = ((F.col("own") > F.col("slice")) & (F.col("movie_id") != F.col("other"))
                  & (F.col("next") - F.col("last") <= within))
    pairs = visits.join(later, ["user_id", "slice"]).where(same | neighbours).select(
        F.least("movie_id", "other").alias("movie_a"), F.greatest("movie_id", "other").alias("movie_b"), "user_id")
    return pairs.distinct().groupBy("movie_a", "movie_b").agg(F.count("*").alias("n_users"))
