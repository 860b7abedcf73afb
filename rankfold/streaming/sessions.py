"""Grouping a stream of user events into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SESSIONS_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint"


def user_sessions_stream(events: DataFrame, out: str, checkpoint: str, lateness: str = "1 day",
                         gap_seconds: int = 1800, available_now: bool = True) -> StreamingQuery:
    """Write every session of ``events`` (``event_id, user_id, ts``) to ``out`` once it is over.

    A session is a longest run of a user's events, each less than ``gap_seconds`` after the one before.
    Open sessions are kept between micro-batches with the ids of their events, so repeated events count
    once. A session is written and forgotten when the newest time seen is ``lateness`` past
    its end; until then a late event can extend it or join it to another. Events later than that
    are left out. Rows without a user belong to no session but move the time on, so a source can
    send one to close the last sessions; rows without a time are ignored.
    """
    # A watermark needs an instant; ts is read as UTC, whatever the session's time zone is.
    instant = F.concat(F.col("ts").cast("string"), F.lit("+00:00")).cast("timestamp")
    timed = events.select("event_id", "user_id", "ts", instant.alias("at")).withWatermark("at", lateness)
    # The condition names the time so that rows without a user are dropped after it has been seen.
    known = timed.where(F.when(F.col("at").isNotNull(), F.col("user_id")).isNotNull())
    # Windows that touch are merged, so a window ends just before the gap does.
    window = F.session_window("at", f"{gap_seconds - 1} seconds 999999 microseconds")
    sessions = known.groupBy("user_id", window).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.size(F.collect_set("event_id")).cast("long").alias("n_events")).drop("session_window")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:010d}")

    writer = sessions.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions written so far."""
    return spark.read.schema(SESSIONS_SCHEMA).parquet(out).select("user_id", "session_start", "session_end", "n_events")
