"""Keeping a table of the latest rating per (user, movie) current as new events arrive.

The merge rule is a maximum over (timestamp, rating) per pair (null times oldest, ties to the
higher rating, null ratings lowest). A maximum is associative, commutative and idempotent, so
merging batches in any split or order, or replaying one, gives the same table, and a late event
can never replace a newer one.

:class:`LatestTable` stores the table as a base snapshot plus small deltas of winning rows, named
by a pointer file that is replaced only after a merge is fully written.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.functions.ordering import latest_key
from rankfold.operators.prepare import latest_ratings, select_ratings
from rankfold.sources import fs

LATEST_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rating_timestamp", T.TimestampType()),
])


def latest_with_time(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, rating_timestamp) of the latest row per pair."""
    return latest_ratings(select_ratings(ratings), with_timestamp=True)


def merge_latest(target: DataFrame, events: DataFrame) -> DataFrame:
    """Latest row per pair over the target table and a batch of raw rating events together."""
    incoming = latest_with_time(events)
    both = target.select(*LATEST_SCHEMA.fieldNames()).unionByName(incoming)
    w = F.max(latest_key()).alias("_w")
    return (both.groupBy("user_id", "movie_id").agg(w)
                .select("user_id", "movie_id", F.col("_w.rating").alias("rating"),
                        F.col("_w.ts").alias("rating_timestamp")))


def merge_counts(target: DataFrame, events: DataFrame) -> dict:
    """One row of counts for a merge: dropped null-key rows, inserted and updated pairs, and
    incoming events ignored because the stored row is as new or newer."""
    total = events.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("user_id").isNull() | F.col("movie_id").isNull()).alias("dropped"))
    sel = select_ratings(events).select("user_id", "movie_id", latest_key().alias("_k"))
    cur = target.select("user_id", "movie_id", latest_key().alias("_t"))
    per_pair = sel.groupBy("user_id", "movie_id").agg(F.max("_k").alias("_k"), F.count(F.lit(1)).alias("_n"))
    j = per_pair.join(cur, on=["user_id", "movie_id"], how="left")
    flags = j.agg(
        F.count_if(F.col("_t").isNull()).alias("inserted"),
        F.count_if(F.col("_t").isNotNull() & (F.col("_k") > F.col("_t"))).alias("updated"),
        F.sum(F.when(F.col("_t").isNull(), F.col("_n") - 1)
               .when(F.col("_k") > F.col("_t"), F.col("_n") - 1)
               .otherwise(F.col("_n"))).alias("ignored"))
    t, f = total.first(), flags.first()
    return {"rows": int(t["rows"]), "dropped_null_key": int(t["dropped"] or 0),
            "inserted": int(f["inserted"] or 0), "updated": int(f["updated"] or 0),
            "ignored": int(f["ignored"] or 0)}


def _latest_of(rows: DataFrame) -> DataFrame:
    w = F.max(latest_key()).alias("_w")
    return (rows.groupBy("user_id", "movie_id").agg(w)
                .select("user_id", "movie_id", F.col("_w.rating").alias("rating"),
                        F.col("_w.ts").alias("rating_timestamp")))


class LatestTable:
    """A latest-rating table stored under ``root`` as a base snapshot plus merge deltas.

    A merge writes only the incoming rows that beat the stored row of their pair (or whose pair is
    new) as one delta; ``append`` writes the latest incoming row of every pair without reading the
    table. Either way the table is the per-pair maximum over the base and its deltas. Every
    ``compact_every`` deltas are folded into a new base. A small numbered state file, written after
    each delta is complete, names the base and the deltas. The newest one counts, so readers never
    see a half-merged table and a failed merge leaves the previous state current.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self._made: list[str] = []

    def state(self) -> dict | None:
        """The newest state, or None for a root without data."""
        path = fs.newest(self.spark, self.root, "_state-")
        if path:
            return json.loads(fs.read_text(self.spark, path))
        if any(x.startswith("delta-") for x in fs.list_names(self.spark, self.root)):
            raise IOError(f"{self.root} holds merged ratings but no state file that names them")
        return None

    def version(self) -> int | None:
        st = self.state()
        return None if st is None else int(st["version"])

    def _rows(self, st: dict) -> DataFrame:
        paths = [st["base"]] + list(st["deltas"])
        return self.spark.read.schema(LATEST_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        """The current table: one row per pair."""
        st = self.state()
        if st is None:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        if not st["deltas"]:
            return self._rows(st)
        return _latest_of(self._rows(st))

    def _commit(self, st: dict) -> int:
        fs.write_text(self.spark, f"{self.root}/_state-{st['version']:08d}.json", json.dumps(st))
        return int(st["version"])

    def initialise(self, ratings: DataFrame) -> int:
        """Create the first version from raw rating events."""
        path = f"{self.root}/base-{uuid.uuid4().hex[:12]}"
        latest_with_time(ratings).write.mode("errorifexists").parquet(path)
        self._made.append(path)
        return self._commit({"version": 1, "base": path, "deltas": []})

    def append(self, events: DataFrame) -> int:
        """Add the latest row of every pair in ``events`` without reading the stored table.

        For frequent small batches. Adding a batch again changes nothing.
        """
        return self._add(latest_with_time(events))

    def merge(self, events: DataFrame) -> dict:
        """Merge raw rating events; returns counts (dropped null keys, inserted, updated, ignored)."""
        st = self.state()
        if st is None:
            raise ValueError(f"no latest-rating table at {self.root}; initialise it first")
        current = self.read()
        counts = merge_counts(current, events)
        incoming = latest_with_time(events)
        stored = current.select("user_id", "movie_id", latest_key().alias("_t"))
        winners = (incoming.join(stored, on=["user_id", "movie_id"], how="left")
                           .where(F.col("_t").isNull() | (latest_key() > F.col("_t")))
                           .select(*LATEST_SCHEMA.fieldNames()))
        counts["version"] = self._add(winners)
        return counts

    def _add(self, rows: DataFrame) -> int:
        st = self.state()
        if st is None:
            raise ValueError(f"no latest-rating table at {self.root}; initialise it first")
        version = int(st["version"]) + 1
        delta = f"{self.root}/delta-{version:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(delta)
        self._made.append(delta)
        deltas = list(st["deltas"]) + [delta]
        base = st["base"]
        if len(deltas) >= self.compact_every:
            base = f"{self.root}/base-{uuid.uuid4().hex[:12]}"
            folded = _latest_of(self.spark.read.schema(LATEST_SCHEMA).parquet(st["base"], *deltas))
            folded.write.mode("errorifexists").parquet(base)
            self._made.append(base)
            deltas = []
        self._commit({"version": version, "base": base, "deltas": deltas})
        for path in list(self._made):
            if path != base and path not in deltas:
                fs.delete_own(self.spark, path)
                self._made.remove(path)
        return version
