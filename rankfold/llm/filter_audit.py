"""What each of several document filters removes, in every order in which they could run.

Filters overlap: what one removes depends on those before it. For every part of a corpus and every
range of document ids, each filter has a sorted list of the ids that fail it. What a filter removes
after others is its list without theirs; the sizes of such differences, added up over all ranges,
give the counts of every order without running any of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.session import materialize, new_run_dir, shuffle_partitions

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOL = re.compile(rb"[#$%&*|]")
IDS_PER_RANGE = 1_000_000
KEYS_AT_ONCE = 4096
NO_ID = -2 ** 63


def fails_by_text(text: bytes, length: int) -> int:
    """Which of the filters A to D a text of ``length`` characters fails, as bits from the lowest."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * length) << 2
            | (SYMBOL.search(text) is not None) << 3)


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``doc_id, part, fails``: which filters each row fails, as bits from the lowest.

    A: fewer than 200 words; B: under half of the words are distinct; C: over 2 % capitals A-Z;
    D: any of ``#$%&*|``; E: the text equals that of a smaller id anywhere in the table. Null
    texts and parts count as empty ones, and null ids as the smallest.
    """
    spark = docs.sparkSession

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            lengths = pc.utf8_length(batch["text"]).to_pylist()
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "part": batch["part"],
                "fails": pa.array(map(fails_by_text, texts, lengths), pa.int32()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())})

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    folder = new_run_dir(spark, "failed-filters")
    rows = materialize(rows.mapInArrow(scan, "doc_id long, part string, fails int, digest binary"), f"{folder}/texts")
    # Written, so that both sides of the join are plain scans and a text with many copies is split.
    first = materialize(rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .where("first < last").select("digest", "first"), f"{folder}/copied")
    return rows.join(first, "digest", "left").select(
        "doc_id", "part", F.expr("fails + if(first < doc_id, 16, 0)").alias("fails"))


def places(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place in ``ids`` of the first one that is not below each key; both ascend.

    The search gallops: from the last place found it doubles its reach until that passes the next
    keys, and searches only there.
    """
    found, at = [], 0
    for k in range(0, len(keys), KEYS_AT_ONCE):
        block, reach = keys[k:k + KEYS_AT_ONCE], KEYS_AT_ONCE
        while at + reach < len(ids) and ids[at + reach] < block[-1]:
            reach *= 2
        found.append(at + np.searchsorted(ids[at:at + reach + 1], block))
        at = found[-1][-1]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def held(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is one of ``ids``; both ascend."""
    if not len(ids) or not len(keys):
        return np.zeros(len(keys), bool)
    return ids[np.minimum(places(ids, keys), len(ids) - 1)] == keys


def differences(lists: list[np.ndarray]) -> np.ndarray:
    """``size[f, before]``: ids of list ``f`` in none of the lists of the set ``before`` (as bits)."""
    size = np.zeros((len(lists), 1 << len(lists)), np.int64)
    for f, failing in enumerate(lists):
        left = {0: failing}
        for before in range(1 << len(lists)):
            if before >> f & 1:
                continue
            if before:
                last = before.bit_length() - 1
                ids = left[before ^ 1 << last]
                left[before] = ids[~held(lists[last], ids)]
            size[f, before] = len(left[before])
    return size


def posting_lists(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, n_docs, lists`` per part and range of ids: the sorted ids that fail each filter, then
    those labelled good and those labelled toxic.

    Rows of a part with equal ids are one document, which fails what any of them fails.
    """
    spark = failed.sparkSession
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"),
                                         F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    n = len(FILTERS)
    marked = failed.join(marks, "doc_id", "left").select("part", "doc_id", F.expr(
        f"fails + {1 << n} * coalesce(good, 0) + {2 << n} * coalesce(toxic, 0)").cast("int").alias("bits"))
    marked = materialize(marked, new_run_dir(spark, "marked"))
    ranges = max(shuffle_partitions(spark), -(-marked.count() // IDS_PER_RANGE))

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"part": [], "doc_id": [], "bits": []}), *batches])
        for part, own in rows.groupby("part"):
            ids, bits = own["doc_id"].to_numpy(np.int64), own["bits"].to_numpy(np.int64)
            lists = [np.unique(ids[bits >> k & 1 == 1]) for k in range(n + 2)]
            yield pd.DataFrame({"part": [part], "n_docs": [len(np.unique(ids))], "lists": [lists]})

    return materialize(marked.repartitionByRange(ranges, "doc_id").mapInPandas(
        collect, "part string, n_docs long, lists array<array<long>>"), new_run_dir(spark, "posting-lists"))


def audit_orders(lists: DataFrame) -> DataFrame:
    """Counts per ``part``, ``filter_order`` and ``step`` from the posting lists.

    ``kept`` and ``removed`` after and by the step; ``redundant``: failing its filter but removed
    before; ``unique_fails``: failing no other filter; ``good_lost`` and ``toxic_lost``: removed by
    the step and so labelled; ``shapley``: what its filter removes, summed over all orders.
    An empty table gives no rows.
    """
    spark, n = lists.sparkSession, len(FILTERS)

    f, before = np.nonzero(~np.arange(1 << n) >> np.arange(n)[:, None] & 1)  # a filter and those before it
    counts = ["removed", "good_lost", "toxic_lost"]

    def subtract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = {c: [] for c in counts}
            for found in batch["lists"]:
                found = [np.asarray(x, np.int64) for x in found]
                labelled = [[ids[held(label, ids)] for ids in found[:n]] for label in found[n:]]
                for c, lists in zip(counts, [found[:n], *labelled]):
                    sizes[c].append(differences(lists)[f, before])
            yield batch[["part", "n_docs"]].assign(**sizes)

    totals = lists.mapInPandas(
        subtract, "part string, n_docs long, " + ", ".join(f"{c} array<long>" for c in counts)
    ).groupBy("part").agg(F.sum("n_docs").alias("n_docs"), *[
        F.array(*[F.sum(F.get(c, F.lit(k))) for k in range(len(f))]).alias(c) for c in counts])
    cases = F.lit([[int(x), int(y)] for x, y in zip(f, before)])
    sums = materialize(totals.select("part", "n_docs", F.inline(F.arrays_zip(cases.alias("case"), *counts))).select(
        "part", "n_docs", F.col("case")[0].alias("filter"), F.col("case")[1].alias("before"), *counts),
        new_run_dir(spark, "differences"))
    orders = []
    for order in permutations(range(n)):
        for step, f in enumerate(order):
            orders.append(("".join(FILTERS[x] for x in order), step + 1, f, sum(1 << x for x in order[:step])))
    steps = F.broadcast(spark.createDataFrame(orders, "filter_order string, step int, filter int, before int"))
    # In how many orders exactly the filters of ``before`` stand before one.
    ways = [math.factorial(x.bit_count()) * math.factorial(max(n - 1 - x.bit_count(), 0)) for x in range(1 << n)]
    alone = F.expr(f"before = {(1 << n) - 1} - shiftleft(1, `filter`)")
    filters = sums.groupBy("part", "filter").agg(
        F.max(F.when(F.col("before") == 0, F.col("removed"))).alias("fails"),
        F.max(F.when(alone, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * F.get(F.lit(ways), F.col("before"))).alias("shapley"))
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return sums.join(steps, ["filter", "before"]).join(filters, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("n_docs") - so_far).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")
