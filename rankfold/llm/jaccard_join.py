"""An exact similarity join of documents by the word n-grams they share.

Documents are rows and n-grams columns of a sparse incidence matrix; the product of the matrix with
its transpose counts the n-grams that two documents share. The columns are dealt into blocks. The
sizes of two similar documents bound the number of n-grams in which they differ, so with one block
more than that, some block must be equal in both: all other pairs are discarded before any product
is formed. The rows that remain are multiplied in bounded blocks, and pairs whose count stays below
the bound that follows from their sizes are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.components import connected_components, join_groups
from rankfold.llm.matches import left_join_few, split_by_match
from rankfold.llm.shared_keys import PACKED, bins_for, in_bulk, receive, send
from rankfold.llm.suffix_array import ranges, runs
from rankfold.session import materialize, new_run_dir, shuffle_partitions

ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
SMALL = 3  # blocks of fewer n-grams are often equal by chance
GRAMS_PER_TASK = 2_000_000
EARLY_KEYS = 4  # block keys by which a document meets its near copies before all keys are compared


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(31))) * ODD[1]
    x = (x ^ (x >> np.uint64(29))) * ODD[2]
    return x ^ (x >> np.uint64(32))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; A-Z count as a-z.

    A text with fewer than n words has its whole sequence as its only n-gram; without words the
    set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(h))
    if not width:
        return h
    total = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total * ODD[0] + h[k:len(h) - width + 1 + k])
    return np.unique(total)


@lru_cache(maxsize=8)
def size_classes(percent: int, largest: int) -> list[tuple[int, int]]:
    """``(largest size, blocks)`` of each class of set sizes, up to the class of ``largest``.

    Sets of sizes a <= b with a similarity of ``percent`` differ in at most
    a * (100 - percent) / percent n-grams. Some blocks are added so that small ones can be skipped.
    """
    classes, top = [], 0
    while top < largest:
        top = max(top + 1, top * 5 // 4)
        blocks = top * (100 - percent) // percent + 1
        classes.append((top, blocks + (1 + blocks // 8 if blocks > 1 else 0)))
    return classes


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the column blocks of a set, in its own class of sizes and the one below.

    Any two sets that are similar enough have a key in common.
    """
    size, keys = len(grams), []
    if not size:
        return grams
    classes = size_classes(percent, 1 << int(size).bit_length())
    own = next(k for k, (top, _) in enumerate(classes) if size <= top)
    for k in range(own, -1, -1):
        top, blocks = classes[k]
        if k < own and 100 * top < percent * size:
            break  # no set of this class or a smaller one is similar
        differ = top * (100 - percent) // percent
        block = ((grams >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)
        filled = np.bincount(block, minlength=blocks)
        sums = np.zeros(blocks, np.uint64)
        np.add.at(sums, block, grams)
        found = mix(mix(sums + ODD[0] * np.arange(blocks, dtype=np.uint64)) + np.uint64(k))
        # At least blocks - differ blocks are equal; with fewer small ones, a larger one is.
        least = next(x for x in range(SMALL, -1, -1) if (filled < x).sum() < blocks - differ)
        keys.append(found[filled >= least])
    return np.concatenate(keys)


def link_rows(sets: list[np.ndarray], first: np.ndarray, percent: int) -> np.ndarray:
    """Group labels of rows after linking those with ``100 * shared >= percent * union``.

    A row of the sparse product is formed at a time. Rows of the largest group need none, since
    each of their open pairs has a row outside it; those marked in ``first`` come first.
    """
    n, sizes = len(sets), np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(n), sizes)
    names, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    by_column, starts = rows[order], np.searchsorted(column[order], np.arange(len(names) + 1))
    ends = np.cumsum(sizes)
    label, todo = np.arange(n), np.ones(n, bool)
    while True:
        largest = np.bincount(label, minlength=n).argmax()
        left = np.flatnonzero(todo & (label != largest)) if n > 1 else []
        if not len(left):
            return label
        row = left[np.argmax(first[left])]
        todo[row] = False
        held = column[ends[row] - sizes[row]:ends[row]]
        shared = np.bincount(np.concatenate([by_column[starts[c]:starts[c + 1]] for c in held]), minlength=n)
        similar = np.flatnonzero(100 * shared >= percent * (sizes[row] + sizes - shared))
        label = join_groups(label, np.full(len(similar), row), similar)


def ngram_jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 3,
                             percent: int = 90, grams_per_task: int = GRAMS_PER_TASK) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id``: the size of the document's set and the smallest
    id reachable by links. The join is exact. Documents with equal sets are compared once, so
    groups of copies cost no more than one document. Null and empty texts have empty sets and link
    with nothing; rows with equal ids are one node, and null ids stay alone. Other columns are not
    read, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(x, n) for x in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(x) for x in sets],
                "set_hash": [int(mix(x).sum(dtype=np.uint64).astype(np.int64)) for x in sets],
                "keys": [np.sort(block_keys(x, percent))[:EARLY_KEYS].view(np.int64) for x in sets]})

    described = materialize(source.mapInPandas(describe, "doc_id long, n_shingles long, set_hash long, keys array<long>"),
                            new_run_dir(spark, "ngram-sets"))
    some = described.where("n_shingles > 0 and doc_id is not null")
    copies = equal_to_first(some, ["set_hash", "n_shingles"])
    # Most near copies have one of their smallest keys in common. Joined by those, they count as one
    # document where all keys are compared; copies with equal sets have the same keys and stay out.
    early = connected_components(equal_to_first(some.select("doc_id", F.explode("keys").alias("key")), ["key"]))
    joined = materialize(early.join(copies, F.col("node") == F.col("b"), "left").select(
        F.col("node").alias("doc_id"), "component", F.isnotnull("b").alias("copy")), new_run_dir(spark, "near-copies"))
    distinct = left_join_few(source, joined, ["doc_id"]).where("copy is null or not copy").select(
        F.coalesce("component", "doc_id").alias("doc_id"), "text")
    met = links_by_blocks(distinct, n, percent, described.agg(F.sum("n_shingles")).first()[0] or 0)
    candidates = connected_components(met.unionAll(
        joined.where("not copy").select(F.col("component").alias("a"), F.col("doc_id").alias("b"))))
    linked = link_candidates(source, candidates, described, n, percent, grams_per_task)
    components = connected_components(linked.unionAll(copies))
    return described.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def equal_to_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(a, b)``: the smallest ``doc_id`` of rows that are equal in ``keys``, with each of the others.

    The smallest ids are written before they are joined, so that Spark can split large groups.
    """
    spark = rows.sparkSession
    first = materialize(rows.groupBy(*keys).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where(
        "a < last").drop("last"), new_run_dir(spark, "first-of-equals"))
    return materialize(rows.join(first, keys).where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct(),
                       new_run_dir(spark, "equals"))


def links_by_blocks(source: DataFrame, n: int, percent: int, n_grams: int) -> DataFrame:
    """``(a, b)``: documents with an equal column block, each linked to the first that holds it.

    Tasks link what they hold themselves and send one holder of each key on.
    """
    spark = source.sparkSession
    bins = bins_for(3 * n_grams * (100 - percent) // percent, shuffle_partitions(spark))

    def link(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of each key's first holder, and its links to the others; keys and ids ascend."""
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        holder = np.repeat(ids[first], np.diff(first, append=len(keys)))
        return first, np.unique(np.stack([holder, ids], axis=1)[holder != ids], axis=0)

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                keys = block_keys(ngram_set(text, n), percent)
                yield keys, np.full(len(keys), doc, np.int64)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, ids in in_bulk(keys_of(batches)):
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            first, links = link(keys, ids)
            rows = send(keys[first], [ids[first]], bins)
            yield rows.assign(links=[links[k::len(rows)].tobytes() for k in range(len(rows))])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        known = np.frombuffer(b"".join(rows["links"]), np.int64).reshape(-1, 2)
        links = np.concatenate([known, link(*receive(rows))[1]])
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    packed = source.where("doc_id is not null").mapInPandas(fold, PACKED + ", links binary")
    return materialize(packed.groupBy("bin").applyInPandas(join, "a long, b long").distinct(),
                       new_run_dir(spark, "block-links"))


def link_candidates(source: DataFrame, candidates: DataFrame, sizes: DataFrame, n: int, percent: int,
                    grams_per_task: int) -> DataFrame:
    """Verified links ``(a, b)`` that connect what is similar within each group of candidates.

    A group is dealt into blocks of about ``grams_per_task`` n-grams, each with the group's first
    document. Most groups are one block. In larger ones two blocks at a time then meet, with only
    those documents that have a column block in common and are not connected yet, so no pair is left
    out and no task holds more than two blocks of a large group.
    """
    spark = source.sparkSession
    groups = candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    groups = groups.unionAll(groups.select(F.col("group").alias("doc_id"), "group").distinct())
    sized = groups.join(sizes.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    parts = sized.groupBy("group").agg(F.ceil(F.sum("n") / grams_per_task).cast("int").alias("parts"))
    placed = materialize(sized.join(parts, "group").withColumn(
        "home", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")), new_run_dir(spark, "candidates"))
    total = placed.agg(F.sum("n")).first()[0] or 0
    bundles = max(shuffle_partitions(spark), -(-total // grams_per_task))
    bins = bins_for(3 * total * (100 - percent) // percent, shuffle_partitions(spark))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in rows.groupby(["group", "part"], sort=False):
            ids = cell["doc_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            label = link_rows([ngram_set(x, n) for x in cell["text"].to_numpy()[order]],
                              cell["guest"].to_numpy()[order], percent)
            moved = ids != ids[label]
            found.append(pd.DataFrame({"a": ids[label][moved], "b": ids[moved]}))
        return pd.concat(found)

    def multiply(rows: DataFrame) -> DataFrame:
        cells = rows.join(split_by_match(source, rows, ["doc_id"])[0].hint("merge"), "doc_id")
        cell = F.xxhash64("group", "part")
        return materialize(cells.withColumn(
            "bundle", F.when(F.col("parts") > 1, cell).otherwise(F.pmod(cell, F.lit(bundles)))
        ).groupBy("bundle").applyInPandas(link, "a long, b long"), new_run_dir(spark, "links"))

    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    links = multiply(placed.select("doc_id", "group", "parts", F.lit(True).alias("guest"), F.explode(
        F.when(F.col("doc_id") == F.col("group"), everywhere).otherwise(F.array("home"))).alias("part")))
    split = placed.where("parts > 1")
    if split.isEmpty():
        return links
    reached = split.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "group", "parts", "home", F.coalesce("component", "doc_id").alias("component"))

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, home, component, text in zip(*[batch[c] for c in ("doc_id", "home", "component", "text")]):
                keys = block_keys(ngram_set(text, n), percent)
                yield keys, *[np.full(len(keys), x, np.int64) for x in (home, component, doc)]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, *columns in in_bulk(keys_of(batches)):
            order = np.argsort(keys, kind="stable")
            yield send(keys[order], [x[order] for x in columns], bins)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        """Each document with the other block of its group that holds a key of it unconnected."""
        keys, home, component, doc = receive(rows)
        start = runs(keys, home)  # a key in one block
        low, high = np.minimum.reduceat(component, start), np.maximum.reduceat(component, start)
        first = runs(keys[start])
        last = np.append(first[1:], len(start))
        key = np.repeat(np.arange(len(first)), np.add.reduceat(np.diff(start, append=len(keys)), first))
        row = np.repeat(np.arange(len(keys)), (last - first)[key])
        there = ranges(first[key], last[key])
        apart = (home[start][there] != home[row]) & ((low[there] != component[row]) | (high[there] != component[row]))
        found = np.unique(np.stack([doc[row], home[start][there]], axis=1)[apart], axis=0)
        return pd.DataFrame({"doc_id": found[:, 0], "other": found[:, 1]})

    # Only the documents of large groups need their keys again.
    split = materialize(reached, new_run_dir(spark, "large-groups"))
    met = split.join(source, "doc_id").mapInPandas(pack, PACKED).groupBy("bin").applyInPandas(
        meet, "doc_id long, other int").distinct()
    pair = F.least("home", "other").cast("long") * F.col("parts") + F.greatest("home", "other")
    again = materialize(met.join(split, "doc_id").select(
        "doc_id", "group", "parts", F.lit(False).alias("guest"), pair.alias("part")), new_run_dir(spark, "shared-keys"))
    return links.unionAll(multiply(again))
