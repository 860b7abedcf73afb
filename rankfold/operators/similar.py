"""The movies most like each movie by the cosine of their vectors, exact and without all comparisons.

Movies are grouped around pivots. The angles between pivots and the spread around them bound every
cosine between two groups, so groups whose best possible pair is worse than what each movie already
has need not be compared. Groups are dealt into a few blocks, and a task compares all groups of two
blocks: vectors are sent once per block, not once per pair of groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.operators.indexing import dense_index
from rankfold.session import materialize, new_run_dir

GROUP_MOVIES = 512
MAX_PIVOTS = 4096
BLOCKS = 8              # every vector is sent to one task more than there are blocks
BLOCK_MOVIES = 131_072  # at most, on average: about 30 MB of vectors
DIGITS = 9
MARGIN = 1e-8   # cosines this close to a bound may still round to a tie


@dataclass
class Similar:
    """``rows``: movie_id, rank, similar_id, similarity; ``skipped``: the share of pairs of groups
    that a bound ruled out."""

    rows: DataFrame
    skipped: float


def usable_vectors(item_vectors: DataFrame, k: int = 25) -> DataFrame:
    """(movie_id, v) with v of length 1, for keys that occur once with ``k`` finite numbers, not all 0."""
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    once = item_vectors.groupBy("movie_id").agg(F.count("*").alias("n"), F.first("v").alias("v"))
    largest = F.array_max(F.transform("v", F.abs))
    # Divided by the largest number first, so that no square overflows or vanishes.
    scaled = once.where((F.col("n") == 1) & (F.size("v") == k) & finite & (largest > 0)).select(
        "movie_id", F.transform("v", lambda x: x / largest).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.select("movie_id", F.transform("v", lambda x: x / length).alias("v"))


@dataclass
class Group:
    """Movies around a pivot, by number, and the best others found for each so far.

    ``floors`` holds the cosine that each movie's ``n``-th best one has at least; -1 while it lacks ``n``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    found: list[np.ndarray] = field(default_factory=list)
    waiting: int = 0

    def meet(self, other: Group, cosines: np.ndarray, n: int) -> None:
        """Note the movies of ``other`` that may be among the best; ``cosines`` may be off by rounding."""
        row, column = np.nonzero(cosines >= self.floors[:, None] - MARGIN)
        if self is other:
            row, column = row[row != column], column[row != column]
        # Added up in order of position, so that a pair has the same cosine in both directions.
        exact = np.zeros(len(row))
        for own, its in zip(self.vectors.T, other.vectors.T):
            exact += own[row] * its[column]
        self.found.append(np.rec.fromarrays([row, other.ids[column], np.round(exact, DIGITS) + 0.0], names="row,id,cosine"))
        self.waiting += len(row)
        if self.waiting > n * len(self.ids):
            self.best(n)

    def best(self, n: int) -> np.ndarray:
        """Each movie's ``n`` highest cosines so far, ties to the smaller number."""
        found = np.concatenate(self.found)
        found = found[np.lexsort((found["id"], -found["cosine"], found["row"]))]
        place = np.arange(len(found)) - np.searchsorted(found["row"], found["row"])
        last = found[place == n - 1]
        self.floors[last["row"]] = np.maximum(self.floors[last["row"]], last["cosine"])
        self.found, self.waiting = [found[place < n]], 0
        return self.found[0]


def similar_movies(vectors: DataFrame, n: int = 10, group_movies: int = GROUP_MOVIES,
                   block_movies: int = BLOCK_MOVIES) -> Similar:
    """The ``n`` movies most similar to each of ``vectors`` (movie_id, v of length 1).

    Similarity is rounded to 9 decimals and ties go to the smaller key in binary order. The result is
    exact: only pairs of groups that cannot hold one of the ``n`` best are skipped.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "similar-movies")
    numbered = dense_index(vectors, ["movie_id"], "i", f"{folder}/vectors")
    # A bounded number of pivots, chosen by hash; which ones they are never changes the result.
    wanted = min(MAX_PIVOTS, max(1, numbered.count // group_movies))
    chosen = numbered.df.orderBy(F.xxhash64("movie_id"), "movie_id").limit(wanted).collect()
    pivots = np.array([r["v"] for r in chosen]) if chosen else np.zeros((0, 1))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cosines = np.stack(batch["v"]) @ pivots.T if len(batch) else np.zeros((0, 1))
            pivot = cosines.argmax(axis=1)
            yield batch.assign(pivot=pivot, angle=np.arccos(np.clip(cosines[np.arange(len(pivot)), pivot], -1, 1)))

    # A pivot with many movies is dealt into several groups.
    near = materialize(numbered.df.select("i", "v").mapInPandas(nearest, "i long, v array<double>, pivot int, angle double"),
                       f"{folder}/nearest")
    sizes = materialize(near.groupBy("pivot").agg(F.ceil(F.count("*") / (2 * group_movies)).cast("int").alias("parts")),
                        f"{folder}/sizes")
    grouped = near.join(sizes, "pivot").withColumn("part", F.pmod(F.xxhash64("i"), F.col("parts")).cast("int"))
    groups = grouped.groupBy("pivot", "part").agg(
        F.max("angle").alias("spread"), F.collect_list(F.struct("i", "v")).alias("m")).select(
        "pivot", "part", "spread", F.col("m.i").alias("ids"), F.flatten("m.v").alias("vectors"))

    def with_floors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What each movie has already within its own group."""
        for batch in batches:
            floors = []
            for ids, own in zip(batch["ids"], batch["vectors"]):
                own = np.reshape(own, (len(ids), -1))
                cosines = own @ own.T
                np.fill_diagonal(cosines, -np.inf)
                # Lowered, since these cosines are not rounded as the final ones are.
                floors.append(np.partition(cosines, len(ids) - n, axis=1)[:, len(ids) - n] - MARGIN
                              if len(ids) > n else np.full(len(ids), -1.0))
            yield batch.assign(floors=floors)

    groups = materialize(groups.mapInPandas(
        with_floors, "pivot int, part int, spread double, ids array<long>, vectors array<double>, floors array<double>"),
        f"{folder}/groups")
    n_groups = groups.count()
    blocks = min(n_groups, max(BLOCKS, -(-numbered.count // block_movies)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Compare the groups of two blocks, or of one block with each other, nearest first."""
        members = [Group(np.asarray(g.ids), np.reshape(g.vectors, (len(g.ids), -1)), np.array(g.floors))
                   for g in rows.itertuples(index=False)]
        left, right = rows["block"].to_numpy() == rows["a"], rows["block"].to_numpy() == rows["b"]
        own, other = np.nonzero(np.triu(np.ones((len(rows), len(rows)), bool)) if left.all() and right.all()
                                else np.outer(left, right))
        middle, spread = pivots[rows["pivot"]], rows["spread"].to_numpy()
        gap = np.arccos(np.clip((middle @ middle.T)[own, other], -1, 1)) - spread[own] - spread[other]
        highest, compared = np.where(own == other, 1.0, np.cos(np.clip(gap, 0, np.pi))), np.zeros(len(rows), int)
        for k in np.argsort(-highest, kind="stable"):
            g, h = members[own[k]], members[other[k]]
            if highest[k] < min(g.floors.min(), h.floors.min()) - MARGIN:
                continue
            cosines = g.vectors @ h.vectors.T
            g.meet(h, cosines, n)
            if g is not h:
                h.meet(g, cosines.T, n)
                compared[own[k]] += 1
        found = [(g.ids[best["row"]], best["id"], best["cosine"], c) for g, c in zip(members, compared)
                 if g.found for best in [g.best(n)]]
        return pd.DataFrame(found, columns=["i", "j", "similarity", "compared"])

    # Each pair of blocks meets once, and each of the two blocks gets what it finds there.
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("with")
    placed = groups.withColumn("block", F.pmod(F.xxhash64("pivot", "part"), F.lit(max(blocks, 1))).cast("int"))
    cells = placed.select("*", everywhere).withColumns({"a": F.least("block", "with"), "b": F.greatest("block", "with")})
    met = materialize(cells.drop("with").groupBy("a", "b").applyInPandas(
        compare, "i array<long>, j array<long>, similarity array<double>, compared long"), f"{folder}/compared")
    order = Window.partitionBy("i").orderBy(F.desc("similarity"), "j")
    top = met.select(F.inline(F.arrays_zip("i", "j", "similarity"))).withColumn(
        "rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= n)
    names = numbered.df.select("i", "movie_id")
    rows = materialize(top.join(names, "i").join(names.select(F.col("i").alias("j"), F.col("movie_id").alias("similar_id")), "j")
                       .select("movie_id", "rank", "similar_id", "similarity"), f"{folder}/similar")
    possible = n_groups * (n_groups - 1) // 2
    return Similar(rows, 1 - met.agg(F.sum("compared")).first()[0] / possible if possible else 0.0)
