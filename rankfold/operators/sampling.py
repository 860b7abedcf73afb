"""Sampling (user, rated movie, unrated movie) training triples.

A draw is a uniform interaction number e in 1..N (which fixes user u and positive movie i) and a
uniform movie j in 1..M. A draw whose (u, j) is an interaction is rejected as a whole, so accepted
triples are uniform over all valid triples and a user's share is proportional to
degree(u) * (M - degree(u)). Draw number n of step s hashes (seed, s, n), which makes every batch a
pure function of (seed, step): the batch of a step is the first B accepted draws in n order, no
matter how many draws a round made, how rows were partitioned or whether a task was retried.

Batches of many steps are drawn together (one scan of the interactions per round for all of them),
and a refill round draws more numbers only for steps that are still short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfold.functions.random import keyed_choice
from rankfold.session import broadcast_if_bounded, materialize, new_run_dir

EVAL_STEP = -1
_DRAW_ROW_BYTES = 48
_MAX_ROUNDS = 30


class SamplingError(ValueError):
    """Raised when no batch can be filled (empty input or no valid negative)."""


def draw_candidates(spark: SparkSession, start: int, count: int, n_interactions: int,
                    n_items: int, seed: int, step: int) -> DataFrame:
    """Draws n = start .. start + count - 1 of one step: (n, e, j), uniform with replacement."""
    if n_interactions < 1 or n_items < 1:
        raise SamplingError("cannot draw from an empty interaction table")
    n = spark.range(start, start + count).select(F.col("id").alias("n"))
    return n.select(
        "n",
        keyed_choice(seed, "pos", F.lit(step), F.col("n"), n_interactions).alias("e"),
        keyed_choice(seed, "neg", F.lit(step), F.col("n"), n_items).alias("j"),
    )


def draw_grid(spark: SparkSession, steps: list[int], start: int, count: int,
              n_interactions: int, n_items: int, seed: int) -> DataFrame:
    """Draws n = start .. start + count - 1 for every step in ``steps``: (step, n, e, j)."""
    ids = spark.range(0, len(steps) * count)
    slot = F.floor(F.col("id") / F.lit(count)).cast("bigint")
    contiguous = steps == list(range(steps[0], steps[0] + len(steps)))
    if contiguous:
        step = F.lit(steps[0]).cast("bigint") + slot
    else:
        step = F.element_at(F.array(*[F.lit(s).cast("bigint") for s in steps]), (slot + 1).cast("int"))
    grid = ids.select(step.alias("step"),
                      (F.lit(start) + F.pmod(F.col("id"), F.lit(count))).alias("n"))
    return grid.select(
        "step", "n",
        keyed_choice(seed, "pos", F.col("step"), F.col("n"), n_interactions).alias("e"),
        keyed_choice(seed, "neg", F.col("step"), F.col("n"), n_items).alias("j"),
    )


def resolve_positives(draws: DataFrame, interactions: DataFrame,
                      max_draws: int | None = None) -> DataFrame:
    """Look up the user u and positive movie i of each draw's interaction e: (…, n, u, i, j).

    The draws are broadcast when their count is a proven small bound, so the interaction table is
    scanned once and never shuffled; otherwise both sides are shuffled on e (uniform, no skew).
    """
    side = draws if max_draws is None else broadcast_if_bounded(draws, max_draws, _DRAW_ROW_BYTES)
    joined = interactions.select("e", "u", "i").join(side, on="e")
    lead = ["step"] if "step" in draws.columns else []
    return joined.select(*lead, "n", "u", "i", "j")


def reject_seen(triples: DataFrame, interactions: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Drop triples whose negative movie j the user u has rated (the whole triple, j is not redrawn).

    The interaction table is first reduced to the pairs the candidates ask about (a semi join with
    the broadcast candidate pairs), so only those few rows meet the anti join.
    """
    wanted = triples.select("u", "j").distinct()
    seen = (interactions.select("u", F.col("i").alias("j"))
            .join(wanted if max_rows is None else broadcast_if_bounded(wanted, max_rows, _DRAW_ROW_BYTES),
                  on=["u", "j"], how="left_semi"))
    if max_rows is not None:
        seen = broadcast_if_bounded(seen, max_rows, _DRAW_ROW_BYTES)
    kept = triples.join(seen, on=["u", "j"], how="left_anti")
    return kept.select(*triples.columns)


def take_batch(pool: DataFrame, batch_size: int) -> DataFrame:
    """Mark the ``batch_size`` smallest draw numbers 'batch' and the others 'rest'.

    The cut-off is found with a top-k (bounded per task), not a global sort.
    """
    have = pool.count()
    if have < batch_size:
        raise SamplingError(f"pool holds {have} triples, fewer than the batch size {batch_size}")
    cutoff = pool.select("n").orderBy("n").limit(batch_size).agg(F.max("n")).first()[0]
    part = F.when(F.col("n") <= F.lit(cutoff), F.lit("batch")).otherwise(F.lit("rest"))
    return pool.select("n", "u", "i", "j", part.alias("part"))


def round_size(batch_size: int, acceptance: float) -> int:
    """Draws per step so one round fills a batch with high probability (mean + 4 sd + slack)."""
    sd = math.sqrt(batch_size * (1.0 - acceptance)) / acceptance
    return int(math.ceil(batch_size / acceptance + 4.0 * sd + 8))


def sample_batches(interactions: DataFrame, n_interactions: int, n_items: int, steps,
                   batch_size: int, seed: int, acceptance: float,
                   path: str | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Batches of ``batch_size`` valid triples for every step: (step, n, u, i, j) with n = 1..B.

    Positives are drawn from ``interactions``; negatives are rejected against ``seen`` (pairs
    (u, i)), which defaults to the interactions themselves. Returns a written table. Fails with
    :class:`SamplingError` when the input is empty or has no valid negative, instead of drawing
    forever.
    """
    seen = interactions if seen is None else seen
    steps = list(steps)
    if not steps:
        raise ValueError("no steps to sample")
    if n_interactions < 1 or n_items < 1:
        raise SamplingError("cannot sample triples from an empty interaction table")
    if acceptance is None or acceptance <= 0.0:
        raise SamplingError("no valid negative exists: every user has rated every movie")
    spark = interactions.sparkSession
    path = path or new_run_dir(spark, "batches")
    per_step = round_size(batch_size, acceptance)
    counts = {s: 0 for s in steps}
    pending, start, parts = list(steps), 1, []
    for rnd in range(_MAX_ROUNDS):
        bound = len(pending) * per_step
        grid = draw_grid(spark, pending, start, per_step, n_interactions, n_items, seed)
        accepted = reject_seen(resolve_positives(grid, interactions, bound), seen, bound)
        accepted = materialize(accepted, f"{path}/round={rnd}")
        parts.append(accepted)
        # One row per pending step: control data for the refill decision.
        for row in accepted.groupBy("step").count().collect():
            counts[row["step"]] += row["count"]
        start += per_step
        pending = [s for s in steps if counts[s] < batch_size]
        if not pending:
            break
        per_step = max(per_step, round_size(batch_size - min(counts[s] for s in pending), acceptance))
    else:
        raise SamplingError(f"could not fill batches after {_MAX_ROUNDS} rounds")
    pool = parts[0]
    for p in parts[1:]:
        pool = pool.unionByName(p)
    rank = F.row_number().over(Window.partitionBy("step").orderBy("n"))
    batches = (pool.withColumn("_rk", rank).where(F.col("_rk") <= F.lit(batch_size))
                   .select("step", F.col("_rk").cast("bigint").alias("n"), "u", "i", "j"))
    # Written in step order, about a million rows per file, so reading one step's batch skips the
    # files (and row groups) of other steps by their statistics.
    files = max(1, min(len(steps) * batch_size // 1_000_000, 10_000))
    ordered = batches.repartitionByRange(files, "step").sortWithinPartitions("step", "n")
    return materialize(ordered, f"{path}/batches")


def sample_triples(interactions: DataFrame, n_interactions: int, n_items: int,
                   batch_size: int, seed: int, step: int, acceptance: float,
                   path: str | None = None) -> DataFrame:
    """Exactly ``batch_size`` triples (n, u, i, j), n = 1..B, of one training step."""
    b = sample_batches(interactions, n_interactions, n_items, [step], batch_size, seed,
                       acceptance, path)
    return b.select("n", "u", "i", "j")


def evaluation_sample(interactions: DataFrame, n_interactions: int, n_items: int, size: int,
                      seed: int, acceptance: float, path: str | None = None) -> DataFrame:
    """The fixed evaluation bag: ``size`` triples from a draw stream no training step uses."""
    return sample_triples(interactions, n_interactions, n_items, size, seed, EVAL_STEP,
                          acceptance, path)
