"""The training loop: T synchronous mini-batch steps with a loss measured before each step.

State lives in one factor table (entity, id, v, b). After every step the new table is written as a
Parquet snapshot under the run folder and read back, so the plan of step s never contains step
s - 1 (flat cost per step), an executor loss re-reads files instead of replaying steps, and a stopped
run can resume. A small progress file per finished step records its snapshot and its loss row; a
stop in the middle of a step leaves those of the previous steps untouched, and every attempt writes
to folders of its own, so what a stopped one left behind is in nobody's way.

Large factor tables are stored in files that hold a range of ids each. A step reads only the files
with rows of its batch; the rows that the loss needs are the same all along and are kept apart.

Batches of many steps (all of them for typical runs) are drawn by one distributed sampling job, so
the interaction table is joined once rather than once per step. Sampling is a
pure function of (seed, step), so a resumed run uses exactly the batches an unbroken run would.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.config import RankConfig
from rankfold.operators.factors import (
    combine_factors, init_item_factors, init_user_factors, split_factors,
)
from rankfold.functions.vectors import vec_add
from rankfold.operators.gradients import apply_updates, evaluation_loss, step_updates
from rankfold.operators.prepare import eval_size, negative_acceptance
from rankfold.operators.sampling import SamplingError, evaluation_sample, round_size, sample_batches
from rankfold.plans.prepare import Prepared
from rankfold.session import BROADCAST_LIMIT_BYTES, broadcast_if_bounded, materialize, new_run_dir
from rankfold.sources import fs

LOSS_SCHEMA = T.StructType([
    T.StructField("iteration", T.LongType(), False),
    T.StructField("ranking_loss", T.DoubleType(), True),
    T.StructField("penalty", T.DoubleType(), True),
    T.StructField("loss", T.DoubleType(), True),
])

FACTOR_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType(), True),
    T.StructField("id", T.LongType(), True),
    T.StructField("v", T.ArrayType(T.DoubleType()), True),
    T.StructField("b", T.DoubleType(), True),
])

# Ids per file of a large factor table: small enough for a batch to miss most files of a table with
# many more users than a batch has triples, large enough (about 4 MB at k = 25) to be read in one go.
IDS_PER_FILE = 16_384


@dataclass
class TrainResult:
    user_factors: DataFrame
    item_factors: DataFrame
    history: DataFrame
    losses: list
    run_dir: str
    timings: dict = field(default_factory=dict)


def acceptance_rate(prepared: Prepared) -> float | None:
    row = negative_acceptance(prepared.interactions, prepared.n_items).first()
    return None if row is None else row["acceptance"]


def loss_history(spark: SparkSession, losses: list) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in losses], LOSS_SCHEMA)


def _snapshot_path(run_dir: str, step: int, attempt: str, kind: str = "base") -> str:
    return f"{run_dir}/factors/{kind}-step={step:08d}-{attempt}"


def _write_factors(factors: DataFrame, path: str, ranges: bool = False) -> DataFrame:
    """Store factors by entity and, with ``ranges``, in one file per range of ids."""
    # Reading user or item factors lists only that folder.
    folders = ["entity"]
    if ranges:
        folders.append("range")
        factors = factors.withColumn("range", id_range()).repartition(*folders)
    factors.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return read_factors(factors.sparkSession, path)


def id_range() -> Column:
    """The name of a row's range, such as user-12: one column, so that files are picked exactly."""
    return F.concat_ws("-", "entity", F.floor(F.col("id") / IDS_PER_FILE))


def open_factors(spark: SparkSession, path: str) -> DataFrame:
    """Factors with the column ``range`` if they are stored by it."""
    return spark.read.schema(FACTOR_SCHEMA).parquet(path)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    return open_factors(spark, path).select("entity", "id", "v", "b")


def triple_ids(triples: DataFrame) -> DataFrame:
    """(entity, id) of every factor row a set of triples reads (with repeats)."""
    rows = F.array(F.struct(F.lit("user").alias("entity"), F.col("u").alias("id")),
                   F.struct(F.lit("item").alias("entity"), F.col("i").alias("id")),
                   F.struct(F.lit("item").alias("entity"), F.col("j").alias("id")))
    return triples.select(F.inline(rows))


@dataclass
class FactorState:
    """Factors after some step: a full base snapshot plus the rows changed since it was written.

    The current value of an entity is its delta row when it has one, else its base row. A step
    only writes the delta (bounded by the batches since the base); every ``compact_every`` steps
    the delta is folded into a new base. ``judged`` holds the base's rows that the loss reads.
    """

    base: str
    delta: str | None
    delta_rows: int = 0
    judged: str | None = None


def pick_factors(base: DataFrame, ids: DataFrame, max_ids: int) -> DataFrame:
    """The rows of ``base`` with the given ids (entity, id).

    The list of ids is broadcast if ``max_ids`` allows it. Of a base stored by ranges of ids, Spark
    then opens only the files of ranges that occur in the list.
    """
    on = ["entity", "id"]
    if "range" in base.columns:
        on, ids = [*on, "range"], ids.withColumn("range", id_range())
    return base.join(broadcast_if_bounded(ids, max_ids, 64), on, "left_semi").select("entity", "id", "v", "b")


def _overlay(rows: DataFrame, changed: DataFrame, bound: int) -> DataFrame:
    """``rows`` with those of ``changed`` (at most ``bound``) replacing theirs."""
    delta = changed.select("entity", "id", F.col("v").alias("_dv"), F.col("b").alias("_db"),
                           F.lit(True).alias("_in"))
    j = rows.join(broadcast_if_bounded(delta, max(bound, 1), 400), on=["entity", "id"], how="left")
    hit = F.col("_in").isNotNull()
    return j.select("entity", "id", F.when(hit, F.col("_dv")).otherwise(F.col("v")).alias("v"),
                    F.when(hit, F.col("_db")).otherwise(F.col("b")).alias("b"))


def _as_of(spark: SparkSession, state: FactorState, rows: DataFrame) -> DataFrame:
    """Rows of the state's base with their current values."""
    return rows if state.delta is None else _overlay(rows, read_factors(spark, state.delta), state.delta_rows)


def current_factors(spark: SparkSession, state: FactorState) -> DataFrame:
    """All factor rows as of the state (base with the delta rows replacing theirs)."""
    return _as_of(spark, state, read_factors(spark, state.base))


def _save_progress(spark, run_dir, step, state: FactorState, loss, cfg, extra):
    doc = {"step": step, "state": asdict(state), "loss": loss, "config": asdict(cfg)}
    doc.update(extra)
    fs.write_text(spark, f"{run_dir}/progress/step-{step:08d}.json", json.dumps(doc))


def read_progress(spark: SparkSession, run_dir: str) -> dict | None:
    """The last finished step's progress, with the loss rows of all steps up to it."""
    newest = fs.newest(spark, f"{run_dir}/progress", "step-")
    if newest is None:
        return None
    rows = spark.read.schema("step long, loss array<double>").json(f"{run_dir}/progress").orderBy("step")
    losses = [[int(r["step"]), *r["loss"][1:]] for r in rows.collect()]
    return json.loads(fs.read_text(spark, newest)) | {"losses": losses}


class Batches:
    """Batches of consecutive steps, drawn many steps at a time when first needed.

    They depend on the seed, batch size and number of steps only, so runs that share these can share
    the batches, whatever their vector length, rate and regularization. ``run_dir`` holds the
    evaluation bag of these runs.
    """

    def __init__(self, prepared: Prepared, cfg: RankConfig, acceptance: float | None, run_dir: str):
        self.p, self.cfg, self.acc, self.run_dir = prepared, cfg, acceptance, run_dir
        self.drawn: dict[int, DataFrame] = {}
        self.seconds = 0.0

    def get(self, step: int) -> DataFrame:
        if step not in self.drawn:
            t0 = time.time()
            per_job = self.cfg.steps_per_sampling_job(round_size(self.cfg.batch_size, self.acc))
            steps = list(range(step, min(self.cfg.steps, step + per_job - 1) + 1))
            df = sample_batches(self.p.interactions, self.p.n_interactions, self.p.n_items, steps,
                                self.cfg.batch_size, self.cfg.seed, self.acc,
                                f"{self.run_dir}/batches/from={step:08d}-{time.time_ns()}")
            self.drawn |= dict.fromkeys(steps, df)
            self.seconds += time.time() - t0
        return self.drawn[step].where(F.col("step") == F.lit(step)).select("n", "u", "i", "j")


def train(prepared: Prepared, user_factors: DataFrame, item_factors: DataFrame, bag: DataFrame,
          cfg: RankConfig, run_dir: str | None = None, stop_after: int | None = None,
          keep_snapshots: int = 2, _resume: dict | None = None, batches: Batches | None = None) -> TrainResult:
    """Run ``cfg.steps`` steps from the given factors; one loss row per iteration 0..T.

    Small factor tables are rewritten at every step. Of large ones a step reads the files that
    hold rows of its batch and writes only the changed rows (the delta); the rows that the
    evaluation bag reads are copied once per base snapshot, and the loss is taken from that copy
    and the delta. ``stop_after`` ends the run after that step (an interruption stand-in);
    :func:`resume` continues it exactly. Snapshots written by this call are removed once newer ones
    exist, keeping ``keep_snapshots`` of each kind. ``batches`` are drawn for this run unless given.
    """
    cfg.validate()
    spark = prepared.interactions.sparkSession
    run_dir = run_dir or new_run_dir(spark, "train")
    bag_size = int(bag.count()) if _resume is None else int(_resume["bag_size"])
    if batches is None:
        batches = Batches(prepared, cfg, acceptance_rate(prepared) if cfg.steps > 0 else None, run_dir)
    if cfg.steps > 0 and (batches.acc is None or batches.acc <= 0):
        raise SamplingError("no valid negative exists: every user has rated every movie")
    extra = {"bag": f"{batches.run_dir}/bag", "bag_size": bag_size}
    attempt = uuid.uuid4().hex[:8]
    made: dict[str, list[str]] = {"base": [], "delta": [], "judged": []}
    timings, sampled_before = {"step_seconds": []}, batches.seconds
    last = cfg.steps if stop_after is None else min(cfg.steps, stop_after)
    bag_ids = materialize(triple_ids(bag).distinct(), f"{run_dir}/bag_ids-{time.time_ns()}")
    compact_every = cfg.compaction_interval(prepared.n_users + prepared.n_items)

    def own(kind: str, path: str) -> None:
        made[kind].append(path)
        while len(made[kind]) > keep_snapshots:
            fs.delete_own(spark, made[kind].pop(0))

    entities = prepared.n_users + prepared.n_items
    # A factor table whose proven size fits the broadcast limit is broadcast whole (one exchange
    # per query); otherwise rows are looked up through broadcast id lists.
    whole = entities if entities * (8 * cfg.k + 64) <= BROADCAST_LIMIT_BYTES else None

    if compact_every == 1:
        # Small factor tables: every step writes a full snapshot, and the batch and the bag look
        # their rows up straight in it, with no cached intermediate table.
        def loss_now(state: FactorState, step: int):
            base = read_factors(spark, state.base)
            if whole is not None:
                r = evaluation_loss(bag, None, None, cfg, bag_size, whole, combined=base).first()
            else:
                users, items = split_factors(base)
                r = evaluation_loss(bag, users, items, cfg, bag_size).first()
            return [step, r["ranking_loss"], r["penalty"], r["loss"]]
    else:
        def loss_now(state: FactorState, step: int):
            rows = _as_of(spark, state, read_factors(spark, state.judged))
            r = evaluation_loss(bag, None, None, cfg, bag_size, 3 * bag_size, combined=rows).first()
            return [step, r["ranking_loss"], r["penalty"], r["loss"]]

    def new_base(factors: DataFrame, step: int) -> FactorState:
        path = _snapshot_path(run_dir, step, attempt)
        _write_factors(factors, path, ranges=compact_every != 1)
        own("base", path)
        return FactorState(path, None)

    def keep_judged(state: FactorState, step: int) -> None:
        """Open the base, and copy the rows that the loss reads unless that was done."""
        nonlocal base
        base = open_factors(spark, state.base)
        if state.judged is None:
            state.judged = _snapshot_path(run_dir, step, attempt, "judged")
            _write_factors(pick_factors(base, bag_ids, 3 * bag_size), state.judged)
            own("judged", state.judged)

    base = None
    if _resume is None:
        state = new_base(combine_factors(user_factors, item_factors), 0)
        if compact_every != 1:
            keep_judged(state, 0)
        losses = [loss_now(state, 0)]
        _save_progress(spark, run_dir, 0, state, losses[-1], cfg, extra)
        done = 0
    else:
        state = FactorState(**_resume["state"])
        losses = [list(r) for r in _resume["losses"]]
        done = int(_resume["step"])
        if compact_every != 1 and done < last:
            keep_judged(state, done)

    for s in range(done + 1, last + 1):
        t1 = time.time()
        batch = batches.get(s)
        if compact_every == 1 and state.delta is None:
            whole_base = read_factors(spark, state.base)
            updates = step_updates(batch, whole_base, cfg, cfg.batch_size, whole)
            state = new_base(apply_updates(whole_base, updates, cfg.k, 3 * cfg.batch_size), s)
        else:
            if base is None:
                base = open_factors(spark, state.base)
            # Cached, not written: it is rebuilt exactly from written snapshots if a block is lost.
            gathered = _as_of(spark, state, pick_factors(base, triple_ids(batch), 3 * cfg.batch_size)
                              ).persist(StorageLevel.MEMORY_AND_DISK)
            updates = step_updates(batch, gathered, cfg, cfg.batch_size, 3 * cfg.batch_size)
            # One broadcast of the (at most 3B) updates serves both the update and the anti join.
            upd = broadcast_if_bounded(updates, 3 * cfg.batch_size, 48 + 8 * cfg.k)
            changed = _changed_rows(gathered, upd, cfg.k)
            delta_rows = state.delta_rows + 3 * cfg.batch_size
            if state.delta is not None:
                old = read_factors(spark, state.delta).join(upd, on=["entity", "id"], how="left_anti")
                changed = old.unionByName(changed)
            if s % compact_every == 0 or s == cfg.steps:
                state = new_base(_overlay(read_factors(spark, state.base), changed, delta_rows), s)
                if compact_every != 1:
                    keep_judged(state, s)
            else:
                path = _snapshot_path(run_dir, s, attempt, "delta")
                _write_factors(changed, path)
                own("delta", path)
                state = FactorState(state.base, path, delta_rows, state.judged)
            gathered.unpersist()
        losses.append(loss_now(state, s))
        _save_progress(spark, run_dir, s, state, losses[-1], cfg, extra)
        timings["step_seconds"].append(time.time() - t1)

    timings["sample_seconds"] = batches.seconds - sampled_before
    users, items = split_factors(current_factors(spark, state))
    history = loss_history(spark, losses)
    return TrainResult(users, items, history, losses, run_dir, timings)


def _changed_rows(gathered: DataFrame, updates: DataFrame, k: int) -> DataFrame:
    """New values of the entities with an update: v + dv and b + db (a missing db adds nothing)."""
    j = gathered.join(updates.withColumnRenamed("db", "_db"), on=["entity", "id"])
    v = vec_add("v", "dv", k)
    b = F.when(F.col("_db").isNull(), F.col("b")).otherwise(F.col("b") + F.col("_db"))
    return j.select("entity", "id", v.alias("v"), b.alias("b"))


def start_run(prepared: Prepared, cfg: RankConfig, run_dir: str | None = None,
              user_factors: DataFrame | None = None, item_factors: DataFrame | None = None):
    """Starting factors (random unless given) and the fixed evaluation bag of a new run."""
    spark = prepared.interactions.sparkSession
    if prepared.n_interactions == 0:
        raise SamplingError("cannot train on empty input: no interaction survives preparation")
    run_dir = run_dir or new_run_dir(spark, "train")
    uf = user_factors if user_factors is not None else init_user_factors(prepared.user_index, cfg.k, cfg.seed)
    itf = item_factors if item_factors is not None else init_item_factors(prepared.item_index, cfg.k, cfg.seed)
    acc = acceptance_rate(prepared)
    if acc is None or acc <= 0:
        raise SamplingError("no valid negative exists: every user has rated every movie")
    size = eval_size(prepared.n_users, cfg.batch_size, cfg.eval_scale)
    bag = evaluation_sample(prepared.interactions, prepared.n_interactions, prepared.n_items,
                            size, cfg.seed, acc, f"{run_dir}/bagdraw")
    bag = materialize(bag, f"{run_dir}/bag")
    return uf, itf, bag, run_dir


def resume(prepared: Prepared, cfg: RankConfig, run_dir: str, keep_snapshots: int = 2) -> TrainResult:
    """Continue a stopped run from its last finished step; the outcome equals an unbroken run."""
    spark = prepared.interactions.sparkSession
    progress = read_progress(spark, run_dir)
    if progress is None:
        raise FileNotFoundError(f"no training progress under {run_dir}")
    bag = spark.read.parquet(progress["bag"])
    return train(prepared, None, None, bag, cfg, run_dir, keep_snapshots=keep_snapshots,
                 _resume=progress)
