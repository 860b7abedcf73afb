"""Training laws: learning on planted structure, exact resume, T = 0, saving and exporting."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from rankfold.config import RankConfig
from rankfold.operators.indexing import dense_index
from rankfold.plans import training as TR
from rankfold.plans.prepare import prepare_interactions

SCHEMA = "user_id string, movie_id string, rating double, type string, rating_timestamp timestamp"
WHEN = dt.datetime(2024, 1, 1)


def planted(spark):
    rows = [(f"u{u:03d}", f"m{m:03d}", 1.0, "implicit", WHEN)
            for u in range(200) for m in range(100)
            if u % 4 == m % 4 and (u // 4 + m // 4) % 5 != 0]
    return spark.createDataFrame(rows, SCHEMA)


def small(spark):
    rows = [(f"u{u}", f"m{m}", float(m), "explicit", WHEN)
            for u in range(12) for m in range(10) if (u * 7 + m * 3) % 4 != 0]
    return spark.createDataFrame(rows, SCHEMA)


def test_resume_equals_unbroken_run(spark):
    p = prepare_interactions(small(spark), 1)
    cfg = RankConfig(k=4, batch_size=50, steps=4, seed=3, sample_chunk=2)
    uf, itf, bag, run_a = TR.start_run(p, cfg)
    whole = TR.train(p, uf, itf, bag, cfg, run_a)
    uf, itf, bag, run_b = TR.start_run(p, cfg)
    part = TR.train(p, uf, itf, bag, cfg, run_b, stop_after=2)
    assert [r[0] for r in part.losses] == [0, 1, 2]
    resumed = TR.resume(p, cfg, run_b)
    assert [r[0] for r in resumed.losses] == [0, 1, 2, 3, 4]
    for a, b in zip(whole.losses, resumed.losses):
        assert a == pytest.approx(b, rel=1e-12)
    va = {r["id"]: r["v"] for r in whole.item_factors.collect()}
    vb = {r["id"]: r["v"] for r in resumed.item_factors.collect()}
    assert va == vb
    again = TR.resume(p, cfg, run_b)
    assert again.losses == resumed.losses


def test_zero_steps_returns_start(spark):
    p = prepare_interactions(small(spark), 1)
    cfg = RankConfig(k=4, batch_size=50, steps=0, seed=3)
    uf, itf, bag, run = TR.start_run(p, cfg)
    result = TR.train(p, uf, itf, bag, cfg, run)
    assert len(result.losses) == 1
    start = {r["id"]: r["v"] for r in uf.collect()}
    assert {r["id"]: r["v"] for r in result.user_factors.collect()} == start


def test_untouched_entities_keep_their_values(spark):
    p = prepare_interactions(small(spark), 1)
    cfg = RankConfig(k=4, batch_size=5, steps=1, seed=3)
    uf, itf, bag, run = TR.start_run(p, cfg)
    result = TR.train(p, uf, itf, bag, cfg, run)
    batch = spark.read.parquet(*[f"{run}/batches/{d}/batches" for d in os.listdir(
        f"{run}/batches".replace("file:", ""))]).where("step = 1")
    touched = {r["u"] for r in batch.collect()}
    before = {r["id"]: r["v"] for r in uf.collect()}
    after = {r["id"]: r["v"] for r in result.user_factors.collect()}
    assert set(before) == set(after)
    for uid in before:
        assert (before[uid] == after[uid]) == (uid not in touched)


def test_resume_after_a_stop_within_a_step(spark):
    """What a stopped step wrote, a half or a whole snapshot or half a progress file, is in nobody's way."""
    p = prepare_interactions(small(spark), 1)
    cfg = RankConfig(k=3, steps=3, batch_size=4, seed=5)
    uf, itf, bag, run_dir = TR.start_run(p, cfg)
    whole = TR.train(p, uf, itf, bag, cfg, f"{run_dir}/whole")
    TR.train(p, uf, itf, bag, cfg, run_dir, stop_after=1)
    local = run_dir.removeprefix("file:")
    done = next(x for x in os.listdir(f"{local}/factors") if "step=00000001" in x)
    shutil.copytree(f"{local}/factors/{done}", f"{local}/factors/{done.replace('step=00000001', 'step=00000002')}")
    os.makedirs(f"{local}/factors/base-step=00000002/_temporary/0")
    with open(f"{local}/progress/.step-00000002.json.inprogress", "w") as half:
        half.write('{"step": 2, "lo')
    assert TR.resume(p, cfg, run_dir).losses == whole.losses


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    keys = spark.createDataFrame([(str(x),) for x in [10, 9, 100, 1, 2, 20, 3]] + [("",), (" 9",)], "k string")
    idx = dense_index(keys.repartition(parts), ["k"], "id", num_partitions=parts)
    got = sorted((r["k"], r["id"]) for r in idx.df.collect())
    order = sorted(["10", "9", "100", "1", "2", "20", "3", "", " 9"], key=lambda s: s.encode())
    assert got == sorted((k, i + 1) for i, k in enumerate(order)) and idx.count == 9


def test_delta_steps_equal_full_snapshots(spark):
    p = prepare_interactions(small(spark), 1)
    full = RankConfig(k=4, batch_size=40, steps=5, seed=9, sample_chunk=3, compact_every=1)
    delta = full.with_(compact_every=3)
    uf, itf, bag, run_a = TR.start_run(p, full)
    a = TR.train(p, uf, itf, bag, full, run_a)
    uf, itf, bag, run_b = TR.start_run(p, delta)
    TR.train(p, uf, itf, bag, delta, run_b, stop_after=2)
    progress = TR.read_progress(spark, run_b)
    assert progress["state"]["delta"] is not None
    b = TR.resume(p, delta.with_(steps=5), run_b)
    assert [r[0] for r in b.losses] == list(range(6))
    for x, y in zip(a.losses, b.losses):
        assert x == y
    fa = {(r["id"]): (r["v"], r["b"]) for r in a.item_factors.collect()}
    fb = {(r["id"]): (r["v"], r["b"]) for r in b.item_factors.collect()}
    assert fa == fb


def test_a_batch_reads_only_the_files_that_hold_its_rows(spark, tmp_path, monkeypatch):
    """Files of all other ranges are overwritten with junk made up for the test."""
    monkeypatch.setattr(TR, "IDS_PER_FILE", 10)
    rows = [(e, i, [float(i)], 0.5) for e in ("user", "item") for i in range(1, 60)]
    TR._write_factors(spark.createDataFrame(rows, TR.FACTOR_SCHEMA), f"{tmp_path}/base", ranges=True)
    needed = {"user-1", "item-0", "item-4"}
    for file in tmp_path.glob("base/*/*/*.parquet"):
        if file.parent.name.removeprefix("range=") not in needed:
            file.write_bytes(b"junk")
            (file.parent / f".{file.name}.crc").unlink()
    steps = spark.createDataFrame([(1, 17, 3, 44), (1, 12, 4, 3), (2, 50, 50, 50)], "step int, u long, i long, j long")
    steps.write.parquet(f"{tmp_path}/steps")
    batch = spark.read.parquet(f"{tmp_path}/steps").where("step = 1")
    found = TR.pick_factors(TR.open_factors(spark, f"{tmp_path}/base"), TR.triple_ids(batch), 6).collect()
    assert sorted((r["entity"], r["id"], r["v"][0]) for r in found) == [
        ("item", 3, 3.0), ("item", 4, 4.0), ("item", 44, 44.0), ("user", 12, 12.0), ("user", 17, 17.0)]


def test_resume_inside_delta_steps(spark):
    p = prepare_interactions(small(spark), 1)
    cfg = RankConfig(k=4, batch_size=40, steps=5, seed=9, sample_chunk=2, compact_every=4)
    uf, itf, bag, run_a = TR.start_run(p, cfg)
    a = TR.train(p, uf, itf, bag, cfg, run_a)
    uf, itf, bag, run_b = TR.start_run(p, cfg.with_(steps=3))
    TR.train(p, uf, itf, bag, cfg, run_b, stop_after=3)
    b = TR.resume(p, cfg, run_b)
    assert a.losses == b.losses
    ua = {r["id"]: r["v"] for r in a.user_factors.collect()}
    assert ua == {r["id"]: r["v"] for r in b.user_factors.collect()}


def test_heldout_triples_cover_every_pair_with_an_unrated_movie(spark, tmp_path):
    """u1 has rated 5 of 6 movies, so most of its draws are repeated; u3 has rated all and drops out."""
    from rankfold.plans.tune import heldout_triples
    seen = [(1, i) for i in range(1, 6)] + [(2, 1), (2, 2)] + [(3, i) for i in range(1, 7)]
    held = [(1, 1, 1), (2, 1, 4), (3, 2, 2), (4, 3, 6)]
    found = heldout_triples(spark.createDataFrame(held, "e long, u long, i long"),
                            spark.createDataFrame(seen, "u long, i long"), 6, 5, f"{tmp_path}/triples",
                            draws=60).collect()
    assert sorted(r["n"] for r in found) == [1, 2, 3]
    assert all((r["u"], r["j"]) not in seen for r in found)
    assert {(r["n"], r["u"], r["i"]) for r in found} == set(held[:3])


def test_tuning_ranks_every_candidate_by_held_out_accuracy(spark):
    from rankfold.plans.tune import tune
    rows = tune(small(spark), RankConfig(batch_size=40, steps=2, seed=9, support_threshold=1), ks=(2,),
                learning_rates=(0.1,), reg_scales=(0.1, 1.0), holdout=0.3).collect()
    assert [r["reg_scale"] for r in rows] == [0.1, 1.0] and sorted(r["rank"] for r in rows) == [1, 2]
    best = min(rows, key=lambda r: r["rank"])
    assert best["heldout_accuracy"] == max(r["heldout_accuracy"] for r in rows)


def test_candidates_share_batches_that_each_would_draw(spark, monkeypatch):
    from rankfold.plans.tune import tune
    drawn, sample = [], TR.sample_batches
    monkeypatch.setattr(TR, "sample_batches", lambda *a: drawn.append(a[3]) or sample(*a))
    cfg = RankConfig(batch_size=40, steps=2, seed=9, support_threshold=1)
    both = {r["learning_rate"]: r for r in tune(small(spark), cfg, ks=(2,), learning_rates=(0.05, 0.5)).collect()}
    assert drawn == [[1, 2]]
    alone = tune(small(spark), cfg, ks=(2,), learning_rates=(0.5,)).first()
    assert both[0.5]["train_loss"] == pytest.approx(alone["train_loss"], rel=1e-12)
    assert both[0.5]["heldout_accuracy"] == alone["heldout_accuracy"]
