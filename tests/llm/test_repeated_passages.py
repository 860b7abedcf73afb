"""Removal of repeated passages against comparing all windows, and the suffix order against sorting."""

import random

import numpy as np
import pytest

from rankfold.llm import repeated_passages as rp
from rankfold.llm.suffix_array import sort_suffixes

SCHEMA = "doc_id long, text string, start int, length int"


def removed(rows, window):
    """Per row which bytes lie in a window that a smaller id holds."""
    texts = [(-2 ** 63 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for k in range(len(t) - window + 1):
            first[t[k:k + window]] = min(i, first.get(t[k:k + window], i))
    result = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - window + 1):
            if first[t[k:k + window]] < i:
                gone[k:k + window] = True
        result.append(gone)
    return result


def corpus(rng):
    words = ["over", "the", "wall", "größer", "a", "ran", "of", "seven", "night", "x" * 30]
    passages = [" ".join(rng.choices(words, k=rng.choice([9, 12, 40]))) for _ in range(12)]
    rows = []
    for i in rng.sample(range(-300, 300), 120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(
            str(rng.random()) for _ in range(rng.randrange(6))) for _ in range(rng.randrange(5))]
        rows.append((i, rng.choice(["\n", " "]).join(parts)))
    rows += [(1001, rows[0][1]), (1002, rows[0][1]), (1003, "ab" * 400), (1004, "ab" * 100 + "\0" * 90),
             (1005, None), (1006, ""), (1007, "z" * 49), (1008, "z" * 49), (None, rows[3][1]), (1009, "\0" * 60)]
    return rows


@pytest.mark.parametrize("holders, window", [(1000, 50), (3, 50), (1000, 64)])
def test_equals_comparing_all_windows(spark, holders, window):
    rows = corpus(random.Random(holders))
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA).repartition(4)
    got = {r["doc_id"]: r for r in rp.remove_repeated_passages(docs, window=window, holders=holders).collect()}
    assert len(got) == len(rows)
    for (i, t), gone in zip(rows, removed(rows, window)):
        text, r = (t or "").encode(), got[i]
        assert r["n_bytes"] == len(text)
        assert bytes(r["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        assert [(s["start"], s["start"] + s["length"]) for s in r["spans"]] == [*zip(edges[::2], edges[1::2])]


def test_odd_tables(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(1, "y" * 80, 0, 0)] * 3, SCHEMA)
    assert [len(r["kept"]) for r in rp.remove_repeated_passages(same).collect()] == [80] * 3


def test_long_texts_are_anchored_in_slices(monkeypatch):
    text = bytes(random.Random(5).choices(b"abcd", k=3000))
    keys, first, last = rp.anchors(text)
    monkeypatch.setattr(rp, "SLICE", 700)
    cut_keys, cut_first, cut_last = rp.anchors(text)
    assert cut_first[0] == 0 and cut_last[-1] == len(text) - 49 and (cut_first[1:] == cut_last[:-1]).all()
    assert np.repeat(keys, last - first).tolist() == np.repeat(cut_keys, cut_last - cut_first).tolist()


def test_suffix_order_equals_sorting():
    rng = random.Random(2)
    for _ in range(400):
        letters = rng.choice([1, 2, 3, 20])
        text, lane = [0], [0]
        for k in range(1, rng.randrange(2, 5)):
            for _ in range(rng.randrange(1, 5)):
                text += [rng.randrange(letters) + 1 for _ in range(rng.randrange(rng.choice([3, 12, 40])))] + [0]
                lane += [k] * (len(text) - len(lane))
        order = sort_suffixes(np.array(text), np.array(lane))
        assert sorted(order) == list(range(len(text)))
        suffixes = [(lane[p], text[p:text.index(0, p)]) for p in order]
        assert suffixes == sorted(suffixes)
