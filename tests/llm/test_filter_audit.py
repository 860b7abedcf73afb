"""The filter audit against running all filters in every order over small tables."""

import random
import re
from itertools import permutations

import numpy as np

from rankfold.llm import filter_audit
from rankfold.llm.filter_audit import audit_orders, failed_filters, places, posting_lists

SCHEMA = "doc_id long, source string, text string, part int"


def fails(rows):
    """Per row the filters it fails, from their definitions."""
    result = []
    for i, _, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        result.append("".join(f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": any(j < i and (t or "") == text for j, _, t, _ in rows)}.items() if bad))
    return result


def run_orders(rows, good, toxic):
    failed, want = fails(rows), {}
    for part in {r[1] or "" for r in rows}:
        own = {r[0]: f for r, f in zip(rows, failed) if (r[1] or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order):
                gone = {i for i in left if f in own[i]}
                left -= gone
                total[f] += len(gone)
                want[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(f in x for x in own.values()) - len(gone),
                    sum(x == f for x in own.values()), len(gone & good), len(gone & toxic)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    return want


def test_equals_running_every_order(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]

    def text():
        some = rng.sample(words, rng.choice([5, 199, 200, 230])) + rng.choice([[], ["again"] * 300])
        return rng.choice([" ", "\n", "\x0b  "]).join(some) + rng.choice(["", "", " | ", " LOUD" * 30])

    texts = [text() for _ in range(40)] + [None, "", "É" * 50 + "A", " "]
    rows = [(i, rng.choice(["a", "a", "a", "b", None, ""]), rng.choice(texts), 0)
            for i in rng.sample(range(-500, 500), 150)]
    ids = [r[0] for r in rows]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in rng.sample(ids, 90)] + [(9999, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want = run_orders(rows, good, toxic)
    lists = posting_lists(failed_filters(spark.createDataFrame(rows, SCHEMA).repartition(4)),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {tuple(r[:3]): list(r[3:]) for r in audit_orders(lists).collect()}
    assert got == want


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    nothing = spark.createDataFrame([], SCHEMA)
    assert audit_orders(posting_lists(failed_filters(nothing), labels)).count() == 0
    # Repeated rows are one document, and so are rows without an id.
    rows = spark.createDataFrame([(1, "a", "x", 0)] * 3 + [(None, "a", "#", 0)] * 2, SCHEMA)
    first = audit_orders(posting_lists(failed_filters(rows), labels)).where("filter_order = 'DABCE' and step < 3")
    assert [tuple(r[3:7]) for r in first.orderBy("step").collect()] == [(1, 1, 0, 0), (0, 1, 1, 1)]


def test_galloping_search(monkeypatch):
    monkeypatch.setattr(filter_audit, "KEYS_AT_ONCE", 2)
    rng = np.random.default_rng(0)
    for n, m in [(0, 5), (5, 0), (1, 1), (1000, 3), (3, 1000), (500, 500)]:
        ids, keys = np.unique(rng.integers(0, 2000, n)), np.unique(rng.integers(0, 2000, m))
        assert places(ids, keys).tolist() == np.searchsorted(ids, keys).tolist()
