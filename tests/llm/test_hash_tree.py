"""The hash tree against a plain one built in memory, and its verdict on changed rows."""

import hashlib
import random

import pytest

from rankfold.llm import hash_tree

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:3]])


def plain_tree(nodes):
    """The root of ``nodes`` and each one's siblings on the way up, left to right."""
    at, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for k, a in enumerate(at):
            run = a // 3 * 3
            proofs[k] += "".join(nodes[x] for x in range(run, min(run + 3, len(nodes))) if x != a)
        nodes, at = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)], [a // 3 for a in at]
    return nodes[0], proofs


def plain_manifest(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts, trees = {}, []
    for s in sources:
        parts[s] = sorted((r for r in rows if r[1] == s), key=lambda r: r[0])
        trees.append(plain_tree([leaf(r) for r in parts[s]]))
    root, upper = plain_tree([t[0] for t in trees])
    return {r[0]: (leaf(r), tree[0], root, sha(below + above)) for s, tree, above in zip(sources, trees, upper)
            for r, below in zip(parts[s], tree[1])}


# Stored levels far apart, and next to each other as in a very large tree.
@pytest.mark.parametrize("levels", [6, 1])
def test_equals_a_plain_tree_and_finds_changes(spark, levels):
    rng = random.Random(3)
    sizes = {None: 1, "": 2, "a": 31, "B": 3, "é": 1, "hot": 150}
    ids = rng.sample(range(-1000, 1000), sum(sizes.values()))
    rows = [(ids.pop(), s, rng.choice([None, "", "tall\ngrass", "ünï\n", "x" * 9000]), 1)
            for s, n in sizes.items() for _ in range(n)]
    want = plain_manifest(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = hash_tree.build_manifest(docs, COLUMNS, levels=levels)
    now = [(i, s, t and t.replace("\n", ""), 2) for i, s, t, _ in rows] + [(5000, "a", "a new row", 2)]
    got = {r["doc_id"]: r for r in hash_tree.check_rows(manifest, spark.createDataFrame(now, SCHEMA)).collect()}
    assert len(got) == len(now) and not got[5000]["verified"] and got[5000]["leaf"] is None
    for i, s, t, _ in rows:
        r = got[i]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == want[i]
        assert r["verified"] == ("\n" not in (t or "")) == (r["folded_root"] == r["root"])


def test_odd_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    manifest = hash_tree.build_manifest(nothing, COLUMNS)
    assert manifest.digest is None
    one = spark.createDataFrame([(1, "a", "x", 0)], SCHEMA)
    assert [r["verified"] for r in hash_tree.check_rows(manifest, one).collect()] == [False]
    # Of rows with equal ids, those equal to the first stored one are verified.
    rows = spark.createDataFrame([(1, "a", "x", 0)] * 3 + [(None, None, None, None)], SCHEMA)
    manifest = hash_tree.build_manifest(rows, COLUMNS)
    assert [r["verified"] for r in hash_tree.check_rows(manifest, rows).collect()] == [True] * 4
    assert hash_tree.check_rows(manifest, nothing).count() == 0
