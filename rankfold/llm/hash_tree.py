"""A manifest of a table as a hash tree, and a recursive query that finds changed rows.

Every row is a leaf. Leaves stand in the order of their ids, one tree per source; three neighbours
at a time are hashed together until one node, the source's root, is left, and the sources' roots
are joined in the same way. A row can then be checked with a few digests instead of the table.

The stored tree has one row per node at every sixth level: the digests beside the node's way up
through six levels, and its ancestor there. A climb from any leaf therefore takes few steps, and the
table above the leaves is small.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.operators.indexing import dense_index
from rankfold.session import BROADCAST_LIMIT_BYTES, materialize, new_run_dir, setting

FANOUT = 3
LEVELS = 6                  # levels between a stored node and its ancestor
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
NO_ID = -2 ** 63
NODE_COLUMNS = "tree long, size long, pos long, node long, digest binary, parent long, before array<binary>, after array<binary>"

# Each step hashes a row's digest with those beside its way and appends them to its proof.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT doc_id, leaf, tree, parent AS at,
         aggregate(arrays_zip(before, after), now,
                   (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256))) AS folded,
         aggregate(arrays_zip(before, after), X'', (p, s) -> concat(p, s.before, s.after)) AS proof
  FROM {rows}
  UNION ALL
  SELECT c.doc_id, c.leaf, c.tree, n.parent,
         aggregate(arrays_zip(n.before, n.after), c.folded,
                   (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256))),
         aggregate(arrays_zip(n.before, n.after), c.proof, (p, s) -> concat(p, s.before, s.after))
  FROM climb c JOIN {nodes} n ON c.at = n.node
  WHERE c.at <> {root}
)
SELECT doc_id, lower(hex(leaf)) AS leaf, tree, sha2(lower(hex(proof)), 256) AS proof_sha256,
       lower(hex(folded)) AS folded_root
FROM climb WHERE at = {root}
"""


@dataclass
class Manifest:
    """``leaves`` and ``nodes`` hold the way up from each stored node, ``sources`` each source's
    root; ``root`` is the number of the topmost node and ``digest`` its hash (null for no rows)."""

    columns: list[str]
    leaves: DataFrame
    nodes: DataFrame
    n_nodes: int
    sources: DataFrame
    root: int
    digest: str | None


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    def told(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[told(c) for c in columns]), 256))


def join_digests(digests: list[bytes]) -> bytes:
    """SHA-256 of neighbouring digests, written as hexadecimal text one after another."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def climb_page(digests: list[bytes], levels: int) -> tuple[bytes, list, list]:
    """The node ``levels`` above some neighbours, and per neighbour what stands before and after its
    way up at every level."""
    before, after = [[] for _ in digests], [[] for _ in digests]
    width = 1  # neighbours below one node of the current level
    for _ in range(levels):
        runs = [digests[k:k + FANOUT] for k in range(0, len(digests), FANOUT)]
        for leaf in range(len(before)):
            k = leaf // width
            run = runs[k // FANOUT]
            before[leaf].append(b"".join(run[:k % FANOUT]))
            after[leaf].append(b"".join(run[k % FANOUT + 1:]))
        digests, width = [join_digests(run) for run in runs], width * FANOUT
    return digests[0], before, after


def raise_nodes(nodes: DataFrame, turn: int, levels: int, folder: str) -> DataFrame:
    """Hash the nodes of every tree (``tree, size, pos, node, digest``) up to the next stored level.

    Returns the nodes with their way up, and their ancestors with a null ``parent``. A page of
    neighbours is bounded, so a large tree spreads over all tasks.
    """
    width = FANOUT ** levels

    def climb(page: pa.Table) -> pa.Table:
        page = page.sort_by("pos")
        tree, size, pos, first = (page[c][0].as_py() for c in ("tree", "size", "pos", "node"))
        top, before, after = climb_page(
            page["digest"].to_pylist(), next(x for x in range(levels + 1) if FANOUT ** x >= min(size, width)))
        parent = first // 64 * 64 + turn + 1  # the first leaf below, and the turn
        columns = {c: page[c].to_pylist() for c in ("tree", "size", "pos", "node", "digest")}
        columns |= {"parent": [parent] * len(before), "before": before, "after": after}
        above = dict(tree=tree, size=-(-size // width), pos=pos // width, node=parent, digest=top,
                     parent=None, before=None, after=None)
        kinds = {"digest": pa.binary(), "before": pa.list_(pa.binary()), "after": pa.list_(pa.binary())}
        return pa.table({c: pa.array(x + [above[c]], kinds.get(c, pa.int64())) for c, x in columns.items()})

    page = F.floor(F.col("pos") / width).alias("page")
    return materialize(nodes.select("tree", "size", "pos", "node", "digest").groupBy("tree", page)
                       .applyInArrow(climb, NODE_COLUMNS), f"{folder}/turn={turn}")


def build_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", source: str = "source",
                   levels: int = LEVELS) -> Manifest:
    """Hash all rows of ``docs`` into one tree per source and these into one.

    ``columns`` decide on a row's digest; others are ignored. Sources stand in binary order of their
    text, null first, and rows by ascending id, null first. Rows with equal ids stand by their digest
    and only the first of them can be looked up. An empty table has no digest.
    """
    spark, page = docs.sparkSession, FANOUT ** levels
    folder = new_run_dir(spark, "manifest")
    rows = docs.select(F.col(key).alias("id"), F.col(source).cast("string").alias("source"),
                       row_digest(columns).alias("digest"))
    rows = dense_index(rows, ["source", "id", "digest"], "n", f"{folder}/rows").df
    # Written, so that both sides of the join are plain scans and a source with many rows is split.
    trees = materialize(rows.groupBy("source").agg(F.min("n").alias("tree"), F.count("*").alias("size")),
                        f"{folder}/sources")
    placed = rows.join(trees, rows["source"].eqNullSafe(trees["source"])).select(
        "id", "tree", "size", (F.col("n") - F.col("tree")).alias("pos"), (F.col("n") * 64).alias("node"), "digest")
    largest = trees.agg(F.max("size")).first()[0]
    if largest is None:
        leaves = spark.createDataFrame([], f"id long, leaf binary, {NODE_COLUMNS}")
        return Manifest(columns, leaves, leaves, 0, spark.createDataFrame([], "tree long, subroot string"), 0, None)
    upper, turn, found = [], 0, raise_nodes(placed, 0, levels, folder)
    ids = placed.select(F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)).alias("id"), "node")
    leaves = found.where("parent is not null").join(ids, "node")
    done = [found.where("parent is null and size = 1")]
    while largest > page:
        largest, turn = -(-largest // page), turn + 1
        found = raise_nodes(found.where("parent is null and size > 1"), turn, levels, folder)
        upper.append(found.where("parent is not null"))
        done.append(found.where("parent is null and size = 1"))
    roots = done[0]
    for more in done[1:]:
        roots = roots.unionAll(more)
    sources = materialize(roots.select("tree", F.lower(F.hex("digest")).alias("subroot"), "node", "digest"),
                          f"{folder}/roots")
    top = dense_index(sources.select("tree", "node", "digest"), ["tree"], "n", f"{folder}/root-order")
    level, size = top.df.select(F.lit(-1).cast("long").alias("tree"), F.lit(top.count).alias("size"),
                                (F.col("n") - 1).alias("pos"), "node", "digest"), top.count
    while True:
        turn += 1
        found = raise_nodes(level, turn, levels, folder)
        upper.append(found.where("parent is not null"))
        level, size = found.where("parent is null"), -(-size // page)
        if size == 1:
            break
    root = level.first()
    nodes = upper[0]
    for more in upper[1:]:
        nodes = nodes.unionAll(more)
    nodes = materialize(nodes, f"{folder}/nodes")
    return Manifest(columns, leaves, nodes, nodes.count(), sources.select("tree", "subroot"),
                    root["node"], root["digest"].hex())


def check_rows(manifest: Manifest, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Climb from every row of ``docs`` to the root and compare it with that of the manifest.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` as stored, ``folded_root`` as it follows
    from the row at hand, and ``verified``: whether both roots are equal. Rows whose id the manifest
    lacks have nulls and are not verified; of rows with equal ids those that equal the first stored
    one are. Ids missing from ``docs`` have no row, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(key).alias("doc_id"), row_digest(manifest.columns).alias("now")).withColumn(
        "id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    way = F.struct("node", "tree", "parent", F.col("digest").alias("leaf"), "before", "after")
    stored = manifest.leaves.groupBy("id").agg(F.min(way).alias("way")).select("id", "way.*")
    rows = materialize(found.join(stored, "id", "left"), new_run_dir(spark, "rows-to-check"))
    nodes = manifest.nodes.select("node", "parent", "before", "after")
    if manifest.n_nodes * (64 * LEVELS + 64) <= BROADCAST_LIMIT_BYTES:
        nodes = F.broadcast(nodes)
    with setting(spark, ROW_LIMIT, "-1"):  # every row climbs
        climbed = materialize(spark.sql(CLIMB_SQL, rows=rows.where("leaf is not null"), nodes=nodes,
                                        root=manifest.root), new_run_dir(spark, "climbed"))
    checked = climbed.join(manifest.sources, "tree").select(
        "doc_id", "leaf", "subroot", F.lit(manifest.digest).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == manifest.digest).alias("verified"))
    nothing = F.lit(None).cast("string")
    unknown = rows.where("leaf is null").select(
        "doc_id", *[nothing.alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")],
        F.lit(False).alias("verified"))
    return checked.unionAll(unknown)
