"""Removing passages that an earlier document holds, found with suffix arrays.

A document loses every byte that lies in a ``window`` of bytes which also starts in a document with a
smaller id. Windows are never compared one by one. The smallest hash of the short grams in a window is
its anchor, so equal windows have equal anchors, and consecutive windows mostly share theirs. Anchors
that only one document holds are dropped; the stretches of text around the others are dealt out by
anchor, and a suffix array over each anchor's stretches brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.jaccard_join import mix
from rankfold.llm.shared_keys import PACKED, bins_for, in_bulk, receive, send
from rankfold.llm.suffix_array import runs, sort_suffixes
from rankfold.session import broadcast_if_bounded, materialize, new_run_dir, setting, shuffle_partitions

WINDOW = 50
GRAM = 24                   # bytes of a gram, at most 24
SLICE = 1 << 23             # bytes whose windows are anchored at a time
HOLDERS = 1000              # an anchor with more documents is replaced by its single windows
SYMBOLS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 1000
STRETCH_BYTES = 64_000_000  # text that one task sorts
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
NO_ID = -2 ** 63
SPANS = """transform(coalesce(arrays_zip(start, length), array()),
                     s -> named_struct('start', s.start, 'length', s.length))"""
# What stands before each span and behind the last.
KEPT = """aggregate(spans, named_struct('at', 1L, 'kept', X''),
    (a, s) -> named_struct('at', s.start + s.length + 1,
                           'kept', concat(a.kept, substring(text, int(a.at), int(s.start + 1 - a.at)))),
    a -> concat(a.kept, substring(text, int(a.at))))"""
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def words_at(text: bytes, skip: int, n: int) -> np.ndarray:
    """The 8 bytes from each of the positions ``skip .. skip + n - 1``, as numbers."""
    return np.ndarray(n, "<u8", text, skip, (1,))


def anchors(text: bytes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of consecutive windows with one anchor: its hash, the first window and the one behind
    the last."""
    parts = []
    for lo in range(0, len(text) - window + 1, SLICE):
        piece = text[lo:lo + SLICE + window - 1]
        n = len(piece) - GRAM + 1
        grams = sum(words_at(piece, s, n) * x for s, x in zip((0, 8, GRAM - 8), FACTORS))
        grams = mix(grams)
        # Smallest hash in reach, the first of equal ones; its place is in the low bits.
        least = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(n, dtype=np.uint64)
        reach, width = window - GRAM + 1, 1
        while width < reach:
            step = min(width, reach - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = runs(at)
        parts.append((grams[at[first]], first + lo, np.append(first[1:], len(at)) + lo))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def first_holders(stretches: list[bytes], docs: np.ndarray, lanes: np.ndarray, window: int) -> tuple:
    """Windows that a smaller id holds too: the stretch and place of each.

    Stretches come by lane, and windows are only sought within one.
    """
    raw = b"\0" + b"\0".join(stretches) + b"\0" * window
    sizes = np.array([len(x) + 1 for x in stretches])
    ends = np.cumsum(sizes)
    text = np.frombuffer(raw, np.uint8)[:ends[-1] + 1].astype(np.int64) + 1
    text[np.append(0, ends)] = 0
    owner = np.repeat(np.arange(len(stretches)), sizes)
    order = sort_suffixes(text, np.append(0, lanes[owner] + 1))[1:]
    who = owner[order - 1]
    whole = ends[who] - order >= window
    order, who = order[whole], who[whole]
    same = lanes[who[1:]] == lanes[who[:-1]]
    for skip in [*range(0, window - 8, 8), window - 8]:
        word = words_at(raw, skip, len(text))[order]
        same &= word[1:] == word[:-1]
    group = np.flatnonzero(np.append(True, ~same)) if len(order) else np.zeros(0, np.int64)
    ids = docs[who]
    least = np.repeat(np.minimum.reduceat(ids, group), np.diff(group, append=len(ids))) if len(ids) else ids
    later = least < ids
    who, order = who[later], order[later]
    return who, order - 1 - (ends - sizes)[who]


def join_windows(docs: np.ndarray, starts: np.ndarray, length: np.ndarray) -> pd.DataFrame:
    """Spans ``doc_id, start, length`` that the given ones cover, touching ones joined."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], (starts + length)[order]
    if not len(docs):
        return pd.DataFrame({"doc_id": docs, "start": starts, "length": starts})
    first = runs(docs)
    # Ends rise from document to document, so one running maximum serves all.
    shift = np.repeat(np.arange(len(first)), np.diff(first, append=len(docs))) * (ends.max() + 1)
    reach = np.maximum.accumulate(ends + shift)
    new = np.append(True, (starts + shift)[1:] > reach[:-1])
    new[first] = True
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(docs)) - 1
    return pd.DataFrame({"doc_id": docs[begin], "start": starts[begin],
                         "length": (reach - shift)[last] - starts[begin]})


def shared_anchors(texts: DataFrame, window: int, n_bytes: int, most: int) -> DataFrame:
    """``doc_id, anchor, often``: the anchors that two or more documents hold, per document, and
    whether more than ``most`` do."""
    bins = bins_for(2 * n_bytes // (window - GRAM), shuffle_partitions(texts.sparkSession))

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                keys = np.unique(anchors(text, window)[0])
                yield keys, np.full(len(keys), doc, np.int64)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, ids in in_bulk(keys_of(batches)):
            order = np.argsort(keys, kind="stable")
            yield send(keys[order], [ids[order]], bins)

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        keys, ids = receive(rows)
        first = runs(keys)
        holders = np.diff(first, append=len(keys))
        several = np.repeat(ids[first] != ids[np.append(first[1:], len(keys)) - 1], holders)
        return pd.DataFrame({"doc_id": ids, "anchor": keys.view(np.int64),
                             "often": np.repeat(holders > most, holders)})[several]

    return texts.mapInPandas(fold, PACKED).groupBy("bin").applyInPandas(
        find, "doc_id long, anchor long, often boolean")


def repeated_spans(texts: DataFrame, window: int, n_bytes: int, holders: int) -> DataFrame:
    """``doc_id, start, length``: spans of ``texts`` (``doc_id, text`` in bytes, different texts only)
    in which every byte lies in a window that a smaller id holds; spans may overlap."""
    spark = texts.sparkSession
    shared = materialize(shared_anchors(texts, window, n_bytes, holders), new_run_dir(spark, "shared-anchors"))
    held = shared.groupBy("doc_id").agg(F.collect_list(F.when(~F.col("often"), F.col("anchor"))).alias("some"),
                                        F.collect_list(F.when(F.col("often"), F.col("anchor"))).alias("many"))
    # Several bins a task, so that tasks are of like size.
    bins = 4 * max(shuffle_partitions(spark), 4 * n_bytes // STRETCH_BYTES)

    def stretches_of(batch: pd.DataFrame) -> Iterator[tuple[int, int, int, bytes]]:
        """Anchor, document, start and text of each stretch to compare."""
        for doc, text, some, many in zip(batch["doc_id"], batch["text"], batch["some"], batch["many"]):
            keys, starts, ends = anchors(text, window)
            keys = keys.view(np.int64)
            for k in np.flatnonzero(np.isin(keys, some)):
                yield keys[k], doc, starts[k], text[starts[k]:ends[k] + window - 1]
            for k in np.flatnonzero(np.isin(keys, many)):
                for start in range(starts[k], ends[k]):
                    piece = text[start:start + window]
                    yield hash_bytes(piece), doc, start, piece

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send a stretch on once; where a larger id repeats it here, all of it is known to go."""
        for batch in batches:
            first, sent, known = {}, [], []
            for row in stretches_of(batch.sort_values("doc_id")):
                _, doc, start, piece = row
                if first.setdefault(piece, doc) == doc:
                    sent.append(row)
                else:
                    known.append((doc, start, len(piece)))
            rows = pd.DataFrame(sent, columns=["anchor", "doc_id", "start", "piece"])
            yield rows.assign(length=0, bin=rows["anchor"] % bins)
            spans = join_windows(*np.array(known, np.int64).reshape(-1, 3).T)
            yield spans.assign(anchor=0, piece=b"", bin=np.arange(len(spans)) % bins)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["length"] > 0
        found = [rows.loc[known, ["doc_id", "start", "length"]].to_numpy(np.int64)]
        rows = rows[~known].sort_values(["anchor", "piece", "doc_id"])
        # Of equal stretches only those of the smallest id are sorted.
        first = np.flatnonzero(~rows.duplicated(["anchor", "piece"]))
        ids = rows["doc_id"].to_numpy(np.int64)
        again = np.repeat(ids[first], np.diff(first, append=len(ids))) < ids
        found.append(np.array([ids[again], rows["start"][again], rows["piece"][again].map(len)], np.int64).T)
        rows = rows[~again]
        rows = rows[rows.duplicated("anchor", keep=False)]
        sizes = rows["piece"].map(len).to_numpy(np.int64)
        lanes = rows.groupby("anchor", sort=False).ngroup().to_numpy()
        # Lanes of like size are sorted together, so that none waits for a longer one.
        total = np.bincount(lanes, sizes)
        order = np.lexsort((lanes, total[lanes]))
        rows, sizes, lanes = rows.iloc[order], sizes[order], lanes[order]
        ends = np.append(runs(lanes)[1:], len(lanes)) if len(lanes) else []
        done, filled = 0, np.cumsum(sizes)
        for k, end in enumerate(ends):
            if k + 1 < len(ends) and filled[ends[k + 1] - 1] - filled[done] < SYMBOLS_AT_ONCE:
                continue
            part = rows.iloc[done:end]
            own = np.repeat(np.arange(len(runs(lanes[done:end]))), np.diff(runs(lanes[done:end]), append=end - done))
            who, at = first_holders(part["piece"].tolist(), part["doc_id"].to_numpy(), own, window)
            starts = part["start"].to_numpy()[who] + at
            found.append(np.stack([part["doc_id"].to_numpy()[who], starts, np.full(len(who), window)], axis=1))
            done = end
        return join_windows(*np.concatenate(found).T)

    pieces = texts.join(held, "doc_id").mapInPandas(
        cut, "anchor long, doc_id long, start long, piece binary, length long, bin long")
    return pieces.groupBy("bin").applyInPandas(compare, "doc_id long, start long, length long")


def hash_bytes(piece: bytes) -> int:
    """A signed 64-bit hash."""
    return int(xxhash.xxh3_64_intdigest(piece)) - 2 ** 63


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             window: int = WINDOW, holders: int = HOLDERS) -> DataFrame:
    """Take out what earlier documents hold: ``doc_id, n_bytes, spans, kept``.

    ``spans`` are the removed runs (``start, length`` in bytes, ascending and apart), ``kept`` the
    remaining bytes. Whether a byte goes is judged on the input, not on what is left. ``window`` is at
    least 50 bytes; anchors of more than ``holders`` documents are compared window by window. Null texts count as empty. Rows with equal ids are one document: they never lose
    what only they share, and what goes from one goes at the same place from all. Null ids count as
    the smallest. An empty table gives an
    empty result.
    """
    if window < WINDOW:
        raise ValueError(f"window must be at least {WINDOW}")
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeated-passages")
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
                         F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size = F.octet_length("text").cast("long")
    # Equal texts: only the smallest id's is searched, and the others go whole.
    digests = materialize(source.where(size >= window).select("id", size.alias("n"), F.md5("text").alias("digest")),
                          f"{folder}/digests")
    first = materialize(digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                        .where("first < last"), f"{folder}/copied")
    copies = materialize(digests.join(first, "digest").where("id > first").select("id", "n").distinct(),
                         f"{folder}/copies")
    later = broadcast_if_bounded(copies.select("id"), copies.count(), 32)
    texts = source.where(size >= window).join(later, "id", "left_anti").select(F.col("id").alias("doc_id"), "text")
    n_bytes = digests.agg(F.sum("n")).first()[0] or 0

    def join_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs = np.repeat(np.arange(len(batch)), batch["start"].map(len))
            joined = join_windows(docs, *[np.concatenate([*batch[c], np.zeros(0, np.int64)]) for c in ("start", "length")])
            edges = np.searchsorted(joined["doc_id"], np.arange(1, len(batch)))
            yield pd.DataFrame({"id": batch["id"], **{c: np.split(joined[c].to_numpy(), edges) if len(batch) else []
                                                      for c in ("start", "length")}})

    with setting(spark, BATCH_ROWS, str(TEXTS_AT_ONCE)):
        spans = repeated_spans(texts, window, n_bytes, holders).unionAll(copies.select("id", F.lit(0).cast("long"), "n"))
        spans = materialize(spans.groupBy(F.col("doc_id").alias("id")).agg(
            F.collect_list("start").alias("start"), F.collect_list("length").alias("length")).mapInPandas(
            join_spans, "id long, start array<long>, length array<long>"), f"{folder}/spans")
    return source.join(spans, "id", "left").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), size.alias("n_bytes"), F.expr(SPANS).alias("spans"), "text"
    ).withColumn("kept", F.expr(KEPT)).drop("text")
