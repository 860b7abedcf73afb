"""Packing documents into as few fixed-length token sequences as possible, with certified counts."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.tokens import word_token_ids
from rankfold.session import materialize, new_run_dir

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")
PLACES = PIECES + ", sequence_id long, offset long, bound long"


def cut_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                  capacity: int = 2048, separator: int = 0) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document's tokens are those of its whole text (null: empty) and one ``separator`` id.
    Only documents longer than ``capacity`` are cut, into full pieces and a rest. ``ids_crc32`` is
    the checksum of the piece's ids as unsigned little-endian 32-bit numbers.
    """
    end = int(separator).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_token_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"].fillna("").tolist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
                               ).astype({"doc_id": "Int64"})
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")
                       ).mapInPandas(cut, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can beat, by dual-feasible functions.

    Each function maps lengths to weights such that any lengths that fit in one bin have weights
    that fit in one bin, so the rounded-up total weight is a bound. Two families are tried: one
    drops lengths below a threshold and counts those above its complement as whole bins, the other
    rounds lengths to steps of 1/k of a bin. All sums are in whole numbers.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    tokens, items = np.cumsum(count * size), np.cumsum(count)
    least = np.arange(1, capacity // 2 + 1)
    whole = items[capacity] - items[capacity - least]
    between = tokens[capacity - least] - tokens[least - 1]
    best = int((whole + -(-between // capacity)).max(initial=-(-int(tokens[-1]) // capacity)))
    for k in range(1, 65):
        steps = (k + 1) * size
        # A length at an exact step keeps its share; the others round down to a step of 1/k.
        exact = steps % capacity == 0
        weight = np.where(exact, size * k, steps // capacity * capacity)
        best = max(best, -(-int((weight * count).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of every length: longest first, each into the fullest bin it fits."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: dict[int, list[int]] = defaultdict(list)
    spaces, made = 0, 0  # bit s of spaces: a bin with s free tokens exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            target = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, target = capacity, made
            made += 1
        bins[i], offsets[i] = target, capacity - space
        if space > length:
            by_space[space - length].append(target)
            spaces |= 1 << (space - length)
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, tokens_per_part: int = 16_000_000,
                rounds: int = 3) -> DataFrame:
    """Give every piece a sequence and an offset: adds ``sequence_id``, ``offset`` and ``bound``.

    Pieces are dealt at random over parts of about ``tokens_per_part`` tokens, and each part is
    packed by best-fit decreasing. A part whose number of sequences equals its lower bound is
    certified and done. The pieces of all other parts are dealt anew among them and packed again,
    for ``rounds`` rounds in all; the last packing stands even where a gap is left, and ``bound``
    tells each part's lower bound. Sequences are filled without gaps from offset 0.
    """
    spark = pieces.sparkSession

    def deal(rows: DataFrame, turn: int) -> DataFrame:
        total = rows.agg(F.sum("length")).first()[0] or 0
        parts = max(1, math.ceil(total / tokens_per_part))
        place = F.xxhash64(F.lit(turn), "doc_id", "piece", "ids_crc32", F.monotonically_increasing_id())

        def pack_part(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            first = (turn * (1 << 20) + int(rows["part"].iloc[0])) << 32
            return rows.drop(columns="part").assign(
                sequence_id=first + bins, offset=offsets, bound=lower_bound(lengths, capacity))
        packed = rows.withColumn("part", F.pmod(place, F.lit(parts)).cast("int")).groupBy(
            "part").applyInPandas(pack_part, PLACES)
        return materialize(packed, new_run_dir(spark, "packed-pieces"))

    done, left = [], pieces
    for turn in range(rounds):
        packed = deal(left, turn)
        part = F.shiftright("sequence_id", 32)
        gaps = [row["part"] for row in packed.groupBy(part.alias("part")).agg(
            (F.max("sequence_id") % (1 << 32) + 1).alias("made"), F.first("bound").alias("bound")
        ).where("made > bound").collect()]
        # Dealing a single part anew changes nothing.
        if len(gaps) < 2 or turn == rounds - 1:
            done.append(packed)
            break
        done.append(packed.where(~part.isin(gaps)))
        left = packed.where(part.isin(gaps)).select("doc_id", "piece", "start", "length", "ids_crc32")
    result = done[0]
    for more in done[1:]:
        result = result.unionAll(more)
    return result


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   capacity: int = 2048, separator: int = 0, **limits) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset,
    bound``. ``start`` and ``length`` name the span of the document's ids; a reader that encodes
    the text again can check them by ``ids_crc32``. Null and empty texts are a separator alone,
    repeated rows are packed each, and an empty table gives an empty result. Columns besides key
    and text are not read. ``limits`` go to ``pack_pieces``.
    """
    pieces = materialize(cut_documents(docs, tokenizer, key, text, capacity, separator),
                         new_run_dir(docs.sparkSession, "pieces"))
    return pack_pieces(pieces, capacity, **limits)
