"""Finding keys that several documents hold, with little to shuffle.

Most keys of a corpus occur in one document only. Each task sorts the keys of its documents and sends
them to ranges of the key space as packed numbers: sorted keys as differences, and every column in as
many bytes as its largest value needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

PACKED = "bin int, n int, packed array<binary>"
KEYS_AT_ONCE = 500_000    # keys that a task sorts together
KEYS_PER_BIN = 500_000    # keys of a range, which one task reads


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers of 64 bits without the bytes that none of them needs; the first byte is the width."""
    numbers = np.ascontiguousarray(numbers, "<u8")
    width = -(-int(numbers.max(initial=0)).bit_length() // 8)
    return bytes([width]) + numbers.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def widen(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`squeeze` packed."""
    numbers = np.zeros((n, 8), np.uint8)
    numbers[:, :packed[0]] = np.frombuffer(packed, np.uint8, offset=1).reshape(n, packed[0])
    return numbers.reshape(-1).view("<u8")


def send(keys: np.ndarray, columns: list[np.ndarray], bins: int) -> pd.DataFrame:
    """Rows of PACKED: the keys (ascending) dealt into ``bins`` ranges, with their other columns.

    Of each column the smallest value is sent once and the others by their distance from it.
    """
    edges = np.searchsorted(keys, (np.arange(1, bins, dtype=object) * 2 ** 64 // bins).astype(np.uint64))
    rows = []
    for k, (lo, hi) in enumerate(zip([0, *edges], [*edges, len(keys)])):
        if lo < hi:
            own = keys[lo:hi]
            packed = [squeeze(np.diff(own, prepend=np.uint64(0)))]
            for column in columns:
                part = column[lo:hi].astype(np.int64)
                packed += [int(part.min()).to_bytes(8, "little", signed=True),
                           squeeze((part - part.min()).view(np.uint64))]
            rows.append((k, hi - lo, packed))
    return pd.DataFrame(rows, columns=["bin", "n", "packed"])


def receive(rows: pd.DataFrame) -> list[np.ndarray]:
    """The keys and other columns of all ``rows`` of a bin, ascending by key and then by column."""
    parts = []
    for n, packed in zip(rows["n"], rows["packed"]):
        part = [np.cumsum(widen(packed[0], n), dtype=np.uint64)]
        for low, column in zip(packed[1::2], packed[2::2]):
            part.append(widen(column, n).view(np.int64) + int.from_bytes(low, "little", signed=True))
        parts.append(part)
    columns = [np.concatenate(x) for x in zip(*parts)]
    order = np.lexsort(columns[::-1])
    return [x[order] for x in columns]


def in_bulk(parts: Iterable[tuple[np.ndarray, ...]], limit: int = KEYS_AT_ONCE) -> Iterator[list[np.ndarray]]:
    """Join arrays of keys and columns until about ``limit`` keys are together."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= limit:
            yield [np.concatenate(x) for x in zip(*held)]
            held, size = [], 0
    if size:
        yield [np.concatenate(x) for x in zip(*held)]


def bins_for(n_keys: int, least: int) -> int:
    """How many ranges ``n_keys`` keys are dealt into, at least ``least``."""
    return max(least, -(-n_keys // KEYS_PER_BIN))
