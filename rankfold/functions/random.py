"""Reproducible randomness from a keyed hash.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another cluster shape (or the
recomputation of a lost partition) would draw different numbers. Every random value here is instead a
pure function of ``(seed, tag, a, b)``: the first 13 hex digits of the MD5 of those values joined by
``':'``, a 52-bit integer. Divided by 2^52 it is uniform on [0, 1). The same expression exists in most
SQL engines (``md5``, ``substr``, hex conversion), which lets tests restate sampling in plain SQL.

Tags in use: ``user`` and ``item`` for initial vectors with ``(a, b) = (id, position)``; ``pos`` and
``neg`` for sampling with ``(a, b) = (step, draw number)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankfold.session import lit_or_col

TWO_POW_52 = float(2 ** 52)


def keyed_hash(seed, tag, a, b) -> Column:
    """52-bit non-negative integer hash of ``seed:tag:a:b`` (integers and plain tags only)."""
    text = F.concat_ws(":", lit_or_col(str(seed)), lit_or_col(tag), lit_or_col(a), lit_or_col(b))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def keyed_uniform(seed, tag, a, b) -> Column:
    """Uniform double on [0, 1) determined by the key."""
    return keyed_hash(seed, tag, a, b) / F.lit(TWO_POW_52)


def keyed_choice(seed, tag, a, b, n) -> Column:
    """Uniform integer on 1..n determined by the key."""
    return F.pmod(keyed_hash(seed, tag, a, b), lit_or_col(n)) + F.lit(1)


def _sql_str(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def random_vector(seed, tag, key: str, k: int, low: float = 0.0, high: float = 1.0) -> Column:
    """Array of ``k`` independent uniform values on [low, high) for the row identified by ``key``.

    Position ``d`` hashes ``(seed, tag, key, d)``, so values never depend on partitioning or row
    order, and two positions of one row are independent. The array is unrolled (as SQL text) so
    the whole projection stays inside whole-stage code generation.
    """
    span = float(high) - float(low)
    key_sql = "`" + key.replace("`", "``") + "`"
    parts = []
    for d in range(k):
        h = (f"CAST(conv(substring(md5(concat_ws(':', {_sql_str(seed)}, {_sql_str(tag)}, "
             f"{key_sql}, {d})), 1, 13), 16, 10) AS BIGINT)")
        u = f"({h} / {TWO_POW_52!r}D)"
        parts.append(u if (low == 0.0 and span == 1.0) else f"({float(low)!r}D + ({span!r}D * {u}))")
    return F.expr("array(" + ", ".join(parts) + ")")
