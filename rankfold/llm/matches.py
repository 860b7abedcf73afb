"""Joining whole texts with a table of keys that only some of them have, with little to shuffle.

A small bitmap of the table's hashed keys goes to every task. Rows whose bit is not set have no match
and stay where they are; only the others are moved for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.session import BROADCAST_LIMIT_BYTES

SLICE = 32768       # bits of a bitmap, as Spark builds them
BITS_PER_KEY = 16   # about one row in 16 without a match is moved all the same


def split_by_match(rows: DataFrame, table: DataFrame, on: list[str],
                   limit: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, DataFrame]:
    """The rows that may have a match in ``table``, and those that certainly have none.

    The bitmap takes two bytes a key and at most ``limit``; beyond that more rows count as possible
    matches. Both results read ``rows`` anew.
    """
    slices = max(1, min(-(-BITS_PER_KEY * table.count() // SLICE), 8 * limit // SLICE))

    def place() -> Column:
        return F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in on]), F.lit(slices * SLICE))

    bitmap = table.select(place().alias("_at")).groupBy(F.expr(f"_at div {SLICE}").alias("_slice")).agg(
        F.bitmap_construct_agg(F.col("_at") % SLICE).alias("_bits"))
    byte = f"cast(conv(hex(substring(_bits, cast(_at % {SLICE} div 8 as int) + 1, 1)), 16, 10) as int)"
    marked = rows.withColumn("_at", place()).withColumn("_slice", F.expr(f"_at div {SLICE}")).join(
        F.broadcast(bitmap), "_slice", "left")
    held = F.coalesce(F.expr(f"shiftright({byte}, cast(_at % 8 as int)) % 2 = 1"), F.lit(False))
    return marked.where(held).select(*rows.columns), marked.where(~held).select(*rows.columns)


def left_join_few(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """``rows.join(table, on, "left")``, moving only the rows that may have a match.

    ``table`` grows with the rows, so it is never sent whole to every task.
    """
    possible, alone = split_by_match(rows, table, on)
    return possible.join(table.hint("merge"), on, "left").unionByName(alone, allowMissingColumns=True)
