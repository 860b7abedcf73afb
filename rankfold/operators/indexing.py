"""Dense, ordered row numbers (1..n) at any scale.

A global ``row_number()`` without a partition moves every row into one task. Instead rows are
range-partitioned on the order key, sorted within each partition and tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in the low 33 bits).
That tagged table is written once, because range bounds come from sampling and a second evaluation
could cut partitions differently. A per-partition count (one row per partition) then gives each
partition's offset, and ``offset + position + 1`` is the global row number. The order key must be
unique, so the result does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.session import materialize, new_run_dir, shuffle_partitions

_POS = "_rf_pos"
_LOW_BITS = 33


@dataclass
class Indexed:
    """A numbered table and its row count (known without another scan)."""

    df: DataFrame
    count: int


def dense_index(df: DataFrame, order_cols: list[str], id_col: str = "id",
                path: str | None = None, num_partitions: int | None = None) -> Indexed:
    """Append ``id_col`` = 1..n following the ascending, unique order of ``order_cols``."""
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    staged = (df.repartitionByRange(parts, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn(_POS, F.monotonically_increasing_id()))
    staged = materialize(staged, path or new_run_dir(spark, "index"))
    part = F.shiftright(F.col(_POS), _LOW_BITS)
    counts = staged.groupBy(part.alias("_rf_part")).agg(F.count(F.lit(1)).alias("_rf_n"))
    before = Window.orderBy("_rf_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, collected as plain numbers.
    offsets = (counts.withColumn("_rf_off", F.coalesce(F.sum("_rf_n").over(before), F.lit(0)))
                     .collect())
    total = int(sum(r["_rf_n"] for r in offsets))
    if not offsets:
        numbered = staged.withColumn(id_col, F.lit(None).cast("bigint")).drop(_POS)
        return Indexed(numbered, 0)
    # An array is read by position; a map would be searched for every row.
    by_part = {r["_rf_part"]: int(r["_rf_off"]) for r in offsets}
    starts = F.lit([by_part.get(k, 0) for k in range(max(by_part) + 1)]).cast("array<bigint>")
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    numbered = staged.withColumn(id_col, (F.get(starts, part.cast("int")) + local + F.lit(1)).cast("bigint")).drop(_POS)
    return Indexed(numbered, total)
