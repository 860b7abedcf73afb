"""Session-level helpers: the shared scratch folder, materialisation and bounded broadcasts.

Intermediate tables that must survive executor loss, or whose lineage must be cut, are written as
Parquet under the folder named by ``spark.checkpoint.dir``. That folder must be shared storage on a
cluster; only a local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table we broadcast on the strength of a proven row bound (rows x bytes per row).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="rankfold-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    The read-back frame has a short lineage and exact size statistics, and recomputing it after an
    executor loss re-reads files instead of re-running the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(df: DataFrame, max_rows: int, row_bytes: int,
                         limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast ``df`` only when ``max_rows * row_bytes`` is proven to fit under ``limit``.

    Otherwise the frame is returned unchanged and Spark (with AQE) picks a shuffle join.
    """
    if max_rows * row_bytes <= limit:
        return F.broadcast(df)
    return df


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the jobs that run inside."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lit_or_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)
