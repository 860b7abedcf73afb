"""Schema-checked loading of rating files with a quarantine for unusable rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("rating_timestamp", T.TimestampType()),
])
REQUIRED = ("user_id", "movie_id", "rating", "type", "rating_timestamp")


@dataclass
class CheckedLoad:
    rows: DataFrame          # every input row with its status, read back from the written tables
    usable: DataFrame        # status 'ok'
    quarantine: DataFrame    # status 'null_key'
    counts: dict


def read_ratings_checked(spark: SparkSession, path: str, schema: T.StructType = RATINGS_SCHEMA) -> DataFrame:
    """Read rating files with the declared types; fail when a required column is missing.

    Declared columns absent from the files would silently read as null, so the files' own schema
    (from the Parquet footers) is checked first. Columns not declared are ignored.
    """
    found = set(spark.read.parquet(path).columns)
    missing = [c for c in REQUIRED if c not in found]
    if missing:
        raise ValueError(f"rating files at {path} lack required column(s): {', '.join(missing)}")
    present = T.StructType([f for f in schema.fields if f.name in found])
    return spark.read.schema(present).parquet(path)


def with_load_status(df: DataFrame) -> DataFrame:
    """status = 'ok' when both keys are present, else 'null_key'; nothing else is checked."""
    ok = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    return df.withColumn("status", F.when(ok, "ok").otherwise("null_key"))


def load_ratings_checked(spark: SparkSession, path: str, out: str,
                         schema: T.StructType = RATINGS_SCHEMA) -> CheckedLoad:
    """Split the rating files into usable rows and a quarantine in one pass.

    One write partitioned by status produces ``out/status=ok`` (the usable table) and
    ``out/status=null_key`` (the quarantine); per-status counts are observed during that write.
    """
    rows = with_load_status(read_ratings_checked(spark, path, schema))
    obs = Observation("load_status")
    observed = rows.observe(obs, F.count_if(F.col("status") == "ok").alias("ok"),
                            F.count_if(F.col("status") == "null_key").alias("null_key"))
    observed.write.mode("errorifexists").partitionBy("status").parquet(out)
    counts = {k: int(v) for k, v in obs.get.items()}
    written = spark.read.schema(rows.schema).parquet(out)
    back = written.select(*rows.columns)
    return CheckedLoad(back, back.where(F.col("status") == "ok"),
                       back.where(F.col("status") == "null_key"), counts)
