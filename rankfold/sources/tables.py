"""Reading the named Parquet tables of a data folder, and rating views over other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def purchases_as_ratings(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines as implicit ratings: the customer bought the part.

    user_id = o_custkey, item_id = l_partkey, rating = ceil(l_quantity / 5), type = l_returnflag,
    rating_timestamp = l_shipdate. Lines without a matching order are dropped (inner join).
    """
    lines = lineitem.select("l_orderkey", "l_partkey", "l_quantity", "l_returnflag", "l_shipdate")
    heads = orders.select("o_orderkey", "o_custkey")
    joined = lines.join(heads, lines["l_orderkey"] == heads["o_orderkey"])
    return joined.select(
        F.col("o_custkey").alias("user_id"),
        F.col("l_partkey").alias("item_id"),
        F.ceil(F.col("l_quantity") / F.lit(5.0)).cast("double").alias("rating"),
        F.col("l_returnflag").alias("type"),
        F.col("l_shipdate").alias("rating_timestamp"),
    )


def activity_as_ratings(events: DataFrame) -> DataFrame:
    """Events as implicit ratings: item_id is the integer member ``k`` of the JSON text ``props``.

    A null, non-JSON, k-less or non-integer ``props`` gives a null item key (the row is later
    dropped as a null-key row).
    """
    k = F.get_json_object(F.col("props"), "$.k")
    item = F.when(k.rlike(r"^-?[0-9]+$"), k.try_cast("bigint"))
    return events.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        item.alias("item_id"),
        F.col("value").cast("double").alias("rating"),
        F.col("event_type").alias("type"),
        F.col("ts").alias("rating_timestamp"),
    )
