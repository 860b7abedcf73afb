"""Reading the ratings table from a relational database over JDBC, in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("rating_id", "user_id", "movie_id", "rating", "type", "rating_timestamp")
REQUIRED = ("user_id", "movie_id", "rating", "type", "rating_timestamp")


def read_ratings_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Every row of ``table`` with the rating columns, as stored (no filtering or de-duplication).

    Connection URL and credentials (``properties``: user, password, driver, ...) are arguments.
    With a numeric ``partition_column`` the table is read by ``num_partitions`` tasks; Spark leaves
    the first and last ranges open (and puts nulls in the first), so rows outside the bounds are
    still read and the result does not depend on the bounds or the partition count. Fails with
    an error naming any missing required column.
    """
    reader = spark.read.option("fetchsize", "10000")
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    else:
        df = reader.jdbc(url, table, properties=properties)
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c in REQUIRED if c not in lower]
    if missing:
        raise ValueError(f"table {table} lacks required column(s): {', '.join(missing)}")
    cols = [lower[c] for c in RATING_COLUMNS if c in lower]
    return df.select(*[df[c].alias(c.lower()) for c in cols])
