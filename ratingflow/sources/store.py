"""The keyed rollup table in a SQL database, read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROLLUP_TABLE = "movie_ratings"


def read_rollup_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                     lower_bound: int, upper_bound: int, num_partitions: int = 8,
                     table: str = ROLLUP_TABLE) -> DataFrame:
    """Read the stored rollup table split on ``window_start`` into parallel
    range queries, so no single connection returns the whole table."""
    return spark.read.jdbc(url, table, column="window_start", lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)
