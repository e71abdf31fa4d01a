"""Sinks of the live job.

The keyed rollup table
----------------------
Each micro-batch of the rollup carries full running totals (early mode) or
final totals (final mode) for the keys it touches; a
:class:`~ratingflow.streaming.batchlog.BatchLog` keeps the newest per key.

Rows that break the table rules are written to the log too, flagged with a
reason: they never appear in the table, and a key whose newest totals break a
rule leaves the table instead of keeping stale totals.

For a SQL database, :class:`JdbcRollupTable` writes each batch to a staging
table and merges it by key with one statement.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.operators.constraints import COUNT_COLUMNS, rejection_reason, to_stored_rows
from ratingflow.schemas import STORED_ROLLUP_KEY
from ratingflow.session import existing_paths
from ratingflow.streaming.batchlog import BATCH_COLUMN, BatchLog

# Columns of every micro-batch written to the keyed table's log.
LOG_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("rating_sum", T.LongType()),
    T.StructField("unique_rating_count", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField(BATCH_COLUMN, T.IntegerType()),
])


def enrich_rollup(per_window: DataFrame, titles: DataFrame) -> DataFrame:
    """Add titles (``item_id``, ``title``) to a micro-batch of window totals
    and check the table rules; items missing from the titles drop out."""
    titled = per_window.join(titles, "item_id")
    reason = rejection_reason()
    return titled.select(
        F.col("window_start").cast("long").alias("window_start"),
        F.col("item_id").cast("string").alias("movie_id"),
        "title", *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        reason.alias("reason"))


class KeyedRollupTable(BatchLog):
    """The keyed rollup table in the folder ``path``."""

    def __init__(self, path: str, snapshot_every: int = 100):
        super().__init__(path, LOG_SCHEMA, STORED_ROLLUP_KEY, snapshot_every)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table: newest row per key, accepted rows only, in table types."""
        newest = self.newest(spark).where(F.col("reason").isNull())
        return newest.select(
            "window_start", "movie_id", "title",
            *[F.col(c).cast("int").alias(c) for c in COUNT_COLUMNS])

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Keys whose newest totals break a table rule, with the reason."""
        return self.newest(spark).where(F.col("reason").isNotNull())


class JdbcRollupTable:
    """The keyed rollup table in a SQL database.

    Each micro-batch goes to a staging table, then one ``MERGE`` replaces rows
    by (window_start, movie_id): update mode sends totals, not increments, so
    replaying a batch leaves the same table. Rejected rows are not written.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str],
                 staging_table: str | None = None):
        self.url = url
        self.table = table
        self.properties = dict(properties)
        self.staging_table = staging_table or f"{table}_staging"

    def merge_statement(self) -> str:
        cols = ["window_start", "movie_id", "title", *COUNT_COLUMNS]
        updates = ", ".join(f"{c} = s.{c}" for c in cols[2:])
        values = ", ".join(f"s.{c}" for c in cols)
        return (f"MERGE INTO {self.table} t USING {self.staging_table} s "
                f"ON t.window_start = s.window_start AND t.movie_id = s.movie_id "
                f"WHEN MATCHED THEN UPDATE SET {updates} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({values})")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        accepted = to_stored_rows(rows.where(F.col("reason").isNull()).withColumnRenamed(
            "movie_id", "item_id"))
        (accepted.write.mode("overwrite")
         .option("createTableColumnTypes", "movie_id VARCHAR(32), title VARCHAR(128)")
         .jdbc(self.url, self.staging_table, properties=self.properties))
        spark = rows.sparkSession
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            statement = connection.createStatement()
            statement.executeUpdate(self.merge_statement())
            statement.close()
        finally:
            connection.close()


class AlertFolder:
    """The alert topic as a folder. Each micro-batch writes its alerts with overwrite, so
    that an alert lands once also if the batch is replayed."""

    def __init__(self, path: str):
        self.path = path

    def write_batch(self, alerts: DataFrame, batch_id: int) -> None:
        alerts.write.mode("overwrite").parquet(os.path.join(self.path, f"{BATCH_COLUMN}={batch_id}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """All alerts as text (``value``); none before the first windows close."""
        if not existing_paths(spark, os.path.join(self.path, f"{BATCH_COLUMN}=*")):
            return spark.createDataFrame([], "value string")
        return spark.read.schema(f"value string, {BATCH_COLUMN} int").parquet(self.path).select("value")
