"""A rollup stream whose title catalog can be replaced while it runs.

The stream keeps totals of all items, also of those that no catalog has yet. Deliveries of the
catalog go into a keyed table of their own. Titles are joined when the rollup is read, so a
delivery applies at once to every stored row, and the two tables never wait for each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratingflow.operators.constraints import COUNT_COLUMNS, MAX_TITLE_CHARS
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.streaming.aggregates import windowed_rollup
from ratingflow.streaming.batchlog import BATCH_COLUMN, BatchLog
from ratingflow.streaming.sinks import enrich_rollup

TOTALS = T.StructType([
    T.StructField("window_start", T.LongType()), T.StructField("item_id", T.IntegerType()),
    *[T.StructField(name, T.LongType()) for name in COUNT_COLUMNS], T.StructField(BATCH_COLUMN, T.IntegerType())])
TITLES = T.StructType([
    T.StructField("item_id", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField(BATCH_COLUMN, T.IntegerType())])


class DeliveredTitles(BatchLog):
    """The catalogs delivered so far, merged: an item has its newest title that the keyed table
    takes. Items missing from a delivery stay."""

    def __init__(self, path: str):
        super().__init__(path, TITLES, ["item_id"])

    def newest_rows(self, rows: DataFrame) -> DataFrame:
        fits = F.length("title") <= MAX_TITLE_CHARS
        title = F.coalesce(F.max_by("title", F.when(fits, F.col(BATCH_COLUMN))), F.min_by("title", BATCH_COLUMN))
        return rows.groupBy("item_id").agg(title.alias("title"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN))

    def deliver(self, catalog: DataFrame, number: int) -> None:
        """Take over delivery ``number`` (from 0); repeating it changes nothing."""
        self.write_batch(catalog.select("item_id", "title"), number)


class RetitledRollup:
    """The rollup in the folder ``path``: totals from a stream, titles from deliveries."""

    def __init__(self, path: str):
        self.totals = BatchLog(os.path.join(path, "totals"), TOTALS, ["window_start", "item_id"])
        self.titles = DeliveredTitles(os.path.join(path, "titles"))

    def start(self, ratings: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        """Keep the totals up to date from a stream of parsed ratings."""
        return (windowed_rollup(ratings).writeStream.queryName("rating_rollup_retitled").outputMode("update")
                .foreachBatch(self.totals.write_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start())

    def _titled(self, spark: SparkSession) -> DataFrame:
        titles = self.titles.newest(spark).select("item_id", "title")
        return enrich_rollup(self.totals.newest(spark), broadcast_if_small(titles))

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows that meet the table's rules, in its types."""
        return self._titled(spark).where("reason IS NULL").select(
            "window_start", "movie_id", "title", *[F.col(name).cast("int").alias(name) for name in COUNT_COLUMNS])

    def rejected(self, spark: SparkSession) -> DataFrame:
        """The rows set aside, with the rule that each breaks."""
        return self._titled(spark).where("reason IS NOT NULL")
