"""The latest-results report over the keyed rollup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.formatting import report_line
from ratingflow.functions.parsing import strict_int
from ratingflow.operators.rollup import with_positions
from ratingflow.operators.windows import ROLLUP_WINDOW_SECONDS, as_timestamp
from ratingflow.schemas import STORED_ROLLUP_KEY

REPORT_ROWS = 50


def newest_order() -> list:
    """Newest window first; ties by the id read as a number, then as text."""
    as_number = F.col("movie_id").try_cast("decimal(38,0)")
    return [F.desc("window_start"), as_number.asc_nulls_last(), F.asc("movie_id")]


def with_report_line(stored: DataFrame) -> DataFrame:
    """Stored rows with their formatted report line."""
    return stored.withColumn("line", report_line(
        F.col("window_start"), F.col("movie_id"), F.col("title"), F.col("rating_count"),
        F.col("rating_sum"), F.col("unique_rating_count")))


def report_lines(stored: DataFrame) -> DataFrame:
    """Every stored row as a report line."""
    return with_report_line(stored).select("window_start", "movie_id", "line")


def newest_rows(stored: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """The ``limit`` newest stored rows with their position (a top-k)."""
    return with_positions(stored, newest_order(), limit).select(
        F.col("position").cast("int").alias("position"), *stored.columns)


def latest_report(stored: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """The newest rows as numbered report lines."""
    return with_report_line(newest_rows(stored, limit)).select(
        "position", "window_start", "movie_id", "line")


def typed_stored_rollup(stored: DataFrame) -> DataFrame:
    """Stored rows with an integer item id and timestamp window bounds."""
    return stored.select(
        "window_start", strict_int(F.col("movie_id")).alias("item_id"), "title",
        "rating_count", "rating_sum", "unique_rating_count",
        as_timestamp(F.col("window_start")).alias("window_start_ts"),
        as_timestamp(F.col("window_start") + F.lit(ROLLUP_WINDOW_SECONDS)).alias("window_end_ts"),
    )


def checked_in_ranges(stored: DataFrame) -> DataFrame:
    """The stored rows dealt out by ranges of ``window_start``, whose bounds follow from how
    the rows are spread. Reading a key that is stored more than once fails.

    All rows of a key lie in one range, so the check needs no further shuffle.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(*STORED_ROLLUP_KEY))
    key = F.concat_ws(", ", *STORED_ROLLUP_KEY)
    checked = stored.repartitionByRange("window_start").withColumn("_copies", copies)
    repeated = F.raise_error(F.concat(F.lit("the rollup table stores this key more than once: "), key))
    return checked.where(F.when(F.col("_copies") > 1, repeated.cast("boolean")).otherwise(True)).drop("_copies")
