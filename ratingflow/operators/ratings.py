"""Parsing rating messages and rating file lines, and auditing what fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.parsing import (
    date_key, decode_text, field, rating_columns, split_fields, strict_date,
)

# Quarantine reasons, in the order they are checked.
QUARANTINE_REASONS = ("null_value", "field_count", "bad_date", "bad_item", "bad_rating",
                      "rating_range")
RATING_SCALE = (1, 5)


def parse_rating_messages(messages: DataFrame) -> DataFrame:
    """Typed rating fields of every message, unreadable fields as nulls.

    One row per message, re-sent copies included. ``partition`` and ``offset``
    identify the message.
    """
    fields = split_fields(decode_text(F.col("value")))
    return messages.select(F.col("partition"), F.col("offset"), *rating_columns(fields))


def quarantine_rating_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not parse cleanly, with the first reason that applies.

    A message is clean when its value is present, has exactly four fields,
    a valid date, item and rating, and the rating is on the 1 to 5 scale.
    """
    raw = decode_text(F.col("value"))
    fields = split_fields(raw)
    parsed = messages.select(
        "partition", "offset", raw.alias("raw_value"),
        F.size(fields).alias("n_fields"), *rating_columns(fields))
    low, high = RATING_SCALE
    reason = (
        F.when(F.col("raw_value").isNull(), "null_value")
        .when(F.col("n_fields") != 4, "field_count")
        .when(F.col("rated_at").isNull(), "bad_date")
        .when(F.col("item_id").isNull(), "bad_item")
        .when(F.col("rating").isNull(), "bad_rating")
        .when(~F.col("rating").between(low, high), "rating_range")
    )
    return (parsed.select("partition", "offset", "raw_value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def rating_value_profile(ratings: DataFrame) -> DataFrame:
    """Per distinct rating value (null being one value): messages, distinct
    non-null items and dated rows."""
    return ratings.groupBy("rating").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("item_id").alias("items"),
        F.count("rated_at").alias("dated"),
    )


def scan_rating_file_lines(lines: DataFrame) -> DataFrame:
    """Typed rating rows of landing-file lines.

    Line 1 of every file is dropped whatever it holds, as the file reader
    treats it as the header; empty lines give no row.
    """
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    return body.select("file_path", "line_no", *rating_columns(split_fields(F.col("line"))))


def lost_first_lines(lines: DataFrame) -> DataFrame:
    """Files whose first line is a dated rating rather than a header, so the
    header-skipping scan loses it; with the file's line count."""
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("lost_line"),
        F.count(F.lit(1)).alias("line_count"),
    )
    first_date = strict_date(field(split_fields(F.col("lost_line")), 0))
    return per_file.where(first_date.isNotNull())


def keyed_rating_messages(lines: DataFrame) -> DataFrame:
    """Messages for the ratings topic from landing-file lines: line 1 of each
    file is skipped; every other line, empty or malformed, becomes one message
    whose key is its date field (text before the first comma)."""
    body = lines.where(F.col("line_no") > 1)
    return body.select("file_path", "line_no", date_key(F.col("line")).alias("key"),
                       F.col("line").alias("value"))


# Lines of a file that are numbered together.
NUMBERED_TOGETHER = 100_000


def with_offsets(lines: DataFrame) -> DataFrame:
    """``lines`` (``file_path``, ``line_no``) with a gapless ``offset`` from 0 in file and
    line order.

    Stretches of a file are numbered independently; each starts at the number of lines
    before it, which comes from one count per stretch.
    """
    cut = lines.withColumn("_stretch", F.floor(F.col("line_no") / NUMBERED_TOGETHER))
    counts = cut.groupBy("file_path", "_stretch").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.orderBy("file_path", "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file_path", "_stretch", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("file_path", "_stretch").orderBy("line_no"))
    return cut.withColumn("_place", within).join(starts, ["file_path", "_stretch"]).select(
        *lines.columns, (F.col("_start") + F.col("_place") - 1).alias("offset"))
