"""Rules of the keyed rollup table, checked before anything is written.

The SQL table declares every column NOT NULL, titles of at most 128
characters, ids of at most 32, 32-bit counts and a unique (window, id) key.
One bad row would fail the whole write, so rows are split first and the
rejected ones are kept apart with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TITLE_CHARS = 128
MAX_ID_CHARS = 32
INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1
COUNT_COLUMNS = ("rating_count", "rating_sum", "unique_rating_count")


def title_reason(title: str = "title") -> F.Column:
    """Why the table refuses a title, or null if it doesn't."""
    return F.when(F.col(title).isNull(), "null_title").when(F.char_length(F.col(title)) > MAX_TITLE_CHARS, "long_title")


def rejection_reason(title: str = "title", item_id: str = "item_id") -> F.Column:
    """The first table rule a rollup row breaks, or null when it breaks none."""
    out_of_range = None
    for name in COUNT_COLUMNS:
        bad = ~F.col(name).between(INT32_MIN, INT32_MAX)
        out_of_range = bad if out_of_range is None else (out_of_range | bad)
    return (
        title_reason(title)
        .when(F.char_length(F.col(item_id).cast("string")) > MAX_ID_CHARS, "long_id")
        .when(F.col("rating_sum").isNull(), "null_sum")
        .when(out_of_range, "count_range")
    )


def split_by_constraints(rollup: DataFrame) -> DataFrame:
    """Rollup rows with ``accepted`` and the first failing ``reason``."""
    reason = rejection_reason()
    return rollup.select("*", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_rows(rollup: DataFrame) -> DataFrame:
    """Only the rollup rows the table accepts."""
    return split_by_constraints(rollup).where("accepted").drop("accepted", "reason")


def to_stored_rows(rollup: DataFrame) -> DataFrame:
    """Rollup rows in the table's own types: text id, 32-bit counts."""
    return rollup.select(
        F.col("window_start").cast("long").alias("window_start"),
        F.col("item_id").cast("string").alias("movie_id"),
        "title",
        *[F.col(name).cast("int").alias(name) for name in COUNT_COLUMNS],
    )


def stored_rollup_violations(stored: DataFrame) -> DataFrame:
    """How often each table rule is broken in a stored rollup table, one row
    per rule: ``null_value`` rows, ``long_title`` rows and ``repeated_key``
    keys stored more than once. One pass: per key, then over the keys."""
    nulls = None
    for name in stored.columns:
        miss = F.col(name).isNull()
        nulls = miss if nulls is None else (nulls | miss)
    per_key = stored.groupBy("window_start", "movie_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(nulls, 1)).alias("null_value"),
        F.count(F.when(F.char_length("title") > MAX_TITLE_CHARS, 1)).alias("long_title"))
    totals = per_key.agg(
        F.coalesce(F.sum("null_value"), F.lit(0)).alias("null_value"),
        F.coalesce(F.sum("long_title"), F.lit(0)).alias("long_title"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_key"))
    rules = ["null_value", "long_title", "repeated_key"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
        for r in rules])).alias("r")).select("r.rule", "r.violations")
