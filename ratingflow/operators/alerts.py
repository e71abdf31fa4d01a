"""Reading alert-topic text back into its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.parsing import ALERT_TIME_PATTERN, decode_text, unquote_title
from ratingflow.operators.windows import DAY_SECONDS

# An optionally signed integer, and a plain or scientific decimal number.
_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _time(text):
    return F.try_to_timestamp(text, F.lit(ALERT_TIME_PATTERN))


def parse_alerts(messages: DataFrame) -> DataFrame:
    """Window bounds, title, count and mean of each alert message.

    The text is ``start,end,title,count,mean``; the title is whatever lies
    between the second comma and the second-to-last one, so unquoted commas in
    older messages survive. A title wrapped in double quotes loses them and
    ``\\"`` becomes ``"``. A message that does not read in full gives nulls in
    every parsed column.
    """
    text = decode_text(F.col("value"))
    parts = F.split(text, ",", -1)
    n = F.size(parts)
    start = _time(F.get(parts, 0))
    end = _time(F.get(parts, 1))
    count_text = F.get(parts, n - 2)
    mean_text = F.get(parts, n - 1)
    count = F.when(count_text.rlike(_WHOLE), count_text.try_cast("long"))
    mean = F.when(mean_text.rlike(_DECIMAL), mean_text.try_cast("double"))
    title = unquote_title(F.array_join(F.slice(parts, F.lit(3), n - 4), ","), '\\"')
    staged = messages.select(
        "partition", "offset", text.alias("text"),
        F.when(n >= 5, start).alias("ws"), F.when(n >= 5, end).alias("we"),
        F.when(n >= 5, title).alias("t"), F.when(n >= 5, count).alias("c"),
        F.when(n >= 5, mean).alias("m"))
    readable = (F.col("ws").isNotNull() & F.col("we").isNotNull() & F.col("t").isNotNull()
                & F.col("c").isNotNull() & F.col("m").isNotNull())
    days = F.floor((F.unix_seconds("we") - F.unix_seconds("ws")) / F.lit(DAY_SECONDS)).cast("int")
    return staged.select(
        "partition", "offset", "text",
        F.when(readable, F.col("ws")).alias("window_start"),
        F.when(readable, F.col("we")).alias("window_end"),
        F.when(readable, days).alias("window_days"),
        F.when(readable, F.col("t")).alias("title"),
        F.when(readable, F.col("c")).alias("rating_count"),
        F.when(readable, F.col("m")).alias("rating_mean"),
    )


def alert_summary(parsed: DataFrame) -> DataFrame:
    """Distinct alerts per title and window length; re-sent copies (same
    text) count once."""
    return parsed.where(F.col("window_start").isNotNull()).groupBy("title", "window_days").agg(
        F.countDistinct("text").alias("alerts"),
        F.max("rating_count").alias("max_rating_count"),
        F.max("rating_mean").alias("max_rating_mean"),
        F.max("window_start").alias("last_window"),
    )


def reconcile_alerts(parsed: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Alerts on the alert topic against anomalies recomputed from ratings.

    Both sides are reduced to distinct (window_start, window_days, title,
    rating_count, rating_mean); re-sent copies count once. ``status`` is
    ``confirmed`` for an alert the ratings justify exactly, ``feed_only`` for
    an alert they do not, and ``missing`` for an anomaly never published.
    Recomputed anomalies without a title are left out: they publish no text.
    """
    key = ["window_start", "window_days", "title", "rating_count", "rating_mean"]
    feed = parsed.where(F.col("window_start").isNotNull()).select(*key).distinct().withColumn(
        "on_feed", F.lit(True))
    fresh = recomputed.where(F.col("title").isNotNull()).select(*key).distinct().withColumn(
        "from_ratings", F.lit(True))
    both = feed.join(fresh, key, "full_outer")
    status = (F.when(F.col("on_feed").isNotNull() & F.col("from_ratings").isNotNull(), "confirmed")
              .when(F.col("on_feed").isNotNull(), "feed_only")
              .otherwise("missing"))
    return both.select(*key, status.alias("status"))
