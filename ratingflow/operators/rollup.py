"""Window aggregates over parsed ratings: the 30-day rollup, sliding-window
statistics, threshold anomalies and the volume summaries built from them.

Aggregation always happens before the catalog join, so the join only sees one
row per window and item. The catalog is a small, size-checked broadcast side.
Every aggregate is split into a map-side partial and a final step, so a hot
item (a third of all ratings) costs one partial row per task, not a skewed
shuffle partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.catalog import catalog_items, with_catalog
from ratingflow.operators.windows import (
    DAY_SECONDS, ROLLUP_WINDOW_SECONDS, as_timestamp, day_start, tumbling_start,
)
from ratingflow.functions.formatting import alert_text


@dataclass(frozen=True)
class AlertPreset:
    """Thresholds of the anomaly alert: window length D in days, at least
    ``min_count`` ratings and a mean of at least ``min_mean``, both inclusive."""

    name: str
    window_days: int
    min_count: int
    min_mean: float

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("window_days must be at least 1")


# The alert presets used when tuning thresholds: the default "frequent" one,
# a weekly one, and the "quiet" one that rarely fires.
FREQUENT = AlertPreset("frequent", 1, 2, 2.0)
WEEKLY = AlertPreset("weekly", 7, 25, 2.8)
QUIET = AlertPreset("quiet", 30, 70, 4.0)
PRESETS = (FREQUENT, WEEKLY, QUIET)


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that can be placed in a window and joined: date and item known."""
    return ratings.where(F.col("rated_at").isNotNull() & F.col("item_id").isNotNull())


_DATED = "_first_rated_at"


def aggregate_dated(ratings: DataFrame, keys: list, *aggregates) -> DataFrame:
    """Aggregate per ``keys`` (the first derived from ``rated_at``), keeping only
    groups of dated ratings.

    Undated rows land in a group whose date-derived key is null; they are
    dropped after the aggregation by testing an aggregate. A filter on the raw
    rows would be pushed below the parsing projection by the optimizer and parse
    every line twice; a test on an aggregate stays where it is.
    """
    grouped = ratings.groupBy(*keys).agg(*aggregates, F.min("rated_at").alias(_DATED))
    return grouped.where(F.col(_DATED).isNotNull()).drop(_DATED)


def catalog_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings of items that are in the catalog (broadcast semi join); the
    aggregations over them drop undated rows with :func:`aggregate_dated`."""
    return ratings.join(catalog_items(catalog), "item_id", "left_semi")


def rating_rollup(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per 30-day epoch-aligned window and catalog item: ratings counted (null
    ratings and re-sent copies included), their sum, the number of distinct
    rating values, and the title.

    Spark plans the exact distinct count by first shuffling on (window, item,
    rating), whose groups are small however hot an item is.
    """
    per_window = aggregate_dated(
        ratings, [tumbling_start(F.col("rated_at")).alias("window_start"), "item_id"],
        F.count(F.lit(1)).alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.countDistinct("rating").alias("unique_rating_count"),
    )
    return with_catalog(per_window, catalog, ("title",)).select(
        "window_start", "item_id", "title", "rating_count", "rating_sum", "unique_rating_count")


def daily_item_totals(ratings: DataFrame) -> DataFrame:
    """Per UTC day and item: rows, sum of ratings and non-null ratings.

    These totals add up across days, so any D-day window is the sum of D of
    them: sliding windows are computed from one row per day and item, never
    from the ratings themselves.
    """
    return aggregate_dated(
        ratings, [day_start(F.col("rated_at")).alias("day"), "item_id"],
        F.count(F.lit(1)).alias("rows"),
        F.sum("rating").alias("rating_total"),
        F.count("rating").alias("rated"),
    )


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def sliding_sums(daily: DataFrame, days_list: tuple[int, ...]) -> DataFrame:
    """Sums of the daily totals over D-day windows starting at every UTC day,
    for each D in ``days_list``, one row per item and window start whose
    window holds at least one rated day of the item (for the longest D).

    Rather than copying each daily total into D windows, every rated day d of
    an item adds the window starts from d - D + 1 (or just after the item's
    previous rated day, if later) up to d; together they are exactly the
    starts whose window holds a rated day, each once. Day d's own totals ride
    on its own start, and each D-day sum is a window function with a range
    frame of D days. One pass over the daily totals, partitioned by item: the
    work is proportional to items times active days whatever D is, and an
    item's rows never exceed the number of days, however many ratings it has.
    """
    longest = max(days_list)
    back = (longest - 1) * DAY_SECONDS
    # Co-locate each item's days once; both window steps reuse it.
    daily = daily.repartition("item_id")
    by_day = Window.partitionBy("item_id").orderBy("day")
    earliest = F.col("day") - back
    first_start = F.greatest(earliest, F.coalesce(F.lag("day").over(by_day) + DAY_SECONDS, earliest))
    spans = daily.select("item_id", "day", "rows", "rating_total", "rated",
                         first_start.alias("first_start"))
    starts = spans.select("item_id", "day", "rows", "rating_total", "rated", F.explode(
        F.sequence(F.col("first_start"), F.col("day"), F.lit(DAY_SECONDS))).alias("start"))
    own = F.col("start") == F.col("day")
    zero = F.lit(0).cast("long")
    grid = starts.select("item_id", "start", *[F.when(own, F.col(c)).otherwise(zero).alias(c)
                                               for c in ("rows", "rating_total", "rated")])
    by_start = Window.partitionBy("item_id").orderBy("start")
    sums = []
    for days in days_list:
        frame = by_start.rangeBetween(0, (days - 1) * DAY_SECONDS)
        sums += [F.sum("rows").over(frame).alias(f"rows_{days}"),
                 F.sum("rating_total").over(frame).alias(f"total_{days}"),
                 F.sum("rated").over(frame).alias(f"rated_{days}")]
    return grid.select("item_id", "start", *sums)


def sliding_stats_from_daily(daily: DataFrame, days: int) -> DataFrame:
    """Sliding D-day window statistics from :func:`daily_item_totals`."""
    sums = sliding_sums(daily, (days,)).where(F.col(f"rows_{days}") > 0)
    return sums.select(
        as_timestamp(F.col("start")).alias("window_start"),
        as_timestamp(F.col("start") + F.lit(days * DAY_SECONDS)).alias("window_end"),
        "item_id", F.col(f"rows_{days}").alias("rating_count"),
        _mean(f"total_{days}", f"rated_{days}").alias("rating_mean"),
    )


def sliding_rating_stats(ratings: DataFrame, catalog: DataFrame, days: int) -> DataFrame:
    """Count and mean of ratings per catalog item over D-day windows sliding by
    one day; a rating on day d falls in the windows starting d-D+1 to d."""
    stats = sliding_stats_from_daily(daily_item_totals(ratings), days)
    return stats.join(catalog_items(catalog), "item_id", "left_semi").select(
        "window_start", "window_end", "item_id", "rating_count", "rating_mean")


def threshold_anomalies(stats: DataFrame, preset: AlertPreset) -> DataFrame:
    """Windows whose count and mean both reach the preset; a null mean never does."""
    return stats.where((F.col("rating_count") >= preset.min_count)
                       & (F.col("rating_mean") >= preset.min_mean))


def rating_anomalies(ratings: DataFrame, catalog: DataFrame, preset: AlertPreset = FREQUENT,
                     daily: DataFrame | None = None) -> DataFrame:
    """Catalog items whose D-day window holds at least L ratings with a mean of
    at least O, with title and release year from the catalog."""
    daily = daily_item_totals(ratings) if daily is None else daily
    hits = threshold_anomalies(sliding_stats_from_daily(daily, preset.window_days), preset)
    return with_catalog(hits, catalog, ("title", "release_year")).select(
        "window_start", "window_end", "item_id", "title", "release_year",
        "rating_count", "rating_mean")


def alert_messages(anomalies: DataFrame) -> DataFrame:
    """The alert-topic text of each anomaly: start,end,title,count,mean."""
    return anomalies.select(
        "window_start", "item_id",
        alert_text(F.col("window_start"), F.col("window_end"), F.col("title"),
                   F.col("rating_count"), F.col("rating_mean")).alias("value"))


def anomaly_counts_per_item(anomalies: DataFrame) -> DataFrame:
    """How many windows alerted per item, and the first and last of them."""
    return anomalies.groupBy("item_id").agg(
        F.any_value("title").alias("title"),
        F.count(F.lit(1)).alias("alert_windows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    ).select("item_id", "title", "alert_windows", "first_window", "last_window")


def anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Anomaly windows of an item that overlap or touch, merged into episodes.

    An item has at most one window per day, so its group stays small.
    """
    earlier = Window.partitionBy("item_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("window_start") > F.max("window_end").over(earlier), F.lit(True)).cast("int")
    upto = Window.partitionBy("item_id").orderBy("window_start")
    numbered = anomalies.withColumn("_starts", starts).withColumn("_episode", F.sum("_starts").over(upto))
    return numbered.groupBy("item_id", "_episode").agg(
        F.any_value("title").alias("title"),
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("alerts"),
        F.max("rating_count").alias("peak_count"),
        F.max("rating_mean").alias("peak_mean"),
    ).drop("_episode")


def alert_evidence(ratings: DataFrame, catalog: DataFrame, preset: AlertPreset = FREQUENT) -> DataFrame:
    """What each one-day alert rests on: its ratings when copies of a message count once, their
    raters, and whether the alert still stands. ``ratings`` also have the message's whole text
    as ``value``; messages with equal text are copies."""
    messages = aggregate_dated(
        catalog_ratings(ratings, catalog), [F.date_trunc("day", "rated_at").alias("window_start"), "item_id", "value"],
        F.count(F.lit(1)).alias("copies"), F.first("rating").alias("rating"), F.first("user_id").alias("user_id"))
    rated = F.sum(F.when(F.col("rating").isNotNull(), F.col("copies")))
    days = messages.groupBy("window_start", "item_id").agg(
        F.sum("copies").alias("rating_count"),
        (F.sum(F.col("rating") * F.col("copies")) / rated).alias("rating_mean"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.avg("rating").alias("distinct_mean"),
        F.countDistinct("user_id").alias("raters"))
    stands = (F.col("distinct_count") >= preset.min_count) & (F.col("distinct_mean") >= preset.min_mean)
    return threshold_anomalies(days, preset).select(
        "window_start", "item_id", "rating_count", "distinct_count", "distinct_mean", "raters",
        F.coalesce(stands, F.lit(False)).alias("stands"))


def preset_anomalies(ratings: DataFrame, catalog: DataFrame,
                     presets: tuple[AlertPreset, ...] = PRESETS) -> DataFrame:
    """The anomalies of several presets from one pass over the ratings: the
    daily totals are computed once, and the sums of every preset's window
    length come from the same range-framed window pass over them. Rows carry
    the preset's name and window length; only catalog items count."""
    spark = ratings.sparkSession
    daily = daily_item_totals(catalog_ratings(ratings, catalog))
    lengths = tuple(sorted({p.window_days for p in presets}))
    sums = sliding_sums(daily, lengths)
    per_preset = sums.select("item_id", "start", F.explode(F.array(*[
        F.struct(F.lit(p.name).alias("preset"),
                 F.col(f"rows_{p.window_days}").alias("rating_count"),
                 F.col(f"total_{p.window_days}").alias("rating_total"),
                 F.col(f"rated_{p.window_days}").alias("rated"))
        for p in presets])).alias("w")).select("item_id", "start", "w.*")
    settings = spark.createDataFrame(
        [(p.name, p.window_days, p.min_count, float(p.min_mean)) for p in presets],
        "preset string, window_days int, min_count int, min_mean double")
    hits = per_preset.join(F.broadcast(settings), "preset").where(
        (F.col("rating_count") > 0)
        & (F.col("rating_count") >= F.col("min_count"))
        & (_mean("rating_total", "rated") >= F.col("min_mean")))
    return hits.select(
        "preset", "window_days",
        as_timestamp(F.col("start")).alias("window_start"),
        as_timestamp(F.col("start") + F.col("window_days") * DAY_SECONDS).alias("window_end"),
        "item_id", "rating_count", _mean("rating_total", "rated").alias("rating_mean"))


def anomaly_preset_comparison(ratings: DataFrame, catalog: DataFrame,
                              presets: tuple[AlertPreset, ...] = PRESETS) -> DataFrame:
    """Alerts each preset raises on the same ratings; every preset gets a row."""
    spark = ratings.sparkSession
    summaries = preset_anomalies(ratings, catalog, presets).groupBy("preset").agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.countDistinct("item_id").alias("items"),
        F.max("rating_count").alias("max_rating_count"))
    settings = spark.createDataFrame(
        [(p.name, p.window_days, p.min_count, float(p.min_mean)) for p in presets],
        "preset string, window_days int, min_count int, min_mean double")
    return settings.join(F.broadcast(summaries), "preset", "left").select(
        "preset", "window_days", "min_count", "min_mean",
        F.coalesce("anomalies", F.lit(0)).alias("anomalies"),
        F.coalesce("items", F.lit(0)).alias("items"),
        "max_rating_count")


def daily_rating_volume(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings, distinct items and mean rating per UTC day, catalog items only."""
    return aggregate_dated(
        catalog_ratings(ratings, catalog), [F.to_date("rated_at").alias("day")],
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("item_id").alias("items"),
        F.avg("rating").alias("rating_mean"),
    )


def window_rating_totals(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct items, ratings and mean rating per 30-day window."""
    totals = aggregate_dated(
        catalog_ratings(ratings, catalog), [tumbling_start(F.col("rated_at")).alias("window_start")],
        F.countDistinct("item_id").alias("items"),
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("rating_mean"),
    )
    return totals.select(
        "window_start", (F.col("window_start") + F.lit(ROLLUP_WINDOW_SECONDS)).alias("window_end"),
        "items", "ratings", "rating_mean")


def item_lifetime_summary(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog item over all input: ratings, mean, first and last day.

    Undated rows are left out by conditional aggregates rather than a filter
    on the raw rows, so each line's date is parsed once.
    """
    dated = F.col("rated_at").isNotNull()
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.when(dated, 1)).alias("ratings"),
        F.avg(F.when(dated, F.col("rating"))).alias("rating_mean"),
        F.to_date(F.min("rated_at")).alias("first_day"),
        F.to_date(F.max("rated_at")).alias("last_day"),
    ).where(F.col("ratings") > 0)
    return with_catalog(per_item, catalog, ("title", "release_year")).select(
        "item_id", "title", "release_year", "ratings", "rating_mean", "first_day", "last_day")


def item_rating_histogram(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings per catalog item and rating value (null being one value), with
    each value's share of the item's rows. Undated rows count too."""
    known = ratings.where(F.col("item_id").isNotNull()).join(
        catalog_items(catalog), "item_id", "left_semi")
    counts = known.groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    # One row per item and distinct value: the per-item window is tiny.
    item_total = F.sum("ratings").over(Window.partitionBy("item_id"))
    return counts.select("item_id", "rating", "ratings",
                         (F.col("ratings") / item_total).alias("share"))


def unmatched_item_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dated ratings the catalog join drops (item id missing or unknown), per
    30-day window and item id, null being one id."""
    unmatched = ratings.join(catalog_items(catalog), "item_id", "left_anti")
    return aggregate_dated(
        unmatched, [tumbling_start(F.col("rated_at")).alias("window_start"), "item_id"],
        F.count(F.lit(1)).alias("ratings"))


def distinct_raters(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct non-null user ids per 30-day window and catalog item.

    The count is exact: Spark shuffles distinct (window, item, user) triples
    first, which costs less at scale than a high-precision sketch buffer per
    task and group, and is never off.
    """
    return aggregate_dated(
        catalog_ratings(ratings, catalog),
        [tumbling_start(F.col("rated_at")).alias("window_start"), "item_id"],
        F.countDistinct("user_id").alias("raters"))


def with_positions(frame: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` (a top-k, not a full sort), with
    ``position`` 1..limit."""
    top = frame.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")


def newest_window_top(frame: DataFrame, order: list, limit: int,
                      eligible: str | None = None) -> DataFrame:
    """The first ``limit`` rows of the newest window (greatest ``window_start``
    in ``frame``), in ``order``, numbered by ``position``.

    One top-k ordered by window first does it in a single pass: the newest
    window's rows come first, so they are all among the top ``limit`` rows
    that matter. With ``eligible`` (a boolean column), the newest window is
    still chosen among all rows, but only eligible rows are ranked.
    """
    first = [F.desc("window_start")]
    if eligible is not None:
        first.append(F.col(eligible).desc())
    top = frame.orderBy(*first, *order).limit(limit)
    newest = F.max("window_start").over(Window.partitionBy())
    kept = top.withColumn("_newest", newest).where(F.col("window_start") == F.col("_newest"))
    if eligible is not None:
        kept = kept.where(F.col(eligible))
    return kept.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")


def top_items_newest_window(rollup: DataFrame, limit: int = 50) -> DataFrame:
    """The most rated items of the newest rollup window."""
    ranked = newest_window_top(rollup, [F.desc("rating_count"), F.asc("item_id")], limit)
    return ranked.select("position", "window_start", "item_id", "title", "rating_count")


def top_rated_items_newest_window(ratings: DataFrame, catalog: DataFrame, min_count: int = 70,
                                  limit: int = 50) -> DataFrame:
    """The best-rated items with at least ``min_count`` ratings in the newest
    30-day window that has any rating."""
    per_window = aggregate_dated(
        catalog_ratings(ratings, catalog),
        [tumbling_start(F.col("rated_at")).alias("window_start"), "item_id"],
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("rating_mean"))
    marked = per_window.withColumn(
        "qualifies", (F.col("rating_count") >= min_count) & F.col("rating_mean").isNotNull())
    ranked = newest_window_top(
        marked, [F.desc("rating_mean"), F.desc("rating_count"), F.asc("item_id")], limit,
        eligible="qualifies")
    titled = with_catalog(ranked, catalog, ("title",))
    return titled.select("position", "window_start", "item_id", "title", "rating_count",
                         "rating_mean")
