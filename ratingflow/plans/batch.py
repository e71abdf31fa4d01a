"""Batch jobs: parsing audits, rollups, alerts, reports and table maintenance.

Every job reads the whole of its tables from ``folder`` and returns a lazy
DataFrame; nothing is collected. The streaming counterparts live in
:mod:`ratingflow.plans.streams`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.parsing import decode_text, rating_columns, split_fields
from ratingflow.operators import alerts, catalog as cat, constraints, merge, ratings as rt
from ratingflow.operators import raters, recommend, reports, rollup as ru, surges, topic_audit
from ratingflow.session import new_run_folder, use_utc
from ratingflow.sources.tables import (
    ANOMALY_FEED, MOVIE_TITLES, NEXT_MOVIE_TITLES, RATING_FILES, RATING_MESSAGES, ROLLUP_STORE, read_table,
)
from ratingflow.sources.topic import publish_to_topic_table
from ratingflow.streaming.current import current_values, newest_day, rating_arrivals


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, RATING_MESSAGES)


def parsed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rt.parse_rating_messages(_messages(spark, folder))


def title_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.scan_catalog(read_table(spark, folder, MOVIE_TITLES))


def next_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.scan_catalog(read_table(spark, folder, NEXT_MOVIE_TITLES))


def _file_ratings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return rt.scan_rating_file_lines(read_table(spark, folder, RATING_FILES))


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, ROLLUP_STORE)


def accepted_rollup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The batch rollup rows the keyed table accepts, in the table's types."""
    return _fresh_accepted(spark, folder)


def accepted_file_rollup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup back-filled from the landing files, rows the keyed table
    accepts, in the table's types."""
    rollup = ru.rating_rollup(_file_ratings(spark, folder), title_catalog(spark, folder))
    return constraints.to_stored_rows(constraints.accepted_rows(rollup))


def _fresh_accepted(spark: SparkSession, folder: str) -> DataFrame:
    rollup = ru.rating_rollup(parsed_ratings(spark, folder), title_catalog(spark, folder))
    return constraints.to_stored_rows(constraints.accepted_rows(rollup))


# --- parsing and auditing the inputs -------------------------------------------------

def parse_rating_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating message as typed fields; unreadable fields are null."""
    return parsed_ratings(spark, folder)


def rating_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rating messages that do not parse cleanly, with the reason: written to a new
    quarantine folder under the session's shared folder, and read back from there."""
    rejected = rt.quarantine_rating_messages(_messages(spark, folder))
    path = new_run_folder(spark, "rating-quarantine")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def rating_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, items and dated rows per parsed rating value."""
    return rt.rating_value_profile(parsed_ratings(spark, folder))


def repeated_rating_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rating message values that arrived more than once."""
    return topic_audit.repeated_values(_messages(spark, folder))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in the offsets of each partition of the ratings topic."""
    return topic_audit.offset_gaps(_messages(spark, folder))


def rating_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many days ratings arrive behind the newest date already seen."""
    return topic_audit.lateness_profile(parsed_ratings(spark, folder))


def scan_title_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The title catalog, one typed entry per item id."""
    return title_catalog(spark, folder)


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines that give no entry, with the reason."""
    return cat.catalog_rejects(read_table(spark, folder, MOVIE_TITLES))


def scan_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating rows of the landing files, first line of each dropped."""
    return _file_ratings(spark, folder)


def rating_file_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files whose first line is a rating that the scan loses."""
    use_utc(spark)
    return rt.lost_first_lines(read_table(spark, folder, RATING_FILES))


def rating_file_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landing files to a new ratings topic under the session's shared folder;
    returns the published messages with the lines that they came from."""
    topic = new_run_folder(spark, "ratings-topic")
    published = publish_to_topic_table(read_table(spark, folder, RATING_FILES), topic)
    return published.select("file_path", "line_no", F.col("key").cast("string").alias("key"),
                            F.col("value").cast("string").alias("value"))


# --- rollups and summaries -----------------------------------------------------------

def rating_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum and distinct ratings per 30-day window and catalog item."""
    return ru.rating_rollup(parsed_ratings(spark, folder), title_catalog(spark, folder))


def rating_rollup_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The 30-day rollup back-filled from the landing files."""
    return ru.rating_rollup(_file_ratings(spark, folder), title_catalog(spark, folder))


def rollup_constraint_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup rows marked accepted or rejected by the table rules."""
    rollup = ru.rating_rollup(parsed_ratings(spark, folder), title_catalog(spark, folder))
    return constraints.split_by_constraints(rollup)


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters per 30-day window and catalog item."""
    return ru.distinct_raters(parsed_ratings(spark, folder), title_catalog(spark, folder))


def unmatched_item_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Dated ratings the catalog join drops, per window and item id."""
    return ru.unmatched_item_ratings(parsed_ratings(spark, folder), title_catalog(spark, folder))


def item_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per catalog item and rating value, with shares."""
    return ru.item_rating_histogram(parsed_ratings(spark, folder), title_catalog(spark, folder))


def window_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, items and mean per 30-day window."""
    return ru.window_rating_totals(parsed_ratings(spark, folder), title_catalog(spark, folder))


def daily_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, items and mean per UTC day."""
    return ru.daily_rating_volume(parsed_ratings(spark, folder), title_catalog(spark, folder))


def item_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog item: ratings, mean, first and last rating day."""
    return ru.item_lifetime_summary(parsed_ratings(spark, folder), title_catalog(spark, folder))


def top_items_newest_window(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most rated items of the newest 30-day window."""
    rollup = ru.rating_rollup(parsed_ratings(spark, folder), title_catalog(spark, folder))
    return ru.top_items_newest_window(rollup)


def top_rated_items_newest_window(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best-rated items with at least 70 ratings in the newest window."""
    return ru.top_rated_items_newest_window(parsed_ratings(spark, folder),
                                            title_catalog(spark, folder))


# --- raters --------------------------------------------------------------------------

def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many raters of each 30-day cohort rate again in later windows."""
    return raters.rater_retention(parsed_ratings(spark, folder), title_catalog(spark, folder))


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings of the newest 30 days as predicted from all earlier ones."""
    return raters.rating_prediction(parsed_ratings(spark, folder), title_catalog(spark, folder))


def _current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return current_values(newest_day(rating_arrivals(_messages(spark, folder))))


def rater_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ratings of the items, corrected for harsh raters and few ratings."""
    return raters.rater_adjusted_scores(_current_ratings(spark, folder), title_catalog(spark, folder))


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """For each item the ten items most often liked by the same raters."""
    return recommend.similar_titles(_current_ratings(spark, folder), title_catalog(spark, folder))


def title_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each rater ten items that they haven't rated yet, from those that they like.
    The current ratings and the similar items are written to the session's shared folder,
    as both are read more than once."""
    path = new_run_folder(spark, "recommendations")
    _current_ratings(spark, folder).write.parquet(f"{path}/current")
    current, catalog = spark.read.parquet(f"{path}/current"), title_catalog(spark, folder)
    recommend.similar_titles(current, catalog).write.parquet(f"{path}/similar")
    return recommend.title_recommendations(current, spark.read.parquet(f"{path}/similar"), catalog)


def rating_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an item gets far more ratings than usual for it."""
    return surges.rating_surges(parsed_ratings(spark, folder), title_catalog(spark, folder))


# --- sliding windows and alerts ------------------------------------------------------

def sliding_rating_stats(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Count and mean per catalog item over D-day windows sliding daily."""
    return ru.sliding_rating_stats(parsed_ratings(spark, folder), title_catalog(spark, folder), days)


def rating_anomalies(spark: SparkSession, folder: str,
                     preset: ru.AlertPreset = ru.FREQUENT) -> DataFrame:
    """Anomalies of any preset."""
    return ru.rating_anomalies(parsed_ratings(spark, folder), title_catalog(spark, folder), preset)


def rating_anomalies_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies of the default preset: 2 ratings averaging 2.0 in a day."""
    return rating_anomalies(spark, folder, ru.FREQUENT)


def rating_anomalies_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies of the weekly preset: 25 ratings averaging 2.8 in 7 days."""
    return rating_anomalies(spark, folder, ru.WEEKLY)


def rating_anomalies_quiet(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies of the quiet preset: 70 ratings averaging 4.0 in 30 days."""
    return rating_anomalies(spark, folder, ru.QUIET)


def rating_anomalies_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Default-preset anomalies back-filled from the landing files."""
    return ru.rating_anomalies(_file_ratings(spark, folder), title_catalog(spark, folder),
                               ru.FREQUENT)


def anomaly_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Alert-topic text of each default-preset anomaly."""
    return ru.alert_messages(rating_anomalies_daily(spark, folder))


def anomaly_counts_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """How many daily windows alerted per item."""
    return ru.anomaly_counts_per_item(rating_anomalies_daily(spark, folder))


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Quiet-preset anomalies merged into episodes, so that a burst is reported once."""
    return ru.anomaly_episodes(rating_anomalies_quiet(spark, folder)).select(
        "item_id", "title", "episode_start", "episode_end", "alerts", "peak_count", "peak_mean")


def alert_evidence_check(spark: SparkSession, folder: str) -> DataFrame:
    """What each default-preset alert rests on when re-sent messages count once."""
    text = decode_text(F.col("value"))
    ratings = _messages(spark, folder).select(text.alias("value"), *rating_columns(split_fields(text)))
    return ru.alert_evidence(ratings, title_catalog(spark, folder))


def anomaly_preset_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts raised by each threshold preset on the same ratings."""
    return ru.anomaly_preset_comparison(parsed_ratings(spark, folder), title_catalog(spark, folder))


def alert_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Alert-topic messages parsed back into their parts."""
    use_utc(spark)
    return alerts.parse_alerts(read_table(spark, folder, ANOMALY_FEED)).drop("text")


def alert_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on the alert topic matched with the anomalies the ratings topic
    gives for the preset of each window length (1, 7 and 30 days)."""
    use_utc(spark)
    parsed = alerts.parse_alerts(read_table(spark, folder, ANOMALY_FEED))
    catalog = title_catalog(spark, folder)
    found = ru.preset_anomalies(parsed_ratings(spark, folder), catalog)
    recomputed = cat.with_catalog(found, catalog, ("title",)).select(
        "window_start", "window_days", "title", "rating_count", "rating_mean")
    return alerts.reconcile_alerts(parsed, recomputed)


def late_rating_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-day window, the catalog ratings a final-mode stream would drop
    as late, reading the topic in offset order."""
    return topic_audit.late_window_ratings(parsed_ratings(spark, folder),
                                           cat.catalog_items(title_catalog(spark, folder)))


def alert_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct alerts per title and window length."""
    use_utc(spark)
    return alerts.alert_summary(alerts.parse_alerts(read_table(spark, folder, ANOMALY_FEED)))


# --- the stored table and the report ------------------------------------------------

def stored_rollup_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rollup table with typed ids and window bounds, read in ranges of
    ``window_start``; fails if a key is stored twice."""
    return reports.typed_stored_rollup(reports.checked_in_ranges(_stored(spark, folder)))


def stored_rollup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each table rule is broken in the stored table."""
    return constraints.stored_rollup_violations(_stored(spark, folder))


def rollup_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored rollup row as a report line."""
    return reports.report_lines(_stored(spark, folder))


def newest_rollup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest stored rows."""
    return reports.newest_rows(_stored(spark, folder))


def latest_results_report(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-results report: the 50 newest stored rows as lines."""
    return reports.latest_report(_stored(spark, folder))


def report_from_fresh_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The newest-50 report straight from the topic's rollup."""
    return reports.latest_report(_fresh_accepted(spark, folder))


def stale_stored_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored titles that no longer match the catalog."""
    return merge.stale_titles(_stored(spark, folder), title_catalog(spark, folder))


def catalog_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Items added, removed, retitled or re-dated by the next delivery of the catalog."""
    return cat.catalog_changes(title_catalog(spark, folder), next_catalog(spark, folder))


def stored_title_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table with the titles of the next catalog. The refreshed table is written to a
    new folder under the session's shared folder, and items whose new title the table refuses
    beside it, with the reason."""
    titled = merge.with_new_titles(_stored(spark, folder), next_catalog(spark, folder))
    run = new_run_folder(spark, "stored-titles")
    refreshed = titled.drop("reason")
    refreshed.write.parquet(f"{run}/table")
    titled.where("reason IS NOT NULL").select("movie_id", "reason").distinct().write.parquet(f"{run}/rejected")
    return spark.read.schema(refreshed.schema).parquet(f"{run}/table")


def rollup_merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the fresh rollup into the stored table would change."""
    return merge.merge_preview(_stored(spark, folder), _fresh_accepted(spark, folder))


def rollup_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after upserting the fresh rollup."""
    return merge.upsert(_stored(spark, folder), _fresh_accepted(spark, folder))
