"""Batch jobs on the small invented stream, against rows worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from ratingflow.plans import batch
from ratingflow.schemas import STORED_ROLLUP
from tests import small_stream as ss
from tests.helpers import catalog_lines, messages, normalise
from tests.small_stream import W1, W2

W0 = W1 - 30 * 86400
#: Made-up messages after those of the stream: no rating, a bad date, an unreadable item, nothing.
ODD = ["2024-01-22,3,u5,", "2024-13-01,1,u1,5", "2024-01-22,x,u1,5", None]
#: A made-up alert topic: one alert sent twice, one with a comma in its title, junk.
FEED = ["2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,2,4.0",
        "2024-01-03 00:00:00,2024-01-04 00:00:00,Alpha,5,3.0",
        "2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,2,4.0",
        '2024-01-01 00:00:00,2024-01-08 00:00:00,"Beta, the Sequel",30,3.5', "no alert", None]
STORED = [(W1, "1", "Alpha", 5, 18, 4), (W2, "1", "alpha", 2, 3, 2), (W0, "1", "alpha", 1, 1, 1), (W1, "77", "Gone", 1, 5, 1)]

EXPECTED = {
    batch.rating_value_profile: [  # rating, messages, items, dated
        (5, 10, 4, 9), (4, 2, 2, 2), (3, 1, 1, 1), (2, 4, 3, 4), (1, 3, 2, 3), (None, 2, 1, 1)],
    batch.daily_rating_volume: [
        ("2024-01-01", 4, 2, 2.75), ("2024-01-02", 1, 1, 5.0), ("2024-01-05", 1, 1, 1.0), ("2024-01-10", 2, 1, 5.0),
        ("2024-01-17", 1, 1, 4.0), ("2024-01-18", 3, 2, 2.0), ("2024-01-20", 1, 1, 1.0), ("2024-01-21", 1, 1, 4.0),
        ("2024-01-22", 3, 1, 5.0)],
    batch.window_rating_totals: [(W1, W2, 2, 9, 31 / 9), (W2, W2 + 30 * 86400, 2, 8, 3.0)],
    batch.item_lifetime_summary: [
        (1, "Alpha", 2003, 7, 3.0, "2024-01-01", "2024-01-20"),
        (2, "Beta, the Sequel", 2004, 4, 3.25, "2024-01-01", "2024-01-10"),
        (3, "Gamma", None, 6, 3.6, "2024-01-18", "2024-01-22")],
    batch.approx_distinct_raters: [(W1, 1, 4), (W1, 2, 4), (W2, 1, 2), (W2, 3, 5)],
    batch.anomaly_counts_per_item: [
        (1, "Alpha", 1, "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
        (2, "Beta, the Sequel", 1, "2024-01-10 00:00:00", "2024-01-10 00:00:00"),
        (3, "Gamma", 2, "2024-01-18 00:00:00", "2024-01-22 00:00:00")],
    batch.alert_feed_summary: [
        ("Alpha", 1, 2, 5, 4.0, "2024-01-03 00:00:00"), ("Beta, the Sequel", 7, 1, 30, 3.5, "2024-01-01 00:00:00")],
    batch.alert_feed_reconciliation: [
        ("2024-01-01 00:00:00", 1, "Alpha", 2, 4.0, "confirmed"),
        ("2024-01-03 00:00:00", 1, "Alpha", 5, 3.0, "feed_only"),
        ("2024-01-01 00:00:00", 7, "Beta, the Sequel", 30, 3.5, "feed_only"),
        ("2024-01-10 00:00:00", 1, "Beta, the Sequel", 2, 5.0, "missing"),
        ("2024-01-18 00:00:00", 1, "Gamma", 2, 2.0, "missing"),
        ("2024-01-22 00:00:00", 1, "Gamma", 3, 5.0, "missing")],
    # Only the rating of 5 January comes after its window has closed.
    batch.late_rating_impact: [(W1, 9, 1, 1 / 9), (W2, 8, 0, 0.0)],
    batch.stored_rollup_scan: [
        (W1, 1, "Alpha", 5, 18, 4, "2023-12-19 00:00:00", "2024-01-18 00:00:00"),
        (W2, 1, "alpha", 2, 3, 2, "2024-01-18 00:00:00", "2024-02-17 00:00:00"),
        (W0, 1, "alpha", 1, 1, 1, "2023-11-19 00:00:00", "2023-12-19 00:00:00"),
        (W1, 77, "Gone", 1, 5, 1, "2023-12-19 00:00:00", "2024-01-18 00:00:00")],
    batch.stored_rollup_audit: [("null_value", 0), ("long_title", 0), ("repeated_key", 0)],
    batch.stale_stored_titles: [("1", "alpha", "Alpha", 2), ("77", "Gone", None, 1)],
}


def write_tables(folder, **tables):
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def readable(frame):
    """Rows with dates and times as UTC text."""
    return normalise(frame.select(*[
        F.col(name).cast("string") if kind in ("date", "timestamp") else F.col(name) for name, kind in frame.dtypes]).collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        str(tmp_path_factory.mktemp("tables")),
        rating_messages=messages(spark, ss.all_lines() + ODD), movie_titles=catalog_lines(spark, ss.CATALOG),
        anomaly_feed=messages(spark, FEED), rollup_store=spark.createDataFrame(STORED, STORED_ROLLUP))


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(spark, folder, job):
    assert readable(job(spark, folder)) == normalise(EXPECTED[job])


def test_top_rated_items_need_70_ratings_in_the_newest_window(spark, scratch):
    # Made-up ratings: 3 has too few in the newest window; 5 has most of those rated 4.0; 1 and 2 tie.
    # 9 isn't in the catalog, and 4 has no rating to take a mean of.
    many = lambda day, item, rating, n: [f"{day},{item},u{i},{rating}" for i in range(n)]
    lines = (many("2024-01-02", 3, 5, 100) + many("2024-01-20", 3, 5, 69) + many("2024-01-20", 2, 5, 35)
             + many("2024-01-21", 2, 3, 35) + many("2024-01-20", 1, 4, 70) + many("2024-01-20", 5, 4, 71)
             + many("2024-01-20", 9, 5, 90) + many("2024-01-20", 4, "", 90))
    write_tables(scratch, rating_messages=messages(spark, lines), movie_titles=catalog_lines(spark, ss.CATALOG))
    assert readable(batch.top_rated_items_newest_window(spark, scratch)) == [
        (1, W2, 5, "Quoted, title", 71, 4.0), (2, W2, 1, "Alpha", 70, 4.0), (3, W2, 2, "Beta, the Sequel", 70, 4.0)]


def test_broken_rules_of_the_stored_table(spark, scratch):
    # Made-up rows: a key stored twice, a title of 129 characters, a missing sum.
    rows = STORED + [STORED[0], (W2, "2", "x" * 129, 1, 1, 1), (W2, "3", "x" * 128, 1, None, 1)]
    write_tables(scratch, rollup_store=spark.createDataFrame(rows, STORED_ROLLUP))
    assert readable(batch.stored_rollup_audit(spark, scratch)) == normalise(
        [("null_value", 1), ("long_title", 1), ("repeated_key", 1)])
    with pytest.raises(Exception, match="twice|more than once|repeated"):
        batch.stored_rollup_scan(spark, scratch).collect()
