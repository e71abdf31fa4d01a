import datetime

import pytest

from ratingflow.operators import catalog as cat
from ratingflow.operators import constraints, reports, rollup as ru
from ratingflow.operators import ratings as rt
from tests import small_stream as ss
from tests.helpers import catalog_lines, messages


@pytest.fixture()
def ratings(spark):
    return rt.parse_rating_messages(messages(spark, ss.all_lines()))


@pytest.fixture()
def catalog(spark):
    return cat.scan_catalog(catalog_lines(spark, ss.CATALOG))


def test_rollup_of_the_small_stream(ratings, catalog):
    rows = ru.rating_rollup(ratings, catalog).collect()
    got = {(r.window_start, str(r.item_id), r.rating_count, r.rating_sum, r.unique_rating_count)
           for r in rows}
    assert got == ss.BATCH_TABLE


def test_report_lines_of_the_small_stream(ratings, catalog):
    stored = constraints.to_stored_rows(
        constraints.accepted_rows(ru.rating_rollup(ratings, catalog)))
    lines = [r.line for r in reports.latest_report(stored).orderBy("position").collect()]
    assert lines == ss.REPORT


def test_default_alerts_of_the_small_stream(ratings, catalog):
    anomalies = ru.rating_anomalies(ratings, catalog, ru.FREQUENT)
    values = {r.value for r in ru.alert_messages(anomalies).collect()}
    assert values == ss.BATCH_ALERTS


def test_three_day_windows_meet_thresholds_inclusively(ratings, catalog):
    preset = ru.AlertPreset("test", 3, 3, 2.0)
    rows = ru.rating_anomalies(ratings, catalog, preset).collect()
    got = {(r.window_start.date().isoformat(), r.item_id, r.rating_count, round(r.rating_mean, 12))
           for r in rows}
    assert got == {("2023-12-31", 1, 3, round(13 / 3, 12)), ("2024-01-01", 1, 3, round(13 / 3, 12)),
                   ("2024-01-20", 3, 3, round(14 / 3, 12)), ("2024-01-21", 3, 3, round(14 / 3, 12))}


def test_null_ratings_count_but_do_not_sum(spark, catalog):
    # Made-up lines: two null ratings and one real one for the same item and day.
    ratings = rt.parse_rating_messages(messages(
        spark, ["2024-01-01,1,u1", "2024-01-01,1,u2,4.5", "2024-01-01,1,u3,4", "2024-01-01,3,u4"]))
    rows = {r.item_id: r for r in ru.rating_rollup(ratings, catalog).collect()}
    assert (rows[1].rating_count, rows[1].rating_sum, rows[1].unique_rating_count) == (3, 4, 1)
    assert (rows[3].rating_count, rows[3].rating_sum, rows[3].unique_rating_count) == (1, None, 0)
    split = {r.item_id: r.reason for r in
             constraints.split_by_constraints(ru.rating_rollup(ratings, catalog)).collect()}
    assert split == {1: None, 3: "null_sum"}
    stats = {r.item_id: r for r in ru.sliding_rating_stats(ratings, catalog, 1).collect()}
    assert stats[1].rating_mean == 4.0 and stats[3].rating_mean is None
    assert ru.rating_anomalies(ratings, catalog, ru.AlertPreset("t", 1, 1, 0.0)).where(
        "item_id = 3").count() == 0


def test_constraint_reasons_in_order(spark):
    rows = [(0, 1, None, 1, 1, 1), (0, 2, "x" * 129, 1, 1, 1), (0, 3, "é" * 128, 1, 1, 1),
            (0, 4, "ok", 1, None, 0), (0, 5, "ok", 2 ** 31, 1, 1), (0, 6, "ok", 1, -(2 ** 31) - 1, 1)]
    df = spark.createDataFrame(rows, "window_start long, item_id int, title string, "
                                     "rating_count long, rating_sum long, unique_rating_count long")
    got = {r.item_id: (r.accepted, r.reason) for r in constraints.split_by_constraints(df).collect()}
    assert got == {1: (False, "null_title"), 2: (False, "long_title"), 3: (True, None),
                   4: (False, "null_sum"), 5: (False, "count_range"), 6: (False, "count_range")}


def test_window_edges_are_epoch_aligned(spark, catalog):
    # Made-up lines on both sides of the W1/W2 boundary (2024-01-18 UTC).
    ratings = rt.parse_rating_messages(messages(spark, ["2024-01-17,1,u,1", "2024-01-18,1,u,1"]))
    starts = sorted(r.window_start for r in ru.rating_rollup(ratings, catalog).collect())
    assert starts == [ss.W1, ss.W2]
    assert datetime.datetime.fromtimestamp(ss.W2, datetime.timezone.utc).date() == datetime.date(2024, 1, 18)


def test_preset_comparison_lists_every_preset(ratings, catalog):
    rows = {r.preset: r for r in ru.anomaly_preset_comparison(ratings, catalog).collect()}
    assert set(rows) == {"frequent", "weekly", "quiet"}
    assert rows["frequent"].anomalies == 4 and rows["frequent"].items == 3
    assert rows["quiet"].anomalies == 0 and rows["quiet"].max_rating_count is None


def test_histogram_shares_add_up(ratings, catalog):
    rows = ru.item_rating_histogram(ratings, catalog).collect()
    totals = {}
    for r in rows:
        totals[r.item_id] = totals.get(r.item_id, 0) + r.share
    assert all(abs(t - 1) < 1e-12 for t in totals.values())
    assert 9 not in totals


def test_unmatched_counts_unknown_and_missing_ids(spark, catalog):
    # Made-up lines: an unknown item, a missing item and a known one.
    ratings = rt.parse_rating_messages(messages(
        spark, ["2024-01-01,9,u,5", "2024-01-01,9,u,4", "2024-01-01,,u,5", "2024-01-01,1,u,5",
                "bad,9,u,5"]))
    got = {(r.item_id, r.ratings) for r in ru.unmatched_item_ratings(ratings, catalog).collect()}
    assert got == {(9, 2), (None, 1)}


def test_top_items_take_the_newest_window(ratings, catalog):
    rollup = ru.rating_rollup(ratings, catalog)
    rows = ru.top_items_newest_window(rollup, limit=1).collect()
    assert [(r.position, r.window_start, r.item_id, r.rating_count) for r in rows] == [
        (1, ss.W2, 3, 5)]
