"""Raters, episodes and catalog changes worked out by hand on small made-up ratings."""

import datetime

import numpy as np
import pytest

from ratingflow.operators import catalog as cat, rollup as ru
from ratingflow.operators.ratings import parse_rating_messages
from ratingflow.plans import streams
from ratingflow.schemas import TOPIC_MESSAGE
from tests.helpers import catalog_lines

DAY = datetime.timedelta(days=1)


@pytest.fixture()
def catalog(spark):
    return cat.scan_catalog(catalog_lines(spark, ["1,2000,One", "2,2001,Two", "3,2002,Three"]))


def test_overlapping_and_touching_alerts_form_one_episode(spark):
    start = datetime.datetime(2020, 1, 1)
    rows = [(item, "T", start + day * DAY, start + (day + 3) * DAY, count, mean)
            for item, day, count, mean in [(1, 0, 5, 4.0), (1, 2, 9, 4.5), (1, 5, 7, 5.0), (1, 9, 4, 4.0), (2, 1, 3, 4.2)]]
    hits = spark.createDataFrame(rows, "item_id int, title string, window_start timestamp, window_end timestamp, rating_count long, rating_mean double")
    found = {(r.item_id, (r.episode_start - start).days, (r.episode_end - start).days, r.alerts, r.peak_count, r.peak_mean)
             for r in ru.anomaly_episodes(hits).collect()}
    assert found == {(1, 0, 8, 3, 9, 5.0), (1, 9, 12, 1, 4, 4.0), (2, 1, 4, 1, 3, 4.2)}


def test_current_ratings_over_micro_batches(spark, scratch):
    values = ["2020-01-02,1,ann,3", "2020-01-01,1,ann,5", "2020-01-02,1,ann,4", "2020-01-02,1,ann,3", "2020-01-05,2,ann,9", "2020-01-05,2, ann,2"]
    run = f"{scratch}/run"
    for offset, value in enumerate(values):  # one file each; the job stops and goes on after every file
        row = (None, bytearray(value, "utf-8"), "ratings", 0, offset, datetime.datetime(2024, 1, 1), 0)
        spark.createDataFrame([row], TOPIC_MESSAGE).write.mode("append").parquet(f"{scratch}/rating_messages.parquet")
        if offset % 2:
            found = {(r.user_id, r.item_id): (r.rating, r.rated_at.day) for r in streams.current_ratings(spark, scratch, run).collect()}
    assert found == {("ann", 1): (4, 2), (" ann", 2): (2, 5)}


def test_catalog_changes(spark):
    old = cat.scan_catalog(catalog_lines(spark, ["1,2000,One", "2,2001,Two", '3,NULL,"Three"', "4,2003,Four"]))
    new = cat.scan_catalog(catalog_lines(spark, ["2,2002,two", "3,NULL,Three", "4,NULL,Four", "5,2000,"]))
    assert {tuple(row) for row in cat.catalog_changes(old, new).collect()} == {
        (1, "removed", "One", None, 2000, None), (2, "retitled", "Two", "two", 2001, 2002), (2, "redated", "Two", "two", 2001, 2002),
        (4, "redated", "Four", "Four", 2003, None), (5, "added", None, None, None, 2000)}
