"""The parts of the live service on small made-up input: daily totals behind alerts, tables that
micro-batches update, publishing, history, and the report that follows the table."""

import random

import pytest
from pyspark.errors import PySparkException

from ratingflow.operators import ratings as rt
from ratingflow.operators.reports import checked_in_ranges
from ratingflow.plans import streams
from ratingflow.schemas import STORED_ROLLUP, TOPIC_MESSAGE
from ratingflow.sources.topic import publish_to_topic_table
from ratingflow.streaming import jobs
from ratingflow.streaming.sinks import KeyedRollupTable
from tests.helpers import file_lines
from tests.test_live_job import write_tables

ROLLUP_ROW = ("window_start long, movie_id string, title string, rating_count long, rating_sum long, "
              "unique_rating_count long, reason string")


def test_rating_without_item_closes_alert_windows(spark, scratch):
    write_tables(spark, scratch, ["2020-01-01,1,7,4", "2020-01-01,1,8,5", "2021-01-01,what,9,3"])
    assert [row.value for row in streams.anomaly_alert_stream(spark, scratch).collect()] == [
        "2020-01-01 00:00:00,2020-01-02 00:00:00,One,2,4.5"]


def test_readers_need_few_folders_however_many_batches(spark, scratch):
    table = KeyedRollupTable(f"{scratch}/table", snapshot_every=4)
    for batch in range(14):
        rows = [(0, str(key), "T", batch, 0, 1, None) for key in (batch % 3, 7)]
        table.write_batch(spark.createDataFrame(rows, ROLLUP_ROW), batch)
    read = {path.split("/table/")[1].split("/")[0] for path in table.newest(spark).inputFiles()}
    assert read == {"_snapshots", "batch_id=12", "batch_id=13"}
    assert {(row.movie_id, row.rating_count) for row in table.read(spark).collect()} == {("0", 12), ("1", 13), ("2", 11), ("7", 13)}
    unneeded = {path.split("/table/")[1] for path in table.superseded(spark)}
    assert unneeded == {f"batch_id={batch}" for batch in range(8)} | {"_snapshots/upto=3"}


def test_published_offsets_follow_files_and_lines_without_gaps(spark, scratch, monkeypatch):
    monkeypatch.setattr(rt, "NUMBERED_TOGETHER", 2)
    lines = file_lines(spark, {"/b": ["header", "2020-01-01,1,u,5", "", "x"], "/a": ["", "first", "2,3"], "/c": ["only"]})
    found = publish_to_topic_table(lines, f"{scratch}/topic").orderBy("offset").collect()
    assert [(row.offset, row.key.decode(), row.value.decode()) for row in found] == [
        (0, "first", "first"), (1, "2", "2,3"), (2, "2020-01-01", "2020-01-01,1,u,5"), (3, "", ""), (4, "x", "x")]
    assert spark.read.schema(TOPIC_MESSAGE).parquet(f"{scratch}/topic").where("topic = 'ratings' AND timestamp IS NOT NULL").count() == 5


def test_repeated_key_in_the_stored_table_fails_the_read(spark):
    rows = [(0, "1", "A", 1, 1, 1), (0, "2", "B", 1, 1, 1), (2592000, "1", "A", 1, 1, 1)]
    assert checked_in_ranges(spark.createDataFrame(rows, STORED_ROLLUP)).count() == 3
    with pytest.raises(PySparkException, match="more than once: 0, 2"):
        checked_in_ranges(spark.createDataFrame(rows + rows[1:2], STORED_ROLLUP)).collect()


def test_report_follows_changed_keys(spark, scratch):
    table, report = KeyedRollupTable(f"{scratch}/table"), f"{scratch}/report"
    batches = [
        [(0, "1", "A", 1, 5, 1, None), (30, "2", "B", 1, 5, 1, None), (30, "3", "C", 1, 5, 1, None)],
        [(30, "3", "C", 2, 9, 2, None), (60, "9", None, 1, 5, 1, "null_title")],  # a revised row and one refused
        [(30, "2", None, 2, 9, 2, "null_title")],  # a reported row leaves the table
        [(60, "4", "D", 1, 1, 1, None)],
    ]
    expected = [["B(2) \t 1", "C(3) \t 1"], ["B(2) \t 1", "C(3) \t 2"], ["C(3) \t 2", "A(1) \t 1"], ["D(4) \t 1", "C(3) \t 2"]]
    for number, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, ROLLUP_ROW), number)
        query = jobs.start_report_refresh(spark, table, report, f"{scratch}/checkpoint", limit=2, trigger=jobs.BOUNDED)
        jobs.await_queries([query], bounded=True)
        lines = [row.line for row in jobs.read_report(spark, report).orderBy("position").collect()]
        assert [line.split(" \t ", 1)[1].rsplit(" \t ", 2)[0] for line in lines] == expected[number]


def test_history_is_loaded_once_and_kept_over_a_restart(spark, scratch):
    write_tables(spark, scratch, ["2020-01-01,1,7,4", "2020-01-02,1,8,5", "2020-06-01,2,9,3"])
    file_lines(spark, {"/a": ["header", "2020-01-01,1,7,4", "2020-01-03,1,7,1", "2019-01-01,2,7,2"]}).write.parquet(f"{scratch}/rating_files.parquet")
    totals = lambda: sorted((row.movie_id, row.rating_count, row.rating_sum, row.unique_rating_count)
                            for row in streams.rollup_stream_with_history(spark, scratch, f"{scratch}/run").collect())
    expected = [("1", 4, 14, 3), ("2", 1, 2, 1), ("2", 1, 3, 1)]
    assert totals() == expected
    file_lines(spark, {"/b": ["header", "2020-01-01,1,7,4"]}).write.mode("append").parquet(f"{scratch}/rating_files.parquet")
    assert totals() == expected
