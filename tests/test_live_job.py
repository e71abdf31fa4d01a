"""The streaming job on small made-up topics: several files, odd ratings, live runs."""

import threading

import pytest

from ratingflow.plans import streams
from ratingflow.schemas import TOPIC_MESSAGE
from ratingflow.session import existing_paths
from ratingflow.streaming import jobs
from ratingflow.streaming.sinks import KeyedRollupTable


def write_tables(spark, folder, lines, files=1):
    rows = [(None, bytearray(line, "utf-8"), "ratings", 0, i, None, 0) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, TOPIC_MESSAGE).repartition(files).write.parquet(f"{folder}/rating_messages.parquet")
    spark.createDataFrame([(1, "1,2000,One"), (2, "2,2001,Two")], "line_no long, line string").write.parquet(
        f"{folder}/movie_titles.parquet")


def test_table_of_several_files_is_streamed_whole(spark, scratch):
    write_tables(spark, scratch, [f"2020-01-{day:02d},{1 + day % 2},7,4" for day in range(1, 21)], files=4)
    rows = streams.rollup_stream_early(spark, scratch).collect()
    assert sum(row.rating_count for row in rows) == 20


def test_rating_without_item_moves_the_watermark(spark, scratch):
    write_tables(spark, scratch, ["2020-01-01,1,7,4", "2020-01-01,1,8,5", "2021-01-01,what,9,3"])
    rows = streams.rollup_stream(spark, scratch, jobs.FINAL).collect()
    assert [(row.movie_id, row.rating_count, row.rating_sum) for row in rows] == [("1", 2, 9)]


@pytest.mark.parametrize("which", [0, 1])
def test_live_job_ends_when_either_query_stops(spark, scratch, which):
    write_tables(spark, scratch, ["2020-01-01,1,7,4"])
    messages = streams.message_stream(spark, scratch)
    catalog = streams._catalog(spark, scratch)

    def stop_one():
        while len(active := spark.streams.active) < 2:
            threading.Event().wait(0.2)
        sorted(active, key=lambda query: query.name)[which].stop()

    stopper = threading.Thread(target=stop_one)
    stopper.start()
    jobs.run_rating_engine(messages, catalog, KeyedRollupTable(f"{scratch}/table"), f"{scratch}/checkpoints",
                           alert_sink_path=f"{scratch}/alerts")
    stopper.join()
    assert not spark.streams.active


def test_compaction_leaves_out_a_batch_that_is_still_being_written(spark, scratch):
    table = KeyedRollupTable(f"{scratch}/table")
    schema = "window_start long, movie_id string, title string, rating_count long, rating_sum long, unique_rating_count long, reason string"
    for batch in (0, 1):
        table.write_batch(spark.createDataFrame([(0, str(batch), "T", 1, 4, 1, None)], schema), batch)
    hadoop = spark._jvm.org.apache.hadoop.fs
    marker = hadoop.Path(table.batch_path(1) + "/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).delete(marker, False)
    assert table.compact(spark) == 0
    assert len(existing_paths(spark, table.batch_path("*"))) == 2
    assert sorted(row.movie_id for row in table.read(spark).collect()) == ["0", "1"]
