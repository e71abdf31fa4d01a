"""Streaming jobs over a folder of the job's tables.

The ratings topic snapshot (``rating_messages.parquet``) is read as a stream
and drained with an ``availableNow`` trigger; every run gets a fresh folder for
its checkpoints and tables under the session's checkpoint folder. Each function
returns what the run left behind: the keyed table, the published alerts, or the
per-batch progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.operators.catalog import scan_catalog
from ratingflow.operators.merge import merge_preview
from ratingflow.operators.ratings import parse_rating_messages, scan_rating_file_lines
from ratingflow.operators.rollup import FREQUENT, QUIET, AlertPreset
from ratingflow.operators.windows import ROLLUP_WINDOW_DAYS
from ratingflow.plans.batch import accepted_rollup_rows, next_catalog
from ratingflow.session import existing_paths, keep_all_progress, new_run_folder, use_rocksdb_state, use_utc
from ratingflow.sources.files import stream_rating_folder
from ratingflow.sources.tables import ANOMALY_FEED, MOVIE_TITLES, RATING_FILES, RATING_MESSAGES, read_table, table_path
from ratingflow.sources.topic import after_offsets, latest_offsets, message_file_stream, publish_to_topic_table
from ratingflow.streaming import jobs
from ratingflow.streaming.current import CurrentRatings, start_current_ratings
from ratingflow.streaming.history import load_history
from ratingflow.streaming.late import LateRatings, Windows, start_late_ratings
from ratingflow.streaming.retitling import RetitledRollup
from ratingflow.streaming.sinks import AlertFolder, KeyedRollupTable

PROGRESS_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("watermark", T.StringType()),
    T.StructField("rows_dropped_late", T.LongType()),
    T.StructField("state_rows", T.LongType()),
])


def message_stream(spark: SparkSession, folder: str, table: str = RATING_MESSAGES) -> DataFrame:
    """A topic snapshot table of ``folder`` read as a stream."""
    use_utc(spark)
    use_rocksdb_state(spark)
    keep_all_progress(spark)
    # The pattern matches a table stored as one file and one stored as a folder.
    return message_file_stream(spark, f"{table_path(folder, table)}*")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return scan_catalog(read_table(spark, folder, MOVIE_TITLES))


def _progress_frame(spark: SparkSession, named: dict) -> DataFrame:
    rows = [(name, r["batch_id"], r["input_rows"], r["watermark"], r["rows_dropped_late"],
             r["state_rows"]) for name, query in named.items() for r in jobs.progress_rows(query)]
    frame = spark.createDataFrame(rows, PROGRESS_SCHEMA)
    return frame.withColumn("watermark", F.to_timestamp("watermark"))


#: State partitions of jobs that take one landing file per micro-batch. Each partition is
#: opened and stored again for every file, which takes longer than to count a file's ratings.
FILE_STREAM_PARTITIONS = 4


def run_rollup(spark: SparkSession, ratings: DataFrame, catalog: DataFrame, run: str,
               mode: str = jobs.EARLY, partitions: int | None = None) -> tuple[KeyedRollupTable, object]:
    """Drain a rating stream into a new keyed table under ``run``."""
    table = KeyedRollupTable(os.path.join(run, "rollup_table"))
    query = jobs.start_rollup(ratings, catalog, table, os.path.join(run, f"rollup-{mode}"),
                              mode, jobs.BOUNDED, partitions=partitions)
    jobs.await_queries([query], bounded=True)
    return table, query


def run_alerts(spark: SparkSession, ratings: DataFrame, catalog: DataFrame, run: str,
               preset: AlertPreset = FREQUENT, partitions: int | None = None) -> tuple[AlertFolder, object]:
    """Drain a rating stream into a new alert folder under ``run``."""
    sink = AlertFolder(os.path.join(run, "alerts"))
    query = jobs.start_alerts(ratings, catalog, os.path.join(run, f"alerts-{preset.name}"),
                              preset, sink_path=sink.path, trigger=jobs.BOUNDED, partitions=partitions)
    jobs.await_queries([query], bounded=True)
    return sink, query


def rollup_stream(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    run = new_run_folder(spark, f"rollup-{mode}")
    ratings = parse_rating_messages(message_stream(spark, folder))
    table, _ = run_rollup(spark, ratings, _catalog(spark, folder), run, mode)
    return table.read(spark)


def rollup_stream_early(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed rollup table after streaming the ratings topic with early,
    revised totals."""
    return rollup_stream(spark, folder, jobs.EARLY)


def table_drift(streamed: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Key by key, a keyed table left by a stream against the batch result:
    ``same``, ``differs``, ``stream_only`` or ``batch_only``, with both
    rating counts. Anything but ``same`` means a micro-batch was lost,
    doubled or mis-merged."""
    preview = merge_preview(streamed, batch_rows)
    status = (F.when(F.col("change") == "insert", "batch_only")
              .when(F.col("change") == "keep", "stream_only")
              .when(F.col("change") == "update", "differs")
              .otherwise("same"))
    return preview.select("window_start", "movie_id", status.alias("status"),
                          F.col("stored_count").alias("stream_count"),
                          F.col("fresh_count").alias("batch_count"))


def rollup_stream_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The early-mode stream's keyed table against the batch rollup of the
    same topic snapshot, key by key (see :func:`table_drift`)."""
    return table_drift(rollup_stream(spark, folder, jobs.EARLY), accepted_rollup_rows(spark, folder))


def rollup_stream_final(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed rollup table after streaming the ratings topic, each window
    written once when closed."""
    return rollup_stream(spark, folder, jobs.FINAL)


def alert_stream(spark: SparkSession, folder: str, preset: AlertPreset) -> DataFrame:
    run = new_run_folder(spark, f"alerts-{preset.name}")
    ratings = parse_rating_messages(message_stream(spark, folder))
    sink, _ = run_alerts(spark, ratings, _catalog(spark, folder), run, preset)
    return sink.read(spark)


def anomaly_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts published by streaming the ratings topic, default preset."""
    return alert_stream(spark, folder, FREQUENT)


def anomaly_alert_stream_quiet(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts published by streaming the ratings topic, quiet preset."""
    return alert_stream(spark, folder, QUIET)


def rating_engine_fanout(spark: SparkSession, folder: str, mode: str = jobs.EARLY,
                         preset: AlertPreset = FREQUENT) -> DataFrame:
    """Run rollup and alerts as one job over one parsed stream; return the
    keyed table."""
    run = new_run_folder(spark, "engine")
    table = KeyedRollupTable(os.path.join(run, "rollup_table"))
    jobs.run_rating_engine(message_stream(spark, folder), _catalog(spark, folder), table,
                           os.path.join(run, "checkpoints"), mode, preset,
                           alert_sink_path=os.path.join(run, "alerts"), bounded=True)
    return table.read(spark)


def rollup_stream_with_history(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The keyed rollup table with the landing files as history, revised by the live topic.
    Calling it again with the same ``run`` folder resumes the job."""
    run = run or new_run_folder(spark, "rollup-history")
    catalog = _catalog(spark, folder)
    table = KeyedRollupTable(os.path.join(run, "rollup_table"))
    ratings = parse_rating_messages(message_stream(spark, folder))
    past = scan_rating_file_lines(read_table(spark, folder, RATING_FILES))
    history = load_history(past, catalog, table, os.path.join(run, "history"))
    query = jobs.start_rollup(ratings, catalog, table, os.path.join(run, "rollup-early"), jobs.EARLY,
                              jobs.BOUNDED, history=history)
    jobs.await_queries([query], bounded=True)
    return table.read(spark)


def rollup_stream_catalog_update(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup table of the ratings topic after a new title catalog was delivered while the
    stream was running."""
    run = new_run_folder(spark, "rollup-retitled")
    rollup = RetitledRollup(os.path.join(run, "rollup"))
    rollup.titles.deliver(_catalog(spark, folder), 0)
    query = rollup.start(parse_rating_messages(message_stream(spark, folder)), os.path.join(run, "checkpoint"), jobs.BOUNDED)
    try:
        rollup.titles.deliver(next_catalog(spark, folder), 1)
    finally:
        jobs.await_queries([query], bounded=True)
    return rollup.read(spark)


def current_ratings(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Each rater's current rating per item, kept from the ratings topic. Calling it again with
    the same ``run`` folder resumes the job."""
    run = run or new_run_folder(spark, "current-ratings")
    table = CurrentRatings(os.path.join(run, "table"))
    query = start_current_ratings(message_stream(spark, folder), table, os.path.join(run, "checkpoint"), jobs.BOUNDED)
    jobs.await_queries([query], bounded=True)
    return table.read(spark)


def landing_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole service on the landing files: publish them to a new ratings topic, stream the
    rollup and the alerts from it, and keep the latest-results report fresh; returns it."""
    use_utc(spark)
    use_rocksdb_state(spark)
    run = new_run_folder(spark, "service")
    topic, report = os.path.join(run, "topic"), os.path.join(run, "report")
    publish_to_topic_table(read_table(spark, folder, RATING_FILES), topic)
    jobs.run_rating_engine(
        message_file_stream(spark, topic), _catalog(spark, folder), KeyedRollupTable(os.path.join(run, "rollup_table")),
        os.path.join(run, "checkpoints"), alert_sink_path=os.path.join(run, "alerts"), bounded=True, report_path=report)
    return jobs.read_report(spark, report)


def stream_update_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every row each trigger of the early rollup emitted, with its batch id
    and, for rows the table refuses, the reason."""
    run = new_run_folder(spark, "emissions")
    ratings = parse_rating_messages(message_stream(spark, folder))
    table, _ = run_rollup(spark, ratings, _catalog(spark, folder), run, jobs.EARLY)
    return table.log(spark)


def stream_watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the final-mode rollup and of the alert query: the
    event-time watermark, input rows, late rows dropped and state rows."""
    run = new_run_folder(spark, "watermarks")
    messages = message_stream(spark, folder)
    ratings = parse_rating_messages(messages)
    catalog = _catalog(spark, folder)
    _, rollup = run_rollup(spark, ratings, catalog, run, jobs.FINAL)
    _, alerts = run_alerts(spark, ratings, catalog, run, FREQUENT)
    return _progress_frame(spark, {"rollup_final": rollup, "alerts_frequent": alerts})


def late_ratings(messages: DataFrame, run: str, preset: AlertPreset = FREQUENT) -> DataFrame:
    """Per micro-batch of a topic stream, the ratings too late for their 30-day window and
    those too late for all alert windows of ``preset``; kept under ``run``."""
    report = LateRatings(os.path.join(run, "late_ratings"), [
        Windows("rollup", ROLLUP_WINDOW_DAYS, ROLLUP_WINDOW_DAYS), Windows(f"alerts_{preset.name}", preset.window_days, 1)])
    query = start_late_ratings(parse_rating_messages(messages), report, os.path.join(run, "late-ratings"), jobs.BOUNDED)
    jobs.await_queries([query], bounded=True)
    return report.read(messages.sparkSession)


def alert_feed_read(spark: SparkSession, folder: str) -> DataFrame:
    """The alert topic read as a stream from its earliest message, each value
    decoded as text and written to a line sink."""
    run = new_run_folder(spark, "alert-feed")
    lines = os.path.join(run, "lines")
    query = jobs.start_alert_reader(message_stream(spark, folder, ANOMALY_FEED),
                                    os.path.join(run, "checkpoint"), lines, "parquet",
                                    jobs.BOUNDED)
    jobs.await_queries([query], bounded=True)
    return spark.read.parquet(lines)


def rollup_file_stream(spark: SparkSession, landing: str, catalog_folder: str,
                       mode: str = jobs.EARLY) -> DataFrame:
    """Stream a landing folder of rating CSV files, one file per micro-batch,
    into a new keyed rollup table; returns the table."""
    use_utc(spark)
    use_rocksdb_state(spark)
    run = new_run_folder(spark, f"file-rollup-{mode}")
    ratings = stream_rating_folder(spark, landing, max_files_per_trigger=1)
    table, _ = run_rollup(spark, ratings, _catalog(spark, catalog_folder), run, mode, FILE_STREAM_PARTITIONS)
    return table.read(spark)


def anomaly_file_stream(spark: SparkSession, landing: str, catalog_folder: str,
                        preset: AlertPreset = FREQUENT) -> DataFrame:
    """Stream a landing folder of rating CSV files, one file per micro-batch,
    and publish alerts as their windows close; returns the alerts."""
    use_utc(spark)
    use_rocksdb_state(spark)
    run = new_run_folder(spark, f"file-alerts-{preset.name}")
    ratings = stream_rating_folder(spark, landing, max_files_per_trigger=1)
    sink, _ = run_alerts(spark, ratings, _catalog(spark, catalog_folder), run, preset, FILE_STREAM_PARTITIONS)
    return sink.read(spark)


def topic_folder_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic snapshot files (``path`` may be a glob) as a stream."""
    use_utc(spark)
    use_rocksdb_state(spark)
    return message_file_stream(spark, path, max_files_per_trigger=max_files_per_trigger)


def rollup_from_topic_folder(spark: SparkSession, topic_path: str, catalog_folder: str,
                             run: str, mode: str = jobs.EARLY,
                             max_files_per_trigger: int | None = None,
                             starting_offsets: str = "earliest",
                             after_write=None, partitions: int | None = None) -> KeyedRollupTable:
    """Drain a topic folder into the keyed table kept under ``run``.

    Calling it again with the same ``run`` resumes from the checkpoint: files
    already processed are skipped and aggregate state carries over. With
    ``starting_offsets="latest"`` the messages present when the run folder is
    first used are skipped, as a Kafka subscription starting at the latest
    offset would; those start offsets are stored in the run folder. ``partitions``
    sizes the aggregation state when the run folder is first used.
    """
    messages = topic_folder_stream(spark, topic_path, max_files_per_trigger)
    if starting_offsets == "latest":
        start_path = os.path.join(run, "start_offsets")
        if not existing_paths(spark, os.path.join(start_path, "_SUCCESS")):
            present = spark.read.schema(messages.schema).parquet(topic_path)
            latest_offsets(present).write.mode("overwrite").parquet(start_path)
        messages = after_offsets(messages, spark.read.parquet(start_path))
    elif starting_offsets != "earliest":
        raise ValueError("starting_offsets is 'earliest' or 'latest'")
    table = KeyedRollupTable(os.path.join(run, "rollup_table"))
    query = jobs.start_rollup(parse_rating_messages(messages), _catalog(spark, catalog_folder),
                              table, os.path.join(run, f"rollup-{mode}"), mode, jobs.BOUNDED,
                              after_write=after_write, partitions=partitions)
    jobs.await_queries([query], bounded=True)
    return table


def alerts_from_topic_folder(spark: SparkSession, topic_path: str, catalog_folder: str,
                             run: str, preset: AlertPreset = FREQUENT,
                             max_files_per_trigger: int | None = None) -> tuple[AlertFolder, object]:
    """Drain a topic folder into the alert folder kept under ``run``; calling
    it again with the same ``run`` resumes from the checkpoint."""
    messages = topic_folder_stream(spark, topic_path, max_files_per_trigger)
    return run_alerts(spark, parse_rating_messages(messages),
                      _catalog(spark, catalog_folder), run, preset)
