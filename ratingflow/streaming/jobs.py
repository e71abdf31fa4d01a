"""Starting, stopping and waiting for the live rating queries.

The rollup and the alerts are two independent queries over one parsed rating
stream. Each has its own checkpoint folder holding source offsets and
aggregate state, so either can be stopped and restarted without counting a
message twice or missing one.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratingflow.functions.formatting import alert_text
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.operators.ratings import parse_rating_messages
from ratingflow.operators.reports import REPORT_ROWS, newest_rows, with_report_line
from ratingflow.operators.rollup import FREQUENT, AlertPreset, threshold_anomalies
from ratingflow.schemas import STORED_ROLLUP_KEY
from ratingflow.session import existing_paths, make_folder, new_run_folder
from ratingflow.sources.topic import write_to_topic
from ratingflow.streaming.aggregates import windowed_rollup, with_watermark
from ratingflow.streaming.batchlog import BATCH_COLUMN
from ratingflow.streaming.history import merge_totals
from ratingflow.streaming.panes import PaneStore, daily_panes
from ratingflow.streaming.sinks import AlertFolder, KeyedRollupTable, enrich_rollup

EARLY = "early"
FINAL = "final"
MODES = (EARLY, FINAL)
ROLLUP_TRIGGER = {"processingTime": "20 seconds"}
REPORT_TRIGGER = {"processingTime": "10 seconds"}
REFRESH_COLUMN = "refresh"
ALERT_TRIGGER: dict = {}
BOUNDED = {"availableNow": True}


def validate(mode: str, preset: AlertPreset) -> None:
    """Refuse an unknown rollup mode or a window shorter than a day."""
    if mode not in MODES:
        raise ValueError(f"rollup mode must be one of {MODES}, not {mode!r}")
    if preset.window_days < 1:
        raise ValueError("the alert window is at least one day long")


def _titles(catalog: DataFrame, columns: tuple[str, ...] = ("title",)) -> DataFrame:
    """The titles that a query joins to each of its micro-batches. They are stored once, at
    its start, as every batch would otherwise parse the catalog again."""
    titles = catalog.select("item_id", *columns)
    path = new_run_folder(catalog.sparkSession, "titles")
    titles.write.parquet(path)
    return broadcast_if_small(catalog.sparkSession.read.schema(titles.schema).parquet(path))


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


@contextmanager
def state_partitions(spark, partitions: int | None):
    """Start queries with ``partitions`` shuffle partitions, which is also the
    number of state store partitions. A checkpoint records the number at its
    first start and keeps it for good, so size it for the job; the session
    setting is restored once the query has started."""
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def start_rollup(ratings: DataFrame, catalog: DataFrame, table, checkpoint: str,
                 mode: str = EARLY, trigger: dict | None = None,
                 after_write: Callable[[int], None] | None = None,
                 partitions: int | None = None, history: DataFrame | None = None) -> StreamingQuery:
    """Start the 30-day rollup into ``table`` (a keyed table with
    ``write_batch(rows, batch_id)``).

    ``early``: every trigger writes the new running totals of the windows and
    items that changed; there is no watermark, so no rating is ever late.
    ``final``: a watermark one day behind the newest rating closes windows,
    each window and item is written once, and ratings for closed windows are
    dropped. ``after_write`` runs after a batch is written, before Spark
    commits it. ``partitions`` sizes the aggregation state (see
    :func:`state_partitions`). ``history`` has totals of earlier ratings (see
    :func:`~ratingflow.streaming.history.load_history`) that are added to the stream's.
    """
    validate(mode, FREQUENT)
    source = with_watermark(ratings) if mode == FINAL else ratings
    totals = windowed_rollup(source, with_values=history is not None)
    titles = _titles(catalog)
    if history is None:  # the join is then planned with the stream, not anew for every batch
        totals = enrich_rollup(totals, titles)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if history is None else enrich_rollup(merge_totals(batch, history), titles)
        table.write_batch(rows, batch_id)
        if after_write is not None:
            after_write(batch_id)

    writer = (totals.writeStream.queryName(f"rating_rollup_{mode}")
              .outputMode("update" if mode == EARLY else "append")
              .foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    with state_partitions(ratings.sparkSession, partitions):
        return _with_trigger(writer, ROLLUP_TRIGGER if trigger is None else trigger).start()


def start_alerts(ratings: DataFrame, catalog: DataFrame, checkpoint: str,
                 preset: AlertPreset = FREQUENT, sink_path: str | None = None,
                 kafka_servers: str | None = None, kafka_topic: str | None = None,
                 trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Publish alerts to a Kafka topic (value only, no key), or to an alert
    folder when ``sink_path`` is given. Alerts wait for their window to close,
    so each is published once per window. Daily totals are kept in the
    checkpoint folder (see :mod:`ratingflow.streaming.panes`)."""
    titles = _titles(catalog)
    store = PaneStore(os.path.join(checkpoint, "panes"), preset.window_days)

    def publish(panes: DataFrame, batch_id: int) -> None:
        closed = store.close_windows(panes, batch_id)
        if closed is None:
            return
        alerts = threshold_anomalies(closed, preset).join(titles, "item_id").select(alert_text(
            F.col("window_start"), F.col("window_end"), F.col("title"),
            F.col("rating_count"), F.col("rating_mean")).alias("value"))
        if sink_path is not None:
            AlertFolder(sink_path).write_batch(alerts, batch_id)
        else:
            write_to_topic(alerts, kafka_servers, kafka_topic)

    writer = (daily_panes(ratings, preset.window_days).writeStream.queryName(f"rating_alerts_{preset.name}")
              .outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint))
    with state_partitions(ratings.sparkSession, partitions):
        return _with_trigger(writer, ALERT_TRIGGER if trigger is None else trigger).start()


def start_alert_reader(feed: DataFrame, checkpoint: str, path: str | None = None,
                       sink_format: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Show the alert topic as text lines: each message value decoded as
    UTF-8 (a null value stays null), key, offset and broker time dropped.

    ``sink_format`` is ``parquet`` (keeps null values apart from empty ones),
    ``text`` (one line per alert) or ``console`` (the terminal, no path).
    """
    lines = feed.select(F.col("value").cast("string").alias("value"))
    writer = (lines.writeStream.queryName("alert_reader").outputMode("append")
              .format(sink_format).option("checkpointLocation", checkpoint))
    if path is not None:
        writer = writer.option("path", path)
    return _with_trigger(writer, trigger).start()


def start_report_refresh(spark: SparkSession, table: KeyedRollupTable, report_path: str, checkpoint: str,
                         limit: int = REPORT_ROWS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest-results report fresh.

    Watches the keyed table's batch folders; every 10 seconds, if the rollup has written new
    batches, the report is brought up to date and written as refresh N under ``report_path``
    (a replayed refresh rewrites its own folder). :func:`read_report` returns the newest.

    The report's order depends on keys alone. So its new rows are among its last rows and the
    changed ones, unless the table dropped one of its last rows: then it is built anew.
    """
    make_folder(spark, table.path)
    values = [field for field in table.schema if field.name != BATCH_COLUMN]
    written_by = F.regexp_extract("_metadata.file_path", f"{BATCH_COLUMN}=(-?[0-9]+)", 1).cast("int")
    changes = (spark.readStream.schema(StructType(values)).option("ignoreMissingFiles", "true").parquet(table.path)
               .select(*[field.name for field in values], written_by.alias(BATCH_COLUMN)))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        target = lambda number: os.path.join(report_path, f"{REFRESH_COLUMN}={number}")
        if batch_id > 0:
            last = session.read.parquet(target(batch_id - 1)).select(*table.schema.names)
            rows = table.newest_rows(batch.unionByName(last))
            if not rows.where("reason IS NOT NULL").join(last, STORED_ROLLUP_KEY, "left_semi").isEmpty():
                rows = table.newest(session)
        else:
            rows = table.newest(session)
        report = with_report_line(newest_rows(rows.where("reason IS NULL"), limit))
        report.write.mode("overwrite").parquet(target(batch_id))

    writer = (changes.writeStream.queryName("report_refresh").foreachBatch(refresh)
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, REPORT_TRIGGER if trigger is None else trigger).start()


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The newest refresh of the latest-results report."""
    finished = existing_paths(spark, os.path.join(report_path, f"{REFRESH_COLUMN}=*", "_SUCCESS"))
    if not finished:
        return spark.createDataFrame([], "position int, window_start long, movie_id string, line string")
    newest = max(finished, key=lambda path: int(path.rpartition("=")[2].split("/")[0]))
    return spark.read.parquet(os.path.dirname(newest)).select("position", "window_start", "movie_id", "line")


def await_queries(queries: list[StreamingQuery], bounded: bool) -> None:
    """Wait for the job to end.

    A failing query stops the others and its error is raised. Live queries
    end the job as soon as either ends; bounded runs (``availableNow``) end
    when every query has drained its input.
    """
    try:
        while running := [query for query in queries if query.isActive]:
            if len(running) < len(queries) and (
                    not bounded or any(query.exception() for query in queries if not query.isActive)):
                break
            running[0].awaitTermination(1)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error


def run_rating_engine(messages: DataFrame, catalog: DataFrame, table, checkpoint_root: str,
                      mode: str = EARLY, preset: AlertPreset = FREQUENT,
                      alert_sink_path: str | None = None, kafka_servers: str | None = None,
                      alert_topic: str | None = None, bounded: bool = False,
                      partitions: int | None = None, report_path: str | None = None) -> None:
    """The whole live job: parse the rating stream once and run the rollup
    and the alerts on it, each with its own checkpoint folder per query and
    mode. With ``report_path`` the latest-results report is kept fresh there
    while they run, and once more at the end. Returns when the job ends."""
    validate(mode, preset)
    ratings = parse_rating_messages(messages)
    trigger = BOUNDED if bounded else None
    started = []
    report_checkpoint = os.path.join(checkpoint_root, "report")
    report = None
    try:
        started.append(start_rollup(ratings, catalog, table, os.path.join(checkpoint_root, f"rollup-{mode}"),
                                    mode, trigger, partitions=partitions))
        started.append(start_alerts(ratings, catalog, os.path.join(checkpoint_root, f"alerts-{preset.name}"),
                                    preset, alert_sink_path, kafka_servers, alert_topic, trigger, partitions))
        if report_path is not None:
            report = start_report_refresh(messages.sparkSession, table, report_path, report_checkpoint)
        await_queries(started, bounded)
    finally:
        for query in [*started, *([report] if report else [])]:
            query.stop()
    if report_path is not None:
        await_queries([start_report_refresh(messages.sparkSession, table, report_path, report_checkpoint,
                                            trigger=BOUNDED)], bounded=True)


def progress_rows(query: StreamingQuery) -> list[dict]:
    """Per micro-batch: batch id, input rows, watermark and rows dropped as
    late by the stateful operators (from the query's progress reports)."""
    rows = []
    for report in query.recentProgress:
        operators = report.get("stateOperators") or []
        rows.append({
            "batch_id": int(report["batchId"]),
            "input_rows": int(report.get("numInputRows") or 0),
            "watermark": (report.get("eventTime") or {}).get("watermark"),
            "rows_dropped_late": sum(int(op.get("numRowsDroppedByWatermark") or 0)
                                     for op in operators),
            "state_rows": sum(int(op.get("numRowsTotal") or 0) for op in operators),
        })
    return rows
