"""Message topics: Kafka for the live job, or Parquet snapshots with the same
columns for replay and back-fill.

Both give ``key, value, topic, partition, offset, timestamp, timestampType``,
so everything downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.parsing import date_key
from ratingflow.operators.ratings import keyed_rating_messages, with_offsets
from ratingflow.schemas import TOPIC_MESSAGE
from ratingflow.sources.files import read_landing_lines


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest", fail_on_data_loss: bool = False,
                 **options: str) -> DataFrame:
    """Subscribe to a Kafka topic. By default reading starts at the latest
    offset and lost offsets do not fail the query; extra options such as
    ``maxOffsetsPerTrigger`` or ``minPartitions`` pass straight through."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def message_file_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic snapshot folder of Parquet files read as a stream; each new file
    is a new stretch of the topic. ``path`` may hold glob patterns."""
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def after_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Messages past a per-partition start offset (``partition``,
    ``start_offset``); partitions without a start are read from the beginning.
    This is what ``startingOffsets=latest`` does for a topic snapshot."""
    joined = messages.join(F.broadcast(start_offsets), "partition", "left")
    return joined.where(F.col("start_offset").isNull()
                        | (F.col("offset") > F.col("start_offset"))).drop("start_offset")


def latest_offsets(messages: DataFrame) -> DataFrame:
    """The greatest offset per partition of a topic snapshot: one row per
    partition."""
    return messages.groupBy("partition").agg(F.max("offset").alias("start_offset"))


def write_to_topic(messages: DataFrame, servers: str, topic: str,
                   require_all_replicas: bool = True) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic; with ``acks=all`` a
    write waits until every in-sync replica has the message."""
    writer = (messages.select(*[c for c in ("key", "value") if c in messages.columns])
              .write.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("topic", topic))
    if require_all_replicas:
        writer = writer.option("kafka.acks", "all")
    writer.save()


def publish_landing_folder(spark: SparkSession, path: str, servers: str, topic: str) -> None:
    """Publish a landing folder to the ratings topic: every line but each
    file's first, keyed by its date field, acknowledged by all replicas."""
    lines = read_landing_lines(spark, path)
    write_to_topic(lines.select(date_key(F.col("line")).alias("key"),
                                F.col("line").alias("value")), servers, topic)


def publish_to_topic_table(lines: DataFrame, path: str, topic: str = "ratings") -> DataFrame:
    """Publish landing-file lines (``file_path``, ``line_no``, ``line``) to a new ratings topic
    kept as a Parquet folder, and return its messages.

    The folder has Kafka's columns, so :func:`message_file_stream` can read it, and the line
    that each message came from. Offsets have no gaps and follow file and line order. The
    write returns when all messages are stored.
    """
    messages = with_offsets(keyed_rating_messages(lines)).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), "file_path", "line_no")
    messages.write.parquet(path)
    return lines.sparkSession.read.schema(messages.schema).parquet(path)
