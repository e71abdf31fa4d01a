"""Declared schemas of every input and output of the rating job."""

from pyspark.sql import types as T

# A message of the ratings or alert topic, as Spark's Kafka source delivers it.
TOPIC_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One text line of a landing file, with where it came from.
FILE_LINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# One line of the headerless title catalog file.
CATALOG_LINE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING = T.StructType([
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

CATALOG = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("title", T.StringType()),
])

# Rows of the keyed rollup table, keyed by (window_start, movie_id).
STORED_ROLLUP = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("rating_sum", T.IntegerType()),
    T.StructField("unique_rating_count", T.IntegerType()),
])

STORED_ROLLUP_KEY = ["window_start", "movie_id"]
