"""The job's tables as Parquet files in one folder, one file per table.

A topic snapshot (``rating_messages``, ``anomaly_feed``) has the columns of
Spark's Kafka source; ``rating_files`` holds landing-file lines; ``movie_titles``
the catalog file's lines and ``movie_titles_next`` those of a later delivery; ``rollup_store`` the stored keyed rollup table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RATING_MESSAGES = "rating_messages"
RATING_FILES = "rating_files"
MOVIE_TITLES = "movie_titles"
NEXT_MOVIE_TITLES = "movie_titles_next"
ROLLUP_STORE = "rollup_store"
ANOMALY_FEED = "anomaly_feed"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; Parquet scans prune columns and push filters."""
    return spark.read.parquet(table_path(folder, name))
