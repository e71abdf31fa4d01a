"""Building small inputs in the tables' own shapes."""

from __future__ import annotations

import datetime
import math

from ratingflow.schemas import CATALOG_LINE, FILE_LINE, TOPIC_MESSAGE

BROKER_TIME = datetime.datetime(2024, 6, 1, tzinfo=datetime.timezone.utc)


def messages(spark, values, partition=0, offsets=None):
    """A ratings-topic snapshot holding ``values`` (text or None) in order."""
    offsets = offsets if offsets is not None else range(len(values))
    rows = []
    for offset, value in zip(offsets, values):
        data = None if value is None else value.encode("utf-8")
        key = None if value is None else value.split(",")[0].encode("utf-8")
        rows.append((key, data, "ratings", partition, offset, BROKER_TIME, 0))
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def catalog_lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], CATALOG_LINE)


def file_lines(spark, files):
    """Landing-file lines from {path: [line, ...]}."""
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FILE_LINE)


def normalise(rows):
    """Rows as sorted tuples, floats rounded and time zones dropped."""
    def one(value):
        if isinstance(value, float):
            return None if math.isnan(value) else round(value, 9)
        if isinstance(value, datetime.datetime):
            return value.replace(tzinfo=None)
        return value
    return sorted((tuple(one(v) for v in row) for row in rows), key=repr)
