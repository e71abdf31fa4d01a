"""Spark-native analytics for streams of item ratings.

Rating lines arrive as CSV text on a message topic or in landing files. The
library parses them, enriches them from a headerless title catalog, rolls them
up per 30-day event-time window, raises alerts for items that collect many high
ratings inside a sliding window, keeps a keyed rollup table up to date, and
formats the latest-results report.

Every computation is a plain ``DataFrame -> DataFrame`` function, so the same
code runs on batch input (back-fills, audits) and on streaming input (the live
job in :mod:`ratingflow.streaming`).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
