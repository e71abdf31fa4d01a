"""Event-time windows as plain arithmetic on epoch seconds.

Tumbling windows are aligned to the Unix epoch (UTC), so a 30-day window is
``[s, s + 30 days)`` with ``s`` a multiple of 2,592,000 seconds, not a calendar
month. Sliding windows of D days advance by one day and start at every UTC
midnight. The streaming jobs express the same windows with ``F.window`` so that
watermarks can close them; these helpers serve batch plans, where plain
arithmetic lets rows be pre-aggregated per day before D-day sums are taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
ROLLUP_WINDOW_DAYS = 30
ROLLUP_WINDOW_SECONDS = ROLLUP_WINDOW_DAYS * DAY_SECONDS


def tumbling_start(ts: Column, width_seconds: int = ROLLUP_WINDOW_SECONDS) -> Column:
    """Epoch-second start of the epoch-aligned tumbling window holding ``ts``."""
    seconds = F.unix_seconds(ts)
    return seconds - F.pmod(seconds, F.lit(width_seconds))


def day_start(ts: Column) -> Column:
    """Epoch-second start of the UTC day holding ``ts``."""
    return tumbling_start(ts, DAY_SECONDS)


def as_timestamp(epoch_seconds: Column) -> Column:
    """Timestamp of epoch seconds."""
    return F.timestamp_seconds(epoch_seconds)
