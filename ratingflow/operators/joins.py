"""Joins with a broadcast side whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast a dimension only while its estimated in-memory size stays below
# this many bytes; beyond it Spark's shuffle join (and adaptive execution,
# which may still switch to a broadcast at run time) takes over.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_FIXED_WIDTH = 8
_ROW_OVERHEAD = 24


def estimated_bytes(df: DataFrame) -> int:
    """Estimated in-memory size of a (batch) DataFrame, from one aggregation:
    the bytes of its string columns plus a fixed width per other column."""
    parts = [F.lit(_ROW_OVERHEAD)]
    for col in df.schema.fields:
        if isinstance(col.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(col.name)), F.lit(0)))
        else:
            parts.append(F.lit(_FIXED_WIDTH))
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    row = df.agg(F.sum(total.cast("long")).alias("bytes")).first()
    return int(row["bytes"] or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is within ``max_bytes``."""
    if max_bytes > 0 and estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
