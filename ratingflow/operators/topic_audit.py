"""Audits of the ratings topic: offset holes, re-sent messages and lateness.

Questions "in offset order within a partition" are answered without putting a
whole topic partition into one task: offsets are cut into fixed-size blocks,
each block is ordered on its own, and what a block needs from the blocks
before it (their greatest date, the first offset after them) comes from a
small per-block summary. Work per task is bounded by the block size however
large a partition grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.parsing import decode_text
from ratingflow.operators.windows import DAY_SECONDS

OFFSET_BLOCK = 1 << 20


def _block(offset: str, block_size: int):
    # Never null (offsets always are present); a non-null key leaves the
    # optimizer no null filter to infer, so both uses of a windowed pass stay
    # identical and Spark shuffles the rows once.
    return F.coalesce(F.floor(F.col(offset) / F.lit(block_size)).cast("long"), F.lit(-1).cast("long"))


def offset_gaps(messages: DataFrame, block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between the least and greatest offset
    of each partition: first and last missing offset and how many."""
    offsets = messages.select(F.coalesce(F.col("partition"), F.lit(-1)).alias("partition"),
                              "offset", _block("offset", block_size).alias("block"))
    in_block = Window.partitionBy("partition", "block")
    ordered = in_block.orderBy("offset")
    # One windowed pass gives each offset its successor within the block and
    # the block's first offset; everything below derives from it.
    steps = offsets.select(
        "partition", "block", "offset",
        F.lead("offset").over(ordered).alias("next_offset"),
        F.min("offset").over(in_block).alias("block_first"))
    # The last offset of a block continues at the first offset of the next
    # non-empty block; the block summary has one row per block.
    later = Window.partitionBy("partition").orderBy("block")
    blocks = (steps.where(F.col("offset") == F.col("block_first"))
              .select("partition", "block",
                      F.lead("block_first").over(later).alias("following_first")))
    tails = (steps.where(F.col("next_offset").isNull())
             .join(blocks, ["partition", "block"])
             .select("partition", "offset", F.col("following_first").alias("next_offset")))
    inner = steps.where(F.col("next_offset").isNotNull()).select(
        "partition", "offset", "next_offset")
    gaps = inner.unionByName(tails).where(F.col("next_offset") - F.col("offset") > 1)
    return gaps.select(
        "partition",
        (F.col("offset") + 1).alias("first_missing"),
        (F.col("next_offset") - 1).alias("last_missing"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def repeated_values(messages: DataFrame) -> DataFrame:
    """Message values carried by two or more messages, compared exactly, with
    the number of copies and the first copy by partition, then offset."""
    values = messages.where(F.col("value").isNotNull()).select(
        decode_text(F.col("value")).alias("value"), "partition", "offset")
    grouped = values.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("first"))
    return grouped.where(F.col("copies") >= 2).select(
        "value", "copies", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"))


def with_newest_seen(ratings: DataFrame, block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Dated ratings with ``day`` (epoch day of ``rated_at``) and ``seen``:
    the greatest day at lower offsets of the same partition, null for the
    first dated row. Undated rows are ignored, also as earlier rows."""
    dated = ratings.where(F.col("rated_at").isNotNull()).select(
        *[c for c in ratings.columns if c != "partition"],
        F.coalesce(F.col("partition"), F.lit(-1)).alias("partition"),
        _block("offset", block_size).alias("block"),
        F.floor(F.unix_seconds("rated_at") / F.lit(DAY_SECONDS)).cast("long").alias("day"))
    # Further columns break ties, so that both branches below need all of them.
    further = [c for c in ratings.columns if c not in ("partition", "offset", "rated_at")]
    ordered = Window.partitionBy("partition", "block").orderBy("offset", *further)
    # One windowed pass: the newest day up to each row of its block. The row
    # before gives "seen in block", and the block summary takes its maximum,
    # so both read the same shuffled rows (Spark reuses that exchange).
    running = dated.select("*", F.max("day").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"))
    rows = running.select("*", F.lag("running").over(ordered).alias("seen_in_block"))
    earlier_blocks = (Window.partitionBy("partition").orderBy("block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (running.groupBy("partition", "block").agg(F.max("running").alias("block_max"))
              .select("partition", "block",
                      F.max("block_max").over(earlier_blocks).alias("seen_before")))
    joined = rows.join(blocks, ["partition", "block"])
    return joined.withColumn("seen", F.greatest("seen_in_block", "seen_before")).drop(
        "block", "seen_in_block", "seen_before", "running")


def lateness_profile(ratings: DataFrame, block_size: int = OFFSET_BLOCK) -> DataFrame:
    """How many whole days each dated rating lags behind the greatest date
    already seen at lower offsets of its partition, counted per partition and
    lag. Undated rows are ignored, also as earlier rows."""
    rows = with_newest_seen(ratings.select("partition", "offset", "rated_at"), block_size)
    lag = F.greatest(F.coalesce(F.col("seen") - F.col("day"), F.lit(0)), F.lit(0)).cast("int")
    return rows.groupBy("partition", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("ratings"))


def late_window_ratings(ratings: DataFrame, catalog_items: DataFrame,
                        delay_days: int = 1, window_seconds: int = 30 * DAY_SECONDS,
                        block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Per 30-day window: catalog ratings, and how many of them a final-mode
    stream would drop as late.

    A rating is late when its window had already closed on arrival: the
    window end is at or before the watermark, the greatest date seen at lower
    offsets of its partition minus ``delay_days``. This is the finest
    trigger granularity (one message per micro-batch), so it bounds what any
    trigger interval drops; it guides the choice of the watermark delay.
    """
    # Without nulls in the key, the join adds no filter below, and the topic is
    # scanned once.
    item = F.coalesce("item_id", F.lit(-1)).alias("item_id")
    rows = with_newest_seen(
        ratings.select("partition", "offset", "rated_at", item), block_size
    ).join(catalog_items, "item_id", "left_semi")
    start = F.col("day") * DAY_SECONDS - F.pmod(F.col("day") * DAY_SECONDS, F.lit(window_seconds))
    watermark = (F.col("seen") - delay_days) * DAY_SECONDS
    late = F.coalesce((start + window_seconds) <= watermark, F.lit(False))
    per_window = rows.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(F.when(late, 1)).alias("late_ratings"))
    return per_window.withColumn("late_share", F.col("late_ratings") / F.col("ratings"))
