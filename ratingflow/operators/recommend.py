"""Titles that the same raters like, and recommendations from them.

Both start from one current rating per rater and item, so changed and re-sent ratings count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from ratingflow.session import keep_batches_small, new_run_folder

LIKED_FROM = 4
SIMILAR_TITLES = 10
RECOMMENDED_TITLES = 10
#: Pairs are counted for 2 ** BLOCK_BITS item ids at a time, in one table of these by all items.
BLOCK_BITS = 9
_PAIRS_AT_ONCE = 1 << 20

SIMILAR = "item_id int, similar_id int, shared_raters long, similarity double"


def _best(rows: DataFrame, group: str, score: str, item: str, limit: int) -> DataFrame:
    """The ``limit`` rows of each group with the highest scores, numbered in ``position``."""
    order = Window.partitionBy(group).orderBy(F.desc(score), item)
    return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= limit)


class _Block:
    """Raters who like an item of one block together with an item of this or a later block."""

    def __init__(self, number: int):
        self.number = number
        self.own = np.arange(1 << BLOCK_BITS) + (number << BLOCK_BITS)
        self.items, self.likers = np.empty(0, np.int64), np.empty(0, np.int64)
        self.shared = None

    def know(self, items: np.ndarray, likers: np.ndarray) -> None:
        """Take the items of this and later blocks, before any list."""
        items, likers = np.r_[self.items, items], np.r_[self.likers, likers]
        order = np.argsort(items)
        self.items, self.likers = items[order], likers[order]

    def count(self, lists: pa.ListArray, raters: np.ndarray) -> None:
        """Count the pairs of sorted lists, each liked by so many raters."""
        if self.shared is None:
            self.shared = np.zeros((len(self.own), len(self.items)), np.int64)
        items, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        columns, raters = np.searchsorted(self.items, items), np.repeat(raters, sizes)
        following = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(items)) - 1
        own = np.flatnonzero(items >> BLOCK_BITS == self.number)
        for part in np.split(own, np.flatnonzero(np.diff(np.cumsum(following[own]) // _PAIRS_AT_ONCE)) + 1):
            pairs = following[part]
            first = np.repeat(part, pairs)
            second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            row = items[first] - self.own[0]
            np.add.at(self.shared.reshape(-1), row * len(self.items) + columns[second], raters[first])

    def best(self, limit: int) -> Iterator[pa.RecordBatch]:
        """Each item's most similar ones among the pairs of this block, seen from either item."""
        if self.shared is not None:
            likers = np.zeros(len(self.own), np.int64)
            here = self.items >> BLOCK_BITS == self.number
            likers[self.items[here] - self.own[0]] = self.likers[here]
            yield from _best_of_rows(self.shared, self.own, likers, self.items, self.likers, limit)
            yield from _best_of_rows(self.shared.T, self.items, self.likers, self.own, likers, limit)


def _best_of_rows(shared: np.ndarray, items: np.ndarray, likers: np.ndarray, others: np.ndarray,
                  other_likers: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Per row the ``limit`` columns of the highest similarity, of equal ones the smallest ids."""
    step = max(1, _PAIRS_AT_ONCE // len(others))
    for low in range(0, len(items), step):
        both = shared[low:low + step]
        similarity = both / np.maximum(likers[low:low + step, None] + other_likers - both, 1)
        order = np.argsort(-similarity, axis=1, kind="stable")[:, :limit]
        row, place = np.nonzero(np.take_along_axis(both, order, axis=1))
        column = order[row, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(items[low + row].astype(np.int32)), pa.array(others[column].astype(np.int32)),
             pa.array(both[row, column]), pa.array(similarity[row, column])],
            ["item_id", "similar_id", "shared_raters", "similarity"])


def _best_of_blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The best pairs of each block, from rows in order of their block: first those with the
    items' numbers of likers, then the lists."""
    block = None
    for batch in batches:
        numbers = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.diff(numbers, prepend=numbers[:1] - 1))
        for start, end in zip(starts, [*starts[1:], len(numbers)], strict=True):
            if block is None or block.number != numbers[start]:
                if block is not None:
                    yield from block.best(limit)
                block = _Block(int(numbers[start]))
            rows = batch.slice(start, end - start)
            known = rows.column("raters").null_count
            if known:
                items, likers = (rows.column(name).slice(0, known).flatten().to_numpy() for name in ("items", "likers"))
                block.know(items, likers)
            if known < len(rows):
                block.count(rows.column("items").slice(known), rows.column("raters").slice(known).to_numpy())
    if block is not None:
        yield from block.best(limit)


def _similar_by_block(lists: DataFrame, likers: DataFrame, limit: int) -> DataFrame:
    """Similar items from sorted lists of liked items (``items``, ``raters``) and each item's
    number of ``likers``: per item the best ``limit`` of every block, so the best of all too.

    A block is counted in one task. It gets each list that has one of the block's items, from
    there on, and holds one table of the block by all items, however many raters there are.
    """
    spark = lists.sparkSession
    keep_batches_small(spark)
    block = lambda item: f"shiftright({item}, {BLOCK_BITS})"
    starts = F.expr(f"filter(sequence(1, size(items) - 1), n -> n = 1 OR {block('items[n - 1]')} <> {block('items[n - 2]')})")
    parts = (lists.where("size(items) > 1").select("items", "raters", F.explode(starts).alias("start"))
             .selectExpr(f"{block('items[start - 1]')} AS block", "slice(items, start, size(items)) AS items",
                         "CAST(NULL AS array<long>) AS likers", "raters"))
    known = likers.groupBy(F.expr(block("item_id")).alias("later")).agg(F.collect_list(F.struct("item_id", "likers")).alias("known"))
    known = known.join(likers.select(F.expr(block("item_id")).alias("block")).distinct(), F.col("later") >= F.col("block")).selectExpr(
        "block", "known.item_id AS items", "known.likers AS likers", "CAST(NULL AS long) AS raters")
    # With a fixed number of tasks they stay apart: counting takes long for the size of the lists.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = known.unionByName(parts).repartition(tasks, "block").sortWithinPartitions("block", F.asc_nulls_first("raters"))
    return rows.mapInArrow(lambda batches: _best_of_blocks(batches, limit), SIMILAR)


def similar_titles(current: DataFrame, catalog: DataFrame, limit: int = SIMILAR_TITLES) -> DataFrame:
    """For each catalog item the ``limit`` items with the most similar likers: raters who like
    both, divided by raters who like either.

    Raters who like exactly the same items are counted together first, and a list is never
    longer than the catalog.
    """
    spark = current.sparkSession
    titles = broadcast_if_small(catalog.select("item_id", "title"))
    likes = current.where(F.col("rating") >= LIKED_FROM).join(titles, "item_id", "left_semi")
    lists = likes.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    path = new_run_folder(spark, "liked-lists")
    lists.groupBy("items").agg(F.count(F.lit(1)).alias("raters")).write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    likers = lists.select(F.explode("items").alias("item_id"), "raters").groupBy("item_id").agg(F.sum("raters").alias("likers"))
    likers.write.parquet(f"{path}/likers")

    found = _similar_by_block(lists, spark.read.parquet(f"{path}/likers"), limit)
    best = _best(found, "item_id", "similarity", "similar_id", limit)
    named = titles.select(F.col("item_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return best.join(named, "similar_id").select(
        "item_id", "position", "similar_id", "similar_title", "shared_raters", "similarity")


def title_recommendations(current: DataFrame, similar: DataFrame, catalog: DataFrame,
                          limit: int = RECOMMENDED_TITLES) -> DataFrame:
    """For each rater the ``limit`` items with the most points that they haven't rated.

    Every item that a rater likes gives points to its similar items, from SIMILAR_TITLES for
    the first down to 1. The ratings are brought together by rater before they give points, so
    a shuffle carries each rating once and none of the points.
    """
    titles = broadcast_if_small(catalog.select("item_id", "title"))
    entry = lambda item, points, rated: F.struct(
        F.col(item).alias("item_id"), points.cast("long").alias("points"), F.lit(rated).alias("rated"))
    given = similar.groupBy("item_id").agg(
        F.collect_list(entry("similar_id", SIMILAR_TITLES + 1 - F.col("position"), False)).alias("given"))
    # An item's list takes some sixteen times the space that is counted for it.
    given = broadcast_if_small(given, DEFAULT_BROADCAST_BYTES // 16)
    rated = current.join(titles, "item_id", "left_semi").repartition("user_id").join(given, "item_id", "left")
    itself = F.array(entry("item_id", F.lit(0), True))
    gives = (F.col("rating") >= LIKED_FROM) & F.col("given").isNotNull()
    entries = rated.select("user_id", F.explode(F.when(gives, F.concat(itself, "given")).otherwise(itself)).alias("entry"))
    scores = entries.select("user_id", "entry.*").groupBy("user_id", "item_id").agg(
        F.sum("points").alias("score"), F.max("rated").alias("rated"))
    best = _best(scores.where(~F.col("rated")), "user_id", "score", "item_id", limit)
    return best.join(titles, "item_id").select("user_id", "position", "item_id", "title", "score")
