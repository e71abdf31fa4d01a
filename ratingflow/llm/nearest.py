"""Exact search for the vectors with the highest inner products.

Vectors are put in order so that similar ones lie together, and cut into blocks. The least
and greatest value of each component in a block bound what a query can score there. A query
goes through blocks from the highest bound on, and stops when bounds fall below the lowest
score among its best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small, stage

BLOCK_ROWS = 64
LAST_ID = np.iinfo(np.int64).max


def whole_components(vector: Column, scale: float) -> Column:
    """``vector`` times ``scale``, rounded down to longs; null if the vector or one of its
    components is null, infinite or not a number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
          queries_at_once: int = 20_000, centres: int = 256) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query``, the ``k`` other
    rows with the highest inner products, or all if there are fewer.

    Products are taken of :func:`whole_components`. They are exact up to 2**53, and as precise
    as a double beyond. Vectors without whole components take no part, nor do rows without
    id; shorter vectors count as filled up with zeros. Of rows that share an id only the one
    with the least components counts. Returns ``query_id``, ``rank`` (from 1, equal scores by
    ``vec_id``), ``vec_id`` and ``score``.

    ``queries_at_once`` queries are held by every task at a time. ``centres`` rows, chosen by a
    hash, are what vectors are put in order by; they affect only how many blocks are skipped.
    """
    spark = vectors.sparkSession
    keep_batches_small(spark)
    rows = stage(
        vectors.select("vec_id", is_query.alias("asks"), whole_components(F.col("embedding"), scale).alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")), "vectors")
    n_queries, width = rows.agg(F.count_if("asks"), F.max(F.size("vector"))).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks = stage(vector_blocks(rows, width, centres), "vector-blocks")
    batches = -(-n_queries // queries_at_once)
    found = None
    for batch in range(batches):
        part = rows.where(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == batch)).select("vec_id", "vector").toArrow()
        queries = Queries(part["vec_id"].to_numpy(), _matrix(part["vector"].combine_chunks(), width))
        best = stage(_search(blocks, queries, k), "nearest-vectors")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row of doubles per list, filled up with zeros."""
    filled = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    matrix = np.zeros(filled.shape)
    matrix[filled] = lists.flatten().to_numpy()
    return matrix


def vector_blocks(rows: DataFrame, width: int, centres: int = 256) -> DataFrame:
    """``rows`` (``vec_id``, ``vector``) in blocks of up to BLOCK_ROWS: their ids and vectors,
    with the least (``low``) and greatest (``high``) value of each component, as NumPy bytes.

    The order is by nearest centre, how near it is, and id, so that many copies of one vector
    fill blocks of their own and are still spread over all tasks.
    """
    chosen = _matrix(rows.orderBy(F.xxhash64("vec_id")).limit(centres).select("vector").toArrow()["vector"].combine_chunks(), width)
    chosen /= np.maximum(np.linalg.norm(chosen, axis=1, keepdims=True), 1.0)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch["vector"], width) @ chosen.T
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(near.argmax(axis=1)), pa.array(near.max(axis=1, initial=-np.inf))],
                names=["vec_id", "vector", "centre", "near"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.empty(0, np.int64), np.empty((0, width))
        for batch in batches:
            ids = np.concatenate([ids, batch["vec_id"].to_numpy()])
            vectors = np.concatenate([vectors, _matrix(batch["vector"], width)])
            whole = len(ids) - len(ids) % BLOCK_ROWS
            yield from _packed(ids[:whole], vectors[:whole])
            ids, vectors = ids[whole:], vectors[whole:]
        yield from _packed(ids, vectors)

    order = ["centre", "near", "vec_id"]
    return (rows.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<long>, centre long, near double")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(cut, "first_id long, ids binary, vectors binary, low binary, high binary"))


def _packed(ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = [(ids[i:i + BLOCK_ROWS], vectors[i:i + BLOCK_ROWS]) for i in range(0, len(ids), BLOCK_ROWS)]
    if parts:
        yield pa.RecordBatch.from_pylist([
            {"first_id": int(i.min()), "ids": i.tobytes(), "vectors": v.tobytes(), "low": v.min(axis=0).tobytes(), "high": v.max(axis=0).tobytes()}
            for i, v in parts])


@dataclass
class Queries:
    """Queries with what a row must beat to be among their best."""

    ids: np.ndarray
    vectors: np.ndarray
    least_score: np.ndarray | None = None
    last_id: np.ndarray | None = None


def _search(blocks: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best rows of each task for each query, all of the overall best included.

    First each task looks into just one block per query and batch. The best kth row found
    anywhere is what all tasks then start from, so that most need to look into few blocks.
    """
    context = blocks.sparkSession.sparkContext
    schema = "query_id long, vec_id long, score long"
    sent = context.broadcast(queries)
    kth = blocks.mapInArrow(lambda batches: _best(batches, sent.value, k, first_look=True), schema)
    start = kth.groupBy("query_id").agg(F.max(F.struct("score", -F.col("vec_id"))).alias("kth")).select("query_id", "kth.*").toArrow()
    queries.least_score = np.full(len(queries.ids), -np.inf)
    queries.last_id = np.full(len(queries.ids), LAST_ID)
    order = np.argsort(queries.ids)
    at = order[np.searchsorted(queries.ids, start[0].to_numpy(), sorter=order)]
    queries.least_score[at] = start[1].to_numpy()
    queries.last_id[at] = 1 - start[2].to_numpy()  # the kth row itself still gets in
    sent = context.broadcast(queries)
    return blocks.mapInArrow(lambda batches: _best(batches, sent.value, k), schema)


def _best(batches: Iterable[pa.RecordBatch], queries: Queries, k: int, first_look: bool = False) -> Iterator[pa.RecordBatch]:
    """Each query's best rows in a task's blocks; with ``first_look`` only the kth best row of
    each query's most promising blocks."""
    n, width = queries.vectors.shape
    scores, ids = np.full((n, k), -np.inf), np.full((n, k), LAST_ID)
    if queries.least_score is not None:
        scores[:], ids[:] = queries.least_score[:, None], queries.last_id[:, None]
    for batch in batches:
        number = lambda name: np.frombuffer(b"".join(batch[name].to_pylist())).reshape(-1, width)
        bounds = np.maximum(queries.vectors, 0) @ number("high").T + np.minimum(queries.vectors, 0) @ number("low").T
        first_ids = batch["first_id"].to_numpy()
        order = np.lexsort((np.broadcast_to(first_ids, bounds.shape), -bounds), axis=1)
        going = np.arange(n)
        for step in range(1 if first_look else len(first_ids)):
            block = order[going, step]
            bound, least = bounds[going, block], scores[going, -1]
            going = going[(bound > least) | ((bound == least) & (first_ids[block] < ids[going, -1]))]
            if not len(going):
                break
            block = order[going, step]
            by_block = np.argsort(block, kind="stable")
            for asking in np.split(going[by_block], np.flatnonzero(np.diff(block[by_block])) + 1):
                _look_into(batch.slice(order[asking[0], step], 1), queries, asking, scores, ids)
    real = np.isfinite(scores)
    if queries.least_score is not None:
        real &= (scores != queries.least_score[:, None]) | (ids != queries.last_id[:, None])
    if first_look:
        real[:, :-1] = False
    query, place = np.nonzero(real)
    yield pa.RecordBatch.from_arrays(
        [pa.array(queries.ids[query]), pa.array(ids[query, place]), pa.array(_as_long(scores[query, place]))],
        names=["query_id", "vec_id", "score"])


def _look_into(block: pa.RecordBatch, queries: Queries, asking: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Take the rows of one block into the best of the queries at ``asking``."""
    row_ids = np.frombuffer(block["ids"][0].as_buffer(), np.int64)
    vectors = np.frombuffer(block["vectors"][0].as_buffer()).reshape(len(row_ids), -1)
    found = queries.vectors[asking] @ vectors.T
    found[row_ids == queries.ids[asking][:, None]] = -np.inf
    all_scores = np.concatenate([scores[asking], found], axis=1)
    all_ids = np.concatenate([ids[asking], np.broadcast_to(row_ids, found.shape)], axis=1)
    best = np.lexsort((all_ids, -all_scores), axis=1)[:, :scores.shape[1]]
    scores[asking] = np.take_along_axis(all_scores, best, axis=1)
    ids[asking] = np.take_along_axis(all_ids, best, axis=1)


def _as_long(scores: np.ndarray) -> np.ndarray:
    limit = float(2**63 - 1024)
    return np.clip(scores, -limit, limit).astype(np.int64)
