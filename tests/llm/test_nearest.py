import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import nearest


def plain_top_k(rows, asks, k):
    """The expected rows, from all products in whole numbers."""
    whole = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            components = [int(np.floor(1024 * x)) for x in vector]
            whole[vec_id] = min(whole.get(vec_id, components), components)
    expected = set()
    for query in filter(asks, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], other)), vec_id) for vec_id, other in whole.items() if vec_id != query)
        expected |= {(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)}
    return expected


def search(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    return [tuple(row) for row in nearest.top_k(frame, F.col("vec_id") % 7 == 0, **options).collect()]


@pytest.mark.parametrize("queries_at_once", [20_000, 40])
def test_results_equal_all_products(spark, queries_at_once):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 5)) * 4
    rows = [(i, (centres[i % 6] + rng.normal(size=5) * 0.1).tolist()) for i in range(900)]
    rows += [(i, [1.5, 0.0, -2.0, 0.25, 3.0]) for i in range(900, 1300)]  # copies: ties go by id
    rows += [(2000, None), (2002, []), (2009, [1.0]), (2016, [float("nan")] * 5), (2023, [1.0, None]), (2030, [float("inf")] * 5),
             (None, [1.0] * 5), (7, [9.0] * 5), (7, [9.0] * 5)]
    found = search(spark, rows, k=4, queries_at_once=queries_at_once)
    assert len(found) == len(set(found))
    assert set(found) == plain_top_k(rows, lambda i: i % 7 == 0, 4)


def test_fewer_rows_than_asked_for_and_none(spark):
    assert search(spark, [(0, [1.0]), (1, [2.0])]) == [(0, 1, 1, 1024 * 2048)]
    assert search(spark, [(7, [1.0])]) == search(spark, [(1, [1.0])]) == search(spark, []) == []


def test_blocks_that_cannot_hold_better_rows_are_skipped(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = np.repeat(np.eye(8) * 100, nearest.BLOCK_ROWS, axis=0) + rng.integers(0, 5, (8 * nearest.BLOCK_ROWS, 8))
    blocks = list(nearest._packed(np.arange(len(vectors)), vectors))
    looks, look = [], nearest._look_into
    monkeypatch.setattr(nearest, "_look_into", lambda *args: (looks.append(1), look(*args)))
    found = list(nearest._best(blocks, nearest.Queries(np.array([3]), vectors[3:4]), 10))
    assert len(looks) == 1 and found[0].num_rows == 10
