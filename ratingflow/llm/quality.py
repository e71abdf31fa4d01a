"""Text quality by compression.

Two zstandard dictionaries are built, from texts labelled good and bad. A text is
compressed with either, in pieces, so that the dictionaries count as much at its end as
at its start; what it costs more with one than with the other, set against its length,
tells which it resembles. A logistic curve fitted on other labelled texts turns that
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small

DICTIONARY_BYTES = 112_640
LEVEL = 3
PIECE_BYTES = 2048


@dataclass
class QualityModel:
    """Dictionaries of good and bad text and the curve from sizes to a score.

    Without examples of both classes there are no dictionaries, and every text
    scores ``share``, the part of good texts among the examples (0.5 if none).
    """

    good: bytes = b""
    bad: bytes = b""
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    share: float = 0.5

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        if self.weights is None:
            return np.full(len(texts), self.share)
        return _curve(self._with_constant(self.sizes(texts)) @ self.weights)

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Per text, over all its pieces: the compressed-size difference by length and
        by total, and the total by length."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        x = np.zeros((len(texts), 3))
        for row, text in zip(x, texts):
            pieces = _pieces(text)
            row[:] = sum(len(good.compress(p)) for p in pieces), sum(len(bad.compress(p)) for p in pieces), len(text) + 20 * len(pieces)
        more, total = x[:, 1] - x[:, 0], x[:, 0] + x[:, 1]
        return np.c_[more / x[:, 2], more / total, total / x[:, 2]]

    def _with_constant(self, sizes: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(sizes)), (sizes - self.centre) / self.scale]


def _pieces(text: bytes) -> list[bytes]:
    """The whole text in pieces of PIECE_BYTES, the last one up to half as long again."""
    n = max(1, (len(text) + PIECE_BYTES // 2) // PIECE_BYTES)
    return [text[i * PIECE_BYTES:(i + 1) * PIECE_BYTES if i < n - 1 else None] for i in range(n)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_quality(examples: list[tuple[bytes, int]]) -> QualityModel:
    """Learn from (text, 1 for good or 0 for bad): every second example of a class
    goes into its dictionary, the others calibrate the score."""
    classes = {label: [text for text, own in examples if own == label] for label in (0, 1)}
    if min(map(len, classes.values())) < 4:
        return QualityModel(share=len(classes[1]) / len(examples) if examples else 0.5)
    model = QualityModel(_dictionary(classes[1][::2]), _dictionary(classes[0][::2]))
    rest = [(text, label) for label, texts in classes.items() for text in texts[1::2]]
    sizes, labels = model.sizes([text for text, _ in rest]), np.array([label for _, label in rest])
    model.centre, model.scale = sizes.mean(0), sizes.std(0) + 1e-9
    x = model._with_constant(sizes)
    weights, penalty = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(60):  # Newton's method
        p = _curve(x @ weights)
        slope = x.T @ (p - labels) / len(x) + penalty @ weights
        weights = weights - np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x / len(x) + penalty, slope)
    model.weights = weights
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000,
                  max_chars: int = 100_000) -> QualityModel:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad; rows with null in either are left out).

    Learning takes a random sample of up to ``max_examples`` labels, the same for
    the same ids, and no text longer than ``max_chars``. The sample goes to the
    driver.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "quality").limit(max_examples)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .where(F.length("text") <= max_chars)
        .select("doc_id", F.col("text").cast("binary").alias("text"), "quality").collect()
    )
    rows.sort(key=lambda row: (row.doc_id, row.quality, bytes(row.text)))
    return fit_quality([(bytes(row.text), row.quality) for row in rows])


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the probability that the whole text is good.

    Null texts score as empty ones. An input column of that name is replaced.
    """
    keep_batches_small(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores([text or b"" for text in texts]))

    return docs.withColumn(column, score(F.col("text").cast("binary")))
