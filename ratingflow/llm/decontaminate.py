"""Finding benchmark passages in documents, also where they were reworded.

Benchmark passages and stretches of documents are compared in latent spaces: TF-IDF vectors
projected on the main directions of the passages, which a randomised singular value
decomposition finds. A space serves a bounded number of passages and has a bounded number of
directions. What a passage loses there is made up for, as a stretch is held against what is
left of the passage. Stretches near an item are then compared with it word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small, stage

# Words per block; a stretch is two neighbouring blocks.
BLOCK_WORDS = 32
# Passages per latent space, and its directions at most.
SPACE_PASSAGES = 1000
RANK = 512
# Shorter items only count if they are copied word for word: a few common words come in the
# same order by chance.
REWORDED_WORDS = 12
# Words of a document that are projected at a time.
SLICE_WORDS = 512 * BLOCK_WORDS
# A-Z in lower case; other ASCII characters but letters and digits part words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split()


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``item``."""
    places = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(item)) - 1
    row = everything
    for word in words:
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & everything
    return len(item) - row.bit_count()


@dataclass
class LatentSpace:
    """Some benchmark passages in the space of their main directions.

    ``rows`` has each benchmark word's row in ``directions``; the last row, of words that
    these passages don't have, is zero. ``vectors`` are the passages' own, and ``items`` their
    items' places in the benchmark.
    """

    rows: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    items: np.ndarray

    def near(self, ids: np.ndarray, least_share: float) -> Iterator[tuple[int, int, float]]:
        """(item, stretch, cosine) of a text's stretches that seem to hold at least
        ``least_share`` of a passage.

        A stretch that holds a whole passage and more words has a cosine as low as their
        lengths' quotient, so the least cosine is ``least_share`` of that.
        """
        blocks = np.concatenate([
            np.add.reduceat(self.directions[self.rows[part]], np.arange(0, len(part), BLOCK_WORDS), axis=0)
            for part in np.split(ids, range(SLICE_WORDS, len(ids), SLICE_WORDS))])
        stretches = blocks[:-1] + blocks[1:] if len(blocks) > 1 else blocks
        own, theirs = np.linalg.norm(self.vectors, axis=1), np.linalg.norm(stretches, axis=1) + 1e-9
        products = stretches @ self.vectors.T
        for at, i in zip(*np.nonzero(products >= np.maximum(least_share * own**2, 1e-9))):
            yield int(self.items[i]), int(at), float(products[at, i] / own[i] / theirs[at])


def main_directions(passages: DataFrame, n_passages: int, n_words: int, rank: int = RANK, rounds: int = 2) -> np.ndarray:
    """The main directions (columns) of ``passages``, sparse vectors of words ``ids`` and
    ``values``, by randomised singular value decomposition.

    Random directions are multiplied by the matrix of passages and its transpose ``rounds``
    times, which turns them towards the main ones. Tasks multiply their own passages; the
    driver holds ``n_words`` times ``rank`` numbers.
    """
    size = min(rank + 8, n_passages, n_words)
    found = np.linalg.qr(np.random.default_rng(0).normal(size=(n_words, size)))[0]
    for _ in range(rounds):
        found = np.linalg.qr(_multiplied(passages, found))[0]
    strengths, turn = np.linalg.eigh(found.T @ _multiplied(passages, found))
    kept = np.flatnonzero(strengths > strengths[-1] * 1e-6)[-rank:]
    return found @ turn[:, kept]


def _multiplied(passages: DataFrame, directions: np.ndarray, words_together: int = 1024) -> np.ndarray:
    """The product of the transposed matrix, the matrix of passages and ``directions``."""
    sent = passages.sparkSession.sparkContext.broadcast(directions)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(sent.value)
        for batch in batches:
            for ids, values in zip(batch["ids"], batch["values"]):
                total[ids] += np.outer(values, values @ sent.value[ids])
        parts = np.split(total, range(words_together, len(total), words_together))
        yield pd.DataFrame([(at, part.tobytes()) for at, part in enumerate(parts) if part.any()], columns=["at", "part"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": parts["at"][:1], "part": [sum(map(np.frombuffer, parts["part"])).tobytes()]})

    schema = "at int, part binary"
    product = np.zeros_like(directions)
    for row in passages.mapInPandas(multiply, schema).groupBy("at").applyInPandas(add, schema).collect():
        part = np.frombuffer(row.part).reshape(-1, directions.shape[1])
        product[row.at * words_together:row.at * words_together + len(part)] = part
    return product


def latent_space(spark: SparkSession, table: list[tuple[np.ndarray, np.ndarray]], items: np.ndarray, weight: np.ndarray) -> LatentSpace:
    """The space of the passages in ``table`` (words and values)."""
    words = np.unique(np.concatenate([ids for ids, _ in table]))
    rows = np.full(len(weight) + 1, len(words), np.int32)
    rows[words] = np.arange(len(words))
    # Passages of length one, so that all count alike for the directions.
    passages = spark.createDataFrame(
        [(rows[ids].tolist(), (values / np.linalg.norm(values)).tolist()) for ids, values in table], "ids array<int>, values array<double>")
    directions = main_directions(passages, len(table), len(words))
    vectors = np.stack([values @ directions[rows[ids]] for ids, values in table])
    weighted = np.r_[directions * weight[words, None], np.zeros((1, directions.shape[1]))]
    return LatentSpace(rows, weighted.astype(np.float32), vectors.astype(np.float32), items)


@dataclass
class PassageFinder:
    """The benchmark's words, its items (id, words as numbers, words of the answer), and the
    latent spaces that these are in."""

    vocabulary: dict[bytes, int]
    items: list[tuple[int, list[int], set[int]]]
    spaces: list[LatentSpace]

    def find(self, text: bytes | None, least_share: float, copied: float, reworded: float) -> dict[int, tuple[float, float]]:
        """Items found in a text: for each its cosine and the share of its words that
        come in the same order."""
        get = self.vocabulary.get
        ids = np.array([get(word, -1) for word in plain_words(text)], np.int64)
        if not len(ids) or not self.items:
            return {}
        near = {}
        for space in self.spaces:
            for i, at, cosine in space.near(ids, least_share):
                near.setdefault(i, []).append((at, cosine))
        found = {}
        for i, places in near.items():
            item_id, item, answer = self.items[i]
            for first, last, cosine in _neighbours(places, len(item) // (4 * BLOCK_WORDS)):
                margin = max(BLOCK_WORDS, len(item))
                stretch = ids[max(0, first * BLOCK_WORDS - margin):(last + 2) * BLOCK_WORDS + margin].tolist()
                own = set(stretch)
                if sum(word in own for word in item) < min(copied, reworded) * len(item):
                    continue
                if len(item) < REWORDED_WORDS:
                    share = float(_contains(stretch, item))
                else:
                    share = common_subsequence(item, stretch) / len(item)
                if share >= copied or share >= reworded and answer and answer <= own:
                    found[item_id] = max(found.get(item_id, (0.0, 0.0)), (share, cosine))
        return {item_id: (cosine, share) for item_id, (share, cosine) in found.items()}


def _contains(words: list[int], item: list[int]) -> bool:
    return any(words[i:i + len(item)] == item for i, word in enumerate(words) if word == item[0])


def _neighbours(places: list[tuple[int, float]], reach: int) -> Iterator[tuple[int, int, float]]:
    """First and last of the places within ``reach`` blocks, and their best cosine: a
    long item, near many stretches in a row, is compared with them together."""
    own = []
    for place in sorted(places):
        if own and place[0] > own[0][0] + reach:
            yield own[0][0], own[-1][0], max(cosine for _, cosine in own)
            own = []
        own.append(place)
    yield own[0][0], own[-1][0], max(cosine for _, cosine in own)


def document_frequencies(docs: DataFrame, words: list[bytes]) -> tuple[np.ndarray, int]:
    """In how many of ``docs`` each of ``words`` is, and how many rows there are."""
    place = {word: i for i, word in enumerate(words)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, rows = np.zeros(len(place), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                own = set(map(place.get, plain_words(text))) - {None}
                totals[list(own)] += 1
        at = np.flatnonzero(totals)
        yield pd.DataFrame({"word": np.r_[-1, at], "n": np.r_[rows, totals[at]]})

    keep_batches_small(docs.sparkSession)
    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word int, n long")
    found = np.zeros(len(words) + 1, np.int64)
    for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect():
        found[row.word] = row.n
    return found[:-1], int(found[-1])


def build_finder(docs: DataFrame, benchmark: DataFrame) -> PassageFinder:
    """Prepare the search for ``benchmark`` (``item_id``, ``text`` and, if there is
    one, ``answer``), with word weights from all of ``docs``.

    Without an answer column, an item's last sentence is its answer. Items without
    words or id are left out; of rows with the same id all are searched. Items longer
    than a stretch are looked up by several passages. The benchmark is held by every
    task: it is meant to be small beside the corpus.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.regexp_extract("text", r"([^.!?]+)[.!?\s]*$", 1)
    rows = benchmark.where("item_id is not null and text is not null").select(
        "item_id", F.col("text").cast("binary").alias("text"), answer.cast("binary").alias("answer")).distinct().collect()
    items = sorted((row.item_id, plain_words(bytes(row.text)), plain_words(row.answer and bytes(row.answer))) for row in rows)
    items = [item for item in items if item[1]]
    words = sorted({word for _, text, answer in items for word in text + answer})
    if not items:
        return PassageFinder({}, [], [])
    place = {word: i for i, word in enumerate(words)}
    found, n_docs = document_frequencies(docs, words)
    weight = np.log((n_docs + 1) / (found + 1)) + 0.01
    table, owners = [], []
    for i, (_, text, _) in enumerate(items):
        for passage in np.array_split([place[word] for word in text], -(-len(text) // (2 * BLOCK_WORDS))):
            ids, counts = np.unique(passage, return_counts=True)
            table.append((ids, counts * weight[ids]))
            owners.append(i)
    spaces = [
        latent_space(docs.sparkSession, table[at:at + SPACE_PASSAGES], np.array(owners[at:at + SPACE_PASSAGES]), weight)
        for at in range(0, len(table), SPACE_PASSAGES)]
    return PassageFinder(
        place, [(item_id, [place[w] for w in text], {place[w] for w in answer}) for item_id, text, answer in items], spaces)


def find_passages(docs: DataFrame, finder: PassageFinder, least_share: float = 0.4,
                  copied: float = 0.75, reworded: float = 0.6) -> DataFrame:
    """Documents with benchmark passages: the columns of ``docs`` but ``text``, with
    ``item_id``, ``cosine`` and ``matched`` (see below), one row per document and item.

    A passage counts if at least ``copied`` of the item's words come in the same order
    nearby, or at least ``reworded`` and all words of the answer; an item of fewer than
    REWORDED_WORDS words only as a whole. Stretches that seem to hold ``least_share`` of an
    item are looked into. Null and empty texts have none.
    """
    keep_batches_small(docs.sparkSession)

    @F.pandas_udf("array<struct<item_id: long, cosine: double, matched: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([
                [{"item_id": i, "cosine": c, "matched": m} for i, (c, m) in finder.find(text, least_share, copied, reworded).items()]
                for text in texts])

    own = [c for c in docs.columns if c not in ("text", "item_id", "cosine", "matched")]
    found = docs.select(*own, search(F.col("text").cast("binary")).alias("__found"))
    return stage(found.where(F.size("__found") > 0), "passages").select(*own, F.inline("__found"))
