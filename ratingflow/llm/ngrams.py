"""Language-model scores from word pairs, by deleted interpolation.

A word's probability after another is a mixture of how often the pair was seen and
how common the word is. The mixture's weight depends on how often the first word was
seen, and is learned on held-out documents, scored with the counts of all others.

Pairs are far too many for one machine. The corpus is cut into blocks; each block asks
for the counts of its distinct pairs and words, packed by ranges of their hashes, and
gets the corpus-wide counts back in the same order. So a word that is everywhere is
sent once per block, not once per occurrence.

A block never sends more than FAN_OUT messages of a kind. With more blocks than that, those
of one group first add up what they ask for, and the groups go on with narrower ranges. The
number of messages so grows in proportion to the blocks (times the number of such levels).
"""

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small, stage

BLOCK_TOKENS = 1_500_000
FAN_OUT = 256
END = 0  # stands for the end of a text, and before its first word
CONTEXT_SIZES = 32
_STEPS = 8  # histogram cells per doubling of a ratio
_REACH = 64  # doublings either way


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, A-Z lower-cased, and END."""
    digest = xxhash.xxh64_digest
    data = b"".join([digest(word) for word in (text or b"").lower().split()]) + bytes(8)
    return np.frombuffer(data, ">u8").astype(np.uint64)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the equally significant ones together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def _blocks(docs: DataFrame) -> DataFrame:
    """Tokenised blocks of up to about BLOCK_TOKENS tokens. Held-out documents (column
    ``tuning``) have blocks of their own, with odd numbers."""
    schema = "block long, tuning boolean, train_tokens long, ids binary, learn binary, ends binary, words binary, tokens binary"

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 24  # even
        open_blocks = {True: [], False: []}

        def close(tuning: bool) -> pd.DataFrame:
            nonlocal number
            rows, open_blocks[tuning] = open_blocks[tuning], []
            ids, learn, hashes = zip(*rows)
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            sizes = np.array([len(h) for h in hashes])
            number += 2
            return pd.DataFrame([(
                number + tuning, tuning, int(sizes[np.array(learn)].sum()), json.dumps(ids).encode(), _pack(np.array(learn, np.uint8)),
                _pack(np.cumsum(sizes)), words.tobytes(), _pack(tokens.astype(np.uint32)))], columns=[c.split()[0] for c in schema.split(", ")])

        for batch in batches:
            for doc_id, text, learn, tuning in zip(batch["doc_id"], batch["text"], batch["learn"], batch["tuning"]):
                open_blocks[tuning].append(("" if doc_id is None else doc_id, learn, word_hashes(text)))
                if len(text or b"") > BLOCK_TOKENS or len(open_blocks[tuning]) % 64 == 0:
                    if sum(len(h) for *_, h in open_blocks[tuning]) >= BLOCK_TOKENS:
                        yield close(tuning)
        for tuning, rows in open_blocks.items():
            if rows:
                yield close(tuning)

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       "learn", "tuning").mapInPandas(tokenise, schema)


class Block:
    """A block's tokens, and its distinct words and pairs with their own counts."""

    def __init__(self, row):
        self.ids, self.learn = json.loads(bytes(row.ids)), _unpack(row.learn, np.uint8).astype(bool)
        self.ends, self.words = _unpack(row.ends, np.int64), np.frombuffer(row.words, np.uint64)
        self.tokens = _unpack(row.tokens, np.uint32)
        self.before = np.r_[np.uint32(np.searchsorted(self.words, END)), self.tokens[:-1]]
        counted = np.repeat(self.learn, np.diff(np.r_[0, self.ends]))
        self.counted = counted
        self.word_counts = np.bincount(self.tokens[counted], minlength=len(self.words))
        mixed = self.words * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        keys = (mixed[self.before] + self.words[self.tokens]) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(32)
        self.pairs, self.pair_of = np.unique(keys, return_inverse=True)
        self.pair_counts = np.bincount(self.pair_of[counted], minlength=len(self.pairs))


MESSAGE = "block long, kind int, part long, keys binary, counts binary"


def _messages(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, part: int, of: int, pieces: int) -> pd.DataFrame:
    """Sorted keys and their counts, all in range ``part`` of ``of`` equal ranges of hashes, as
    one message for each of ``pieces`` narrower ranges that has any."""
    parts = range(part * pieces, (part + 1) * pieces)
    cuts = np.searchsorted(keys, np.array([at * 2**64 // (of * pieces) for at in parts[1:]], np.uint64))
    return pd.DataFrame([
        (block, kind, at, own.tobytes(), _pack(n.astype(np.uint64)))
        for at, own, n in zip(parts, np.split(keys, cuts), np.split(counts, cuts)) if len(own)
    ], columns=[column.split()[0] for column in MESSAGE.split(", ")])


def _requests(blocks: DataFrame, ranges: int) -> DataFrame:
    """A message per block, kind of key and range of hashes: keys, and the block's counts."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = Block(row)
                yield _messages(row.block, 0, block.words, block.word_counts, 0, 1, ranges)
                yield _messages(row.block, 1, block.pairs, block.pair_counts, 0, 1, ranges)

    return blocks.mapInPandas(ask, MESSAGE)


def _added_up(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of messages, the place of each asked key among them, and total counts."""
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in rows["keys"]])
    counts = np.concatenate([_unpack(c, np.uint64) for c in rows["counts"]])
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, place, np.bincount(place, counts, len(distinct)).astype(np.uint64)


ANSWER = "block long, kind int, part long, known long, totals binary"


def _answers(rows: pd.DataFrame, place: np.ndarray, totals: np.ndarray, known: int) -> pd.DataFrame:
    """Total counts for messages of one range, in the order they were asked. The first
    answer says how many keys of the range are known at all."""
    ends = np.cumsum([len(k) // 8 for k in rows["keys"]])[:-1]
    return pd.DataFrame({
        "block": rows["block"], "kind": rows["kind"], "part": rows["part"],
        "known": np.r_[known, np.zeros(len(rows) - 1, np.int64)], "totals": [_pack(a) for a in np.split(totals[place], ends)]})


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    _, place, totals = _added_up(rows)
    return _answers(rows, place, totals, np.count_nonzero(totals))


def _corpus_counts(requests: DataFrame, askers: int, ranges: int) -> DataFrame:
    """Answers to all messages of ``askers`` blocks, whose hashes are cut into ``ranges``."""
    if askers <= FAN_OUT:
        return requests.groupBy("kind", "part").applyInPandas(_answer, ANSWER)
    groups = -(-askers // FAN_OUT)
    pieces = min(groups, FAN_OUT)
    requests = stage(requests, "token-requests").withColumn("group", F.pmod(F.xxhash64("block", F.lit(askers)), F.lit(groups)))

    def ask_together(rows: pd.DataFrame) -> pd.DataFrame:
        distinct, _, totals = _added_up(rows)
        first = rows.iloc[0]
        return _messages(first["group"], first["kind"], distinct, totals, int(first["part"]), ranges, pieces)

    def hand_on(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        _, place, _ = _added_up(rows)
        answers = answers.sort_values("part")
        return _answers(rows, place, np.concatenate([_unpack(t, np.uint64) for t in answers["totals"]]), answers["known"].sum())

    key = ["group", "kind", "range"]
    together = requests.groupBy("group", "kind", "part").applyInPandas(ask_together, MESSAGE)
    answers = _corpus_counts(together, groups, ranges * pieces).withColumnRenamed("block", "group").withColumn(
        "range", F.floor(F.col("part") / pieces))
    return requests.withColumn("range", F.col("part")).groupBy(*key).cogroup(answers.groupBy(*key)).applyInPandas(hand_on, ANSWER)


def _with_totals(block: Block, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    answers = answers.sort_values(["kind", "part"])
    return tuple(np.concatenate([_unpack(t, np.uint64) for t in answers["totals"][answers["kind"] == kind]]).astype(float) for kind in (0, 1))


def _ratios(block: Block, words: np.ndarray, pairs: np.ndarray, n: float, distinct: float):
    """For each token: log10 of the word's own probability, the pair's probability
    relative to it, and how often the word before was seen (0 to 31 doublings; -1:
    never)."""
    own = (words + 0.1) / (n + 0.1 * (distinct + 1))
    seen = words[block.before]
    ratio = pairs[block.pair_of] / np.maximum(seen, 1) / own[block.tokens]
    size = np.where(seen > 0, np.minimum(np.log2(np.maximum(seen, 1)), CONTEXT_SIZES - 1), -1).astype(int)
    return np.log10(own)[block.tokens], ratio, size


def mixture_weights(cells: list[tuple[int, int, int]], rounds: int = 50) -> np.ndarray:
    """The pair's weight for each context size, by expectation-maximisation over
    (context size, cell of the ratio, tokens); 0.5 where nothing was held out."""
    weights = np.full(CONTEXT_SIZES, 0.5)
    table = np.array(cells, float).reshape(-1, 3)
    for size in range(CONTEXT_SIZES):
        _, cell, n = table[table[:, 0] == size].T
        ratio = np.where(cell < 0, 0, 2.0 ** ((cell + 0.5) / _STEPS - _REACH))
        for _ in range(rounds if len(n) else 0):
            mixed = weights[size] * ratio
            weights[size] = np.clip((n * mixed / (mixed + 1 - weights[size])).sum() / n.sum(), 1e-6, 1 - 1e-6)
    return weights


def score_texts(docs: DataFrame, learn: Column, held_out: Column) -> DataFrame:
    """Scores for every row of ``docs`` (``doc_id``, ``text``), learned from the rows
    where ``learn`` holds; among these, ``held_out`` ones also teach the weights.

    Returns ``doc_id`` (as text), ``n_tokens`` (words and one end), ``n_known`` (those
    seen in learning), ``train_tokens``, ``base_score`` (log10 probability from single
    words) and ``score`` (from the mixture). A null text is empty: just its end.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    blocks = stage(_blocks(docs.select("doc_id", "text", learn.alias("learn"), (learn & held_out).alias("tuning"))), "token-blocks")
    size = blocks.agg(F.sum("train_tokens").alias("n"), F.count("*").alias("blocks")).first()
    n, ranges = size.n or 0, min(max(1, size.blocks), FAN_OUT)
    answers = stage(_corpus_counts(_requests(blocks, ranges), size.blocks, ranges), "token-counts")
    distinct = answers.where("kind = 0").agg(F.sum("known")).first()[0] or 0

    def tune(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"size": [], "cell": [], "n": []}).astype("int64")
        block = Block(next(rows.itertuples(index=False)))
        words, pairs = _with_totals(block, totals)
        own = block.word_counts.sum()
        _, ratio, sizes = _ratios(block, words - block.word_counts, pairs - block.pair_counts, n - own, distinct)
        cell = np.where(ratio > 0, np.clip((np.log2(np.maximum(ratio, 1e-300)) + _REACH) * _STEPS, 0, 2 * _REACH * _STEPS), -1).astype(int)
        found, counts = np.unique(np.c_[sizes, cell][block.counted & (sizes >= 0)], axis=0, return_counts=True)
        return pd.DataFrame({"size": found[:, 0], "cell": found[:, 1], "n": counts})

    cells = (
        blocks.where("tuning").groupBy("block").cogroup(answers.where("block % 2 = 1").groupBy("block"))
        .applyInPandas(tune, "size long, cell long, n long").groupBy("size", "cell").agg(F.sum("n").alias("n")))
    weights = mixture_weights([tuple(row) for row in cells.collect()])

    def score(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        block = Block(next(rows.itertuples(index=False)))
        words, pairs = _with_totals(block, totals)
        base, ratio, sizes = _ratios(block, words, pairs, n, distinct)
        weight = np.where(sizes >= 0, weights[sizes], 0)
        mixed = base + np.log10(weight * ratio + 1 - weight)
        starts = np.r_[0, block.ends[:-1]]
        return pd.DataFrame({
            "doc_id": block.ids, "n_tokens": np.diff(np.r_[0, block.ends]),
            "n_known": np.add.reduceat((words > 0)[block.tokens].astype(np.int64), starts), "train_tokens": n,
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(mixed, starts)})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
