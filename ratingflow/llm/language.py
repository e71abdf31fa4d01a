"""Language identification by sums over all segmentations of words into pieces.

The pieces are those of a fixed public vocabulary. For each language, a piece has a
probability, and a word's probability is the sum, over every way to cut it into
pieces, of the product of theirs. The sum comes from a forward pass over the word's
letters; learning adds a backward pass (expectation-maximisation).
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small

UNDETERMINED = "und"
WORD_START = "▁"
# Sums for longer words are kept as logarithms, as they would be too small for a number.
PLAIN_LETTERS = 24
_LETTERS = regex.compile(r"\p{L}+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Makes the leading bits of hashes of short strings differ.
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def read_pieces(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model, lower-cased, that consist of letters and
    may begin with the word-start mark. ``path`` defaults to ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if regex.fullmatch(rf"{WORD_START}?\p{{L}}*", p) and p)


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    hashes = np.zeros((codes.shape[1] + 1, len(codes)), np.uint64)
    for i in range(codes.shape[1]):
        hashes[i + 1] = hashes[i] * _BASE + codes[:, i] + np.uint64(1)
    return hashes


@dataclass
class LanguageModel:
    """Piece probabilities (a row per piece, and a last one for any other letter;
    a column per language) and how common the languages are."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray
    prior: np.ndarray
    _hashes: np.ndarray = field(default=None, repr=False)
    _order: np.ndarray = field(default=None, repr=False)
    _longest: int = 0

    def __post_init__(self):
        hashes = np.zeros(len(self.pieces), np.uint64)
        sizes = np.array([len(p) for p in self.pieces])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            hashes[at] = _prefix_hashes(_codes([self.pieces[i] for i in at]))[-1]
        hashes *= _SPREAD
        self._order = np.argsort(hashes)
        self._hashes, self._longest = hashes[self._order], int(sizes.max(initial=1))
        # A coarse table by leading bits narrows each look-up to a few pieces.
        self._first = np.searchsorted(self._hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        self._most = int(np.diff(np.r_[self._first, len(hashes)]).max())

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of the piece with each hash; one past the pieces' if there is none."""
        hashes = hashes * _SPREAD
        found = np.full(len(hashes), len(self.pieces))
        at = self._first[hashes >> np.uint64(44)]
        for step in range(self._most):
            i = np.minimum(at + step, len(self._hashes) - 1)
            hit = self._hashes[i] == hashes
            found[hit] = self._order[i[hit]]
        return found

    def _segments(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words of one length: (start, end, the words that have a piece there,
        its row), by ascending end."""
        codes = _codes([WORD_START + word for word in words])
        hashes, length = _prefix_hashes(codes), codes.shape[1]
        power = [np.uint64(1)]
        for _ in range(self._longest):
            power.append(np.uint64(int(power[-1]) * int(_BASE) % 2**64))
        for end in range(1, length + 1):
            for start in range(max(0, end - self._longest), end):
                rows = self._find(hashes[end] - hashes[start] * power[end - start])
                has = np.arange(len(rows)) if end - start == 1 else np.flatnonzero(rows < len(self.pieces))
                if len(has):
                    yield start, end, has, rows[has]

    def _forward(self, words: list[str], segments: list) -> np.ndarray:
        sums = np.zeros((len(words[0]) + 2, len(words), len(self.languages)))
        sums[0] = 1
        for start, end, has, rows in segments:
            sums[end, has] += sums[start, has] * self.probabilities[rows]
        return sums

    def _log_sums(self, shape: tuple[int, ...], segments: Iterable, backward: bool = False) -> np.ndarray:
        """Logarithms of the forward sums at each place, or of the backward sums; segments come
        in the order in which these build on each other."""
        sums = np.zeros(shape)
        here, before = (0, 1) if backward else (1, 0)
        for place, own in groupby(segments, key=lambda segment: segment[here]):
            base = sums[place + 1 if backward else place - 1]
            total = np.zeros(shape[1:])
            for segment in own:
                has, rows = segment[2:]
                total[has] += np.exp(sums[segment[before], has] - base[has]) * self.probabilities[rows]
            sums[place] = base + np.log(total)
        return sums

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for at, own in _by_length(words):
            if len(own[0]) > PLAIN_LETTERS:
                scores[at] = self._log_sums((len(own[0]) + 2, *scores[at].shape), self._segments(own))[-1]
            else:
                scores[at] = np.log(self._forward(own, self._segments(own))[-1])
        return scores

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for each text."""
        found = [_LETTERS.findall(text.lower()) if text else [] for text in texts]
        counts = np.array([len(words) for words in found])
        names, share = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not counts.sum() or not self.languages:
            return names, share
        codes, words = pd.factorize(np.array([w for words in found for w in words], dtype=object))
        scores = self.word_scores(list(words))
        some = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[some]
        total = np.log(self.prior) + np.add.reduceat(scores[codes], starts)
        posterior = np.exp(total - total.max(1, keepdims=True))
        posterior /= posterior.sum(1, keepdims=True)
        for i, row in zip(some, posterior):
            names[i], share[i] = self.languages[row.argmax()], row.max()
        return names, share

    def relearned(self, words: list[str], counts: np.ndarray) -> "LanguageModel":
        """One round of expectation-maximisation; ``counts``: each word's number of
        occurrences by language."""
        expected = np.zeros_like(self.probabilities)
        for at, own in _by_length(words):
            segments = list(self._segments(own))
            if len(own[0]) > PLAIN_LETTERS:
                self._expect_long(len(own[0]) + 2, segments, counts[at], expected)
                continue
            forward = self._forward(own, segments)
            backward = np.zeros_like(forward)
            backward[-1] = counts[at] / forward[-1]
            for start, end, has, rows in reversed(segments):
                passed = backward[end, has] * self.probabilities[rows]
                backward[start, has] += passed
                for k in range(len(self.languages)):
                    expected[:, k] += np.bincount(rows, forward[start, has, k] * passed[:, k], len(expected))
        return LanguageModel(self.languages, self.pieces, _smoothed(expected), self.prior)

    def _expect_long(self, places: int, segments: list, counts: np.ndarray, expected: np.ndarray) -> None:
        """Add how often each piece is expected in long words of one length."""
        shape = (places, *counts.shape)
        forward = self._log_sums(shape, segments)
        backward = self._log_sums(shape, sorted(segments, key=lambda segment: -segment[0]), backward=True)
        for start, end, has, rows in segments:
            share = np.exp(forward[start, has] + backward[end, has] - forward[-1, has]) * self.probabilities[rows]
            np.add.at(expected, rows, share * counts[has])


def _smoothed(counts: np.ndarray) -> np.ndarray:
    counts = counts + 0.01
    return counts / counts.sum(0)


def _by_length(words: list[str], most_letters: int = 1_000_000) -> Iterator[tuple[np.ndarray, list[str]]]:
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        most = max(1, most_letters // int(length))
        for i in range(0, len(same), most):
            yield same[i:i + most], [words[j] for j in same[i:i + most]]


def fit_languages(examples: list[tuple[str, str]], pieces: list[str], rounds: int = 4) -> LanguageModel:
    """Learn from (text, language) pairs."""
    languages = sorted({language for _, language in examples})
    words, counts, texts = {}, [], np.ones(len(languages))
    for text, language in examples:
        k = languages.index(language)
        texts[k] += 1
        for word in _LETTERS.findall(text.lower()):
            i = words.setdefault(word, len(words))
            if i == len(counts):
                counts.append([0] * len(languages))
            counts[i][k] += 1
    model = LanguageModel(languages, pieces, _smoothed(np.ones((len(pieces) + 1, len(languages)))), texts / texts.sum())
    for _ in range(rounds if words else 0):
        model = model.relearned(list(words), np.array(counts, float))
    return model


def learn_languages(docs: DataFrame, pieces: list[str], per_language: int = 300,
                    max_chars: int = 100_000) -> LanguageModel:
    """Fit on ``docs`` (``doc_id``, ``text``, ``lang``; rows with null in one are left
    out). Of each language a random sample of about ``per_language`` texts of at most
    ``max_chars`` is used, the same for the same ids. The sample goes to the driver.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    sizes = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], pieces, np.ones((len(pieces) + 1, 0)), np.ones(0))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    wanted = F.lit(0.0)
    for language, size in sizes.items():
        wanted = F.when(F.col("lang") == language, per_language / size).otherwise(wanted)
    rows = known.where((draw < wanted) & (F.length("text") <= max_chars)).select("text", "lang").collect()
    return fit_languages(sorted(map(tuple, rows)), pieces)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its posterior probability.

    A text that is null or has no letter gets ``und`` and score 0. Columns of these
    names in the input are replaced.
    """
    keep_batches_small(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, share = model.predict(list(texts))
            yield pd.DataFrame({"lang_pred": names, "score": share})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("__found")).select(*kept, "__found.lang_pred", "__found.score")
