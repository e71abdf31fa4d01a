"""Quality rules as weak supervision.

Each rule votes for a text, against it, or abstains. How far each rule can be
trusted is estimated from how the votes agree over the whole corpus (expectation-
maximisation, no labels), and a text is kept if it is probably good, whatever
single rules say.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import UPPER, WHITE_SPACE, let, stage

WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
_SPLIT = r"[\x20\x09-\x0D]+"
# Two or more marks in a row, such as *** or !!; dots and dashes are left out, as prose has them.
_MARK_RUN = r"[!?#*$%&|<>=_~^+@/\\]{2,}"
# A whole word of letters, with an apostrophe or hyphen inside and one mark after it at most.
_PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}'’-]++[.,;:!?]?(?![^\x20\x09-\x0D])"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPLIT), "")


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of three words that occurs twice or
    more, first occurrences included."""

    def windows(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - WINDOW_WORDS + 1, F.lit(0))),
            lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW_WORDS), at - F.coalesce(F.get(starts, i - 1), at - WINDOW_WORDS)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def starts_of_repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, i: F.coalesce(
                (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"]),
                x["h"] == F.get(p, i - 1)["h"], x["h"] == F.get(p, i + 1)["h"], F.lit(False))),
            lambda x: x["i"])))

    return let(let(words, windows), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0
    ).otherwise(let(starts_of_repeated(hashes), covered)))


def text_features(docs: DataFrame) -> DataFrame:
    """Counts for each text, next to its ``doc_id``; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    removed = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = let(_words(text), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct"), repeated_words(w).alias("repeated")))
    counted = docs.select(
        "doc_id", words.alias("words"), let(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"),
        F.length(F.translate(text, WHITE_SPACE, "")).alias("word_chars"),
        removed(SYMBOLS).alias("n_symbols"), removed(UPPER).alias("n_upper"), removed(".!?").alias("n_stops"),
        F.regexp_count(text, F.lit(_MARK_RUN)).alias("n_mark_runs"), F.regexp_count(text, F.lit(_PLAIN_WORD)).alias("n_plain_words"))
    return counted.select(
        "doc_id", F.col("words.n").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("lines.repeated").cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
        F.col("words.distinct").cast("long").alias("n_distinct_words"), F.col("lines.n").cast("long").alias("n_lines"),
        F.col("n_upper").cast("long").alias("n_upper"), F.col("n_stops").cast("long").alias("n_stops"),
        F.col("n_mark_runs").cast("long").alias("n_mark_runs"), F.col("n_plain_words").cast("long").alias("n_plain_words"))


@dataclass(frozen=True)
class Rule:
    """Votes for a text while ``value`` is between ``good`` bounds, against it
    outside the ``fair`` bounds, and abstains in between or where it is null."""

    name: str
    value: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.value)
        return (F.when(value.between(*self.good), 1).when(~value.between(*self.fair), -1)
                .otherwise(0).cast("tinyint").alias(self.name))


ANY = math.inf
RULES = (
    Rule("length", "n_words", (100, ANY), (30, ANY)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.05), (0, 0.2)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 8), (2.5, 12)),
    Rule("repetition", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.3)),
    Rule("variety", "try_divide(n_distinct_words, sqrt(n_words))", (4, ANY), (2.5, ANY)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)),
    Rule("capitals", "try_divide(n_upper, word_chars)", (0, 0.15), (0, 0.4)),
    Rule("mark_runs", "try_divide(n_mark_runs, n_words)", (0, 0.05), (0, 0.2)),
    Rule("plain_words", "try_divide(n_plain_words, n_words)", (0.7, 1), (0.4, 1)),
    Rule("sentences", "try_divide(n_words, n_stops)", (2, 60), (1.2, 200)),
)


@dataclass
class RuleTrust:
    """``share`` of good texts, and for each rule how often a vote is for the text
    when it is good and when it is bad."""

    share: float
    when_good: dict[str, float]
    when_bad: dict[str, float]

    def probability(self) -> Column:
        """Probability that a text is good, from its vote columns."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for name, good in self.when_good.items():
            bad = self.when_bad[name]
            odds += F.when(F.col(name) > 0, math.log(good / bad)).when(
                F.col(name) < 0, math.log((1 - good) / (1 - bad))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate_trust(votes: DataFrame, rules: tuple[Rule, ...] = RULES, rounds: int = 10) -> RuleTrust:
    """Expectation-maximisation over all votes, with equal votes counted first (at
    most three to the power of the number of rules remain)."""
    names = [rule.name for rule in rules]
    patterns = stage(votes.groupBy(*names).agg(F.count("*").alias("n")), "vote-patterns").coalesce(1)
    # To begin with, a bad text is taken to break some rules, not most: there are several kinds
    # of bad texts, and each would otherwise pass for good by the rules made for the others.
    trust = RuleTrust(0.8, dict.fromkeys(names, 0.95), dict.fromkeys(names, 0.7))
    for _ in range(rounds):
        good = F.col("n") * F.col("p")
        bad = F.col("n") * (1 - F.col("p"))
        sums = [F.sum(good).alias("good"), F.sum(bad).alias("bad")]
        for name in names:
            for side, mass in (("good", good), ("bad", bad)):
                sums += [F.sum(F.when(F.col(name) > 0, mass)).alias(f"{name}_{side}_for"),
                         F.sum(F.when(F.col(name) != 0, mass)).alias(f"{name}_{side}")]
        row = patterns.withColumn("p", trust.probability()).agg(*sums).first().asDict()
        value = {key: number or 0.0 for key, number in row.items()}
        # One vote each way is added, so that no rule is ever taken for certain.
        rate = lambda name, side: (value[f"{name}_{side}_for"] + 1) / (value[f"{name}_{side}"] + 2)
        trust = RuleTrust(
            (value["good"] + 1) / (value["good"] + value["bad"] + 2),
            {name: rate(name, "good") for name in names}, {name: rate(name, "bad") for name in names})
    return trust


def judge_texts(docs: DataFrame, least_probability: float = 0.5, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Features, ``base_failed``, ``quality`` and ``kept`` for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows.
    ``kept``: not so, and ``quality``, the probability from the rules' votes, is at
    least ``least_probability``. Null and empty texts have no words and fail.
    """
    features = stage(text_features(docs), "text-features")
    votes = features.select("*", *(rule.vote() for rule in rules))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    trust = estimate_trust(votes, rules)
    return votes.withColumn("base_failed", failed).withColumn("quality", trust.probability()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least_probability))
