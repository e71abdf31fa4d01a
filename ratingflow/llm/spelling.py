"""Grouping spelling variants: which words of a corpus differ in one letter from a
much more frequent one, and are likely its misspellings.

Pairs of words one edit apart are what a finite-state composition accepts: the minimised
acceptor of the vocabulary, a transducer that makes exactly one edit, and the acceptor
again. The vocabulary is dealt out so that many small compositions can run side by side:
words that leave the initial state by the same letters meet to find edits after these,
and words that end alike meet to find edits before.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import lower_ascii, stage

LETTERS = "([A-Za-zÀ-ÿ]+)"
# Groups with more words than this are dealt out further.
MAX_WORDS = 5000

State = tuple[bool, dict[str, int]]  # whether words may end here; next states by letter


def words_of(docs: DataFrame) -> DataFrame:
    """``docs`` with a row for each run of Latin letters in its ``text``, as ``word`` with
    A-Z lower-cased. Null texts have no words."""
    return docs.select(
        *(c for c in docs.columns if c not in ("text", "word")),
        F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), 1)).alias("word"))


def group_spellings(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2,
                    max_words: int = MAX_WORDS) -> DataFrame:
    """The vocabulary of ``words`` (a row with ``word`` for each time that it is used) with
    each word's more usual form.

    Words of at least ``min_letters`` code points that are used at least ``min_count`` times
    are near each other if one inserted, deleted or replaced code point tells them apart.
    Returns ``word``, ``form`` (the near word used most, of equals the first in code-point
    order, if used at least ``ratio`` times as often as the word; ``ratio`` must be over 1),
    ``root`` (where following forms from the word ends; the word itself if it has none),
    ``n`` (uses), ``n_near`` (near words) and ``form_n`` (uses of the form). Null words don't
    count.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or two words could be each other's form")
    vocabulary = stage(words.where(F.char_length("word") >= max(min_letters, 1)).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    pairs = near_words(vocabulary, max_words)
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    usual = -F.col("best.n") >= F.col("n") * ratio
    forms = stage(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = _followed(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """``links`` from ``word`` to ``root`` followed to their ends. Each round doubles how far
    they reach; they are never longer than the logarithm of the greatest count."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        joined = stage(links.join(further, "root", "left"), "word-roots")
        links = joined.select("word", F.coalesce("__next", "root").alias("root"))
        if joined.where("__next IS NOT NULL").isEmpty():
            return links


def near_words(vocabulary: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """All ordered pairs of ``vocabulary`` (distinct ``word``, ``n``) that are one edit apart,
    once each, as ``word``, ``near`` and ``near_n``.

    A group of words is compared to find edits at places from ``start`` to before ``stop``,
    in pairs whose shorter word has ``size`` letters. So all its words share the letters
    before ``start`` and the last ``size - stop`` ones. Where more than ``max_words`` meet,
    the range is halved. With a single place left they differ in two letters at most, so no
    group grows with the corpus.
    """
    size = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))
    groups = _halved(vocabulary.select("word", "n", size.alias("size")).where("size > 0").withColumns(
        {"start": F.lit(0), "stop": F.col("size") + 1}))
    key = ["size", "start", "stop", "head", "tail"]
    while True:
        crowded = stage(groups.groupBy(*key).count().where((F.col("count") > max_words) & (F.col("stop") - F.col("start") > 1)).select(*key), "crowded-words")
        if crowded.isEmpty():
            break
        groups = stage(groups.join(crowded, key, "left_anti").unionByName(
            _halved(groups.join(crowded, key, "left_semi"))), "word-groups")
    return groups.repartition(*key).sortWithinPartitions(*key).mapInPandas(_compare, "word string, near string, near_n long")


def _halved(groups: DataFrame) -> DataFrame:
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    part = lambda start, stop: F.struct(start.alias("start"), stop.alias("stop"))
    halves = groups.select("word", "n", "size", F.explode(F.array(
        part(F.col("start"), middle), part(middle, F.col("stop")))).alias("part")).select("word", "n", "size", "part.*")
    return halves.withColumns({"head": F.left("word", F.col("start")), "tail": _last("word", F.col("size") - F.col("stop"))})


def _last(word: str, letters: Column) -> Column:
    return F.when(letters > 0, F.right(F.col(word), letters)).otherwise("")


def _compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The near pairs of a partition that is sorted by groups, one group in memory at a time."""
    columns = ["size", "start", "stop", "head", "tail", "word", "n"]
    rows = (row for batch in batches for row in zip(*(batch[name] for name in columns)))
    found = []
    for (size, start, stop, head, tail), group in groupby(rows, lambda row: row[:5]):
        inner = {word[len(head):len(word) - len(tail)]: (word, n) for *_, word, n in group}
        if len(inner) > 1:
            shorter = size - len(head) - len(tail)
            for a, b in one_edit_pairs(sorted(inner), stop - start):
                if min(len(a), len(b)) == shorter:
                    (a, a_n), (b, b_n) = inner[a], inner[b]
                    found += [(a, b, b_n), (b, a, a_n)]
        if len(found) > 50_000:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])
            found = []
    yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def minimised_acceptor(words: list[str]) -> list[State]:
    """The states of the smallest automaton that accepts exactly ``words`` (sorted, distinct);
    the last one is the initial state."""
    states, known = [], {}
    open_states, last = [[False, {}]], ""

    def close(depth: int) -> None:
        """Settle the last word's states beyond ``depth``; equal ones become one."""
        while len(open_states) > depth + 1:
            final, edges = open_states.pop()
            state = known.setdefault((final, *edges.items()), len(states))
            if state == len(states):
                states.append((final, edges))
            open_states[-1][1][last[len(open_states) - 1]] = state

    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        open_states += [[False, {}] for _ in word[shared:]]
        open_states[-1][0] = True
        last = word
    close(0)
    return [*states, tuple(open_states[0])]


def one_edit_pairs(words: list[str], places: int) -> list[tuple[str, str]]:
    """Pairs of ``words`` (sorted, distinct) one edit apart whose first difference is among
    the first ``places`` letters, once each.

    States of the composition are pairs of acceptor states. Before the edit both are the
    same. A deleted letter is always the last of a run of equal ones, so that there is just
    one way to accept each pair.
    """
    states = minimised_acceptor(words)
    # Calls go as deep as words are long.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 3 * max(map(len, words))))
    pairs, path, known = [], [], {}

    def agree(s: int, t: int) -> bool:
        """Whether some ending is accepted from both states."""
        if s == t:
            return True
        if (s, t) not in known:
            (s_final, s_next), (t_final, t_next) = states[s], states[t]
            found = s_final and t_final
            for letter, state in s_next.items():
                if found:
                    break
                found = letter in t_next and agree(state, t_next[letter])
            known[s, t] = found
        return known[s, t]

    def finish(s: int, t: int, place: int, a: str, b: str, barred: str = "") -> None:
        """Add the pairs with ``a`` and ``b`` at ``place`` for all common endings that don't
        begin with ``barred``."""
        (s_final, s_next), (t_final, t_next) = states[s], states[t]
        if s_final and t_final:
            before, after = "".join(path[:place]), "".join(path[place:])
            pairs.append((before + a + after, before + b + after))
        for letter, state in s_next.items():
            if letter != barred and letter in t_next and agree(state, t_next[letter]):
                path.append(letter)
                finish(state, t_next[letter], place, a, b)
                path.pop()

    def edit(state: int) -> None:
        place, edges = len(path), list(states[state][1].items())
        for i, (a, after_a) in enumerate(edges):
            if agree(after_a, state):
                finish(after_a, state, place, a, "", barred=a)
            for b, after_b in edges[:i]:
                if agree(after_a, after_b):
                    finish(after_a, after_b, place, a, b)
            if place + 1 < places:
                path.append(a)
                edit(after_a)
                path.pop()

    edit(len(states) - 1)
    return pairs
