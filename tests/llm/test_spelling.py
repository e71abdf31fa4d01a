import random
from collections import Counter

import pytest

from ratingflow.llm.spelling import group_spellings, one_edit_pairs, words_of


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_groups(words, min_letters, min_count, ratio):
    """The expected rows, by comparing all pairs."""
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def random_words(letters, lengths, n, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(n)]


@pytest.mark.parametrize("max_words", [5000, 3])
def test_groups_equal_comparison_of_all_pairs(spark, max_words):
    words = random_words("abé", range(1, 8), 1500) + [None, "", "", "", "AAAA", "aaaa😀", "aaaa"] * 3
    found = group_spellings(spark.createDataFrame([(w,) for w in words], "word string"), 2, 2, 2, max_words).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_groups(words, 2, 2, 2)


def test_pairs_are_found_once_and_only_within_the_places():
    words = sorted(set(random_words("ab", range(1, 9), 300)))
    differ_at = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    for places in (1, 3, 99):
        found = one_edit_pairs(words, places)
        assert len({frozenset(pair) for pair in found}) == len(found)
        assert {frozenset(pair) for pair in found} == {
            frozenset((a, b)) for a in words for b in words
            if a < b and one_edit_apart(a, b) and differ_at(a, b) < places}


def test_very_long_words(spark):
    long = "a" * 100_000
    rows = [(word,) for word, n in ((long, 9), (long + "a", 4), (long[:50_000] + "b" + long[50_001:], 3)) for _ in range(n)]
    found = {(len(r.word), r.n): (r.n_near, r.form_n, len(r.root)) for r in group_spellings(spark.createDataFrame(rows, "word string")).collect()}
    assert found == {(100_000, 9): (2, None, 100_000), (100_001, 4): (1, 9, 100_000), (100_000, 3): (1, 9, 100_000)}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, Élan vital×2"), (2, None), (3, "")], "word int, text string")
    assert [row.word for row in words_of(docs).collect()] == ["don", "t", "stop", "Élan", "vital×"]
    assert group_spellings(words_of(docs)).count() == 0
