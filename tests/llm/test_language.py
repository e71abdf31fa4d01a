import itertools
import math
import random

import numpy as np

from ratingflow.llm import language


def test_sum_over_all_segmentations():
    pieces = ["▁a", "▁ab", "a", "b", "ab", "bab", "▁"]
    rng = np.random.default_rng(1)
    model = language.LanguageModel(["x", "y"], pieces, rng.random((len(pieces) + 1, 2)), np.array([0.5, 0.5]))

    def plain(word, k):
        marked, total = "▁" + word, 0
        for cuts in itertools.product([0, 1], repeat=len(marked) - 1):
            parts = "".join(c + " " * cut for c, cut in zip(marked, (*cuts, 0))).split(" ")
            rows = [pieces.index(p) if p in pieces else len(pieces) if len(p) == 1 else None for p in parts]
            total += 0 if None in rows else math.prod(model.probabilities[r, k] for r in rows)
        return math.log(total)

    words = ["a", "ab", "babab", "abba", "zb", "ba"]
    assert np.allclose(model.word_scores(words), [[plain(w, k) for k in (0, 1)] for w in words])


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "wh", "ed", "on"], "bb": ["sch", "ung", "ein", "ö", "tz"]}  # invented languages
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(30))
    rows = [(i, text("aa" if i % 3 else "bb"), "aa" if i % 3 else "bb") for i in range(300)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 .. ²", None), (None, "theing onwh " * 30_000, "aa"), (903, "the" * 5000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 200"), language.read_pieces())
    found = {row.doc_id: (row.lang_pred, row.score) for row in language.identify_language(docs, model).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows[200:])
    assert all(found[i] == ("und", 0.0) for i in (900, 901, 902)) and found[None][0] == "aa"
    assert found[903][0] in ("aa", "bb")  # one run of 15,000 letters
    untrained = language.learn_languages(docs.limit(0), language.read_pieces())
    assert {row.lang_pred for row in language.identify_language(docs, untrained).collect()} == {"und"}


def test_long_words_are_scored_whole(monkeypatch):
    pieces = ["▁a", "ab", "ba", "bab", "a", "b"]
    rng = np.random.default_rng(5)
    model = language.LanguageModel(["x", "y"], pieces, rng.random((len(pieces) + 1, 2)) / 3, np.array([0.5, 0.5]))
    word = "abbab" * 12
    for k in (0, 1):
        sums = [1.0]  # by number of code points, the word-start mark included
        for end in range(1, len(word) + 2):
            own = ("▁" + word)[:end]
            fits = [(i, p) for i, p in enumerate(pieces) if own.endswith(p)] or [(len(pieces), own[-1])]
            sums.append(sum(sums[end - len(p)] * model.probabilities[i, k] for i, p in fits))
        assert np.isclose(model.word_scores([word])[0, k], math.log(sums[-1]))
    words, counts = ["ab", "babab", "abba", "bbaba"], np.array([[3.0, 1], [1, 2], [0, 5], [2, 2]])
    usual = model.relearned(words, counts).probabilities
    monkeypatch.setattr(language, "PLAIN_LETTERS", 0)
    assert np.allclose(model.relearned(words, counts).probabilities, usual)
