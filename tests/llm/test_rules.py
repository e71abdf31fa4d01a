import re
from collections import Counter

from ratingflow.llm.rules import judge_texts

PROSE = " ".join(f"word{i % 37}x{i}" + ("." if i % 9 == 0 else "") for i in range(150))
TEXTS = [
    None, "", "one two", "a b c a b c a b", "a a a a a", "a b c d a b c e\n\na b c\na b c\n ", PROSE, PROSE,
    PROSE + "\n" + PROSE, "x " * 5000, "### *** " * 100, "É ü ö | <b> ß\t\x0bq", "a b c x a b c a b c",
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, kept string")
    got = judge_texts(docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {row.doc_id: tuple(row[c] for c in columns) for row in got} == {i: plain_counts(t) for i, t in enumerate(TEXTS)}
    assert not any(row.kept for row in got if row.base_failed)
    assert judge_texts(docs.limit(0)).collect() == []


def test_verdict_follows_most_rules(spark):
    words = lambda i: [f"some{i}", "thing", f"reads{i * 7 % 50}", "well"]
    good = [(i, " ".join(w for k in range(40) for w in words(i * 40 + k)).replace("well", "well.")) for i in range(40)]
    bad = [(100 + i, " ".join(f"{w.upper()}$$##" for k in range(40) for w in words(i * 40 + k))) for i in range(10)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    assert {row.doc_id: row.kept for row in judge_texts(docs).collect()} == {i: i < 100 for i, _ in good + bad}


def test_several_kinds_of_bad_texts_are_told_apart(spark):
    word = lambda n: "".join(chr(97 + n * 7919 // 26**place % 26) for place in range(5))
    prose = lambda i: [word(i * 1000 + k) + ("." if k % 9 == 8 else "") for k in range(150)]
    texts = {i: " ".join(prose(i)) for i in range(80)}
    texts |= {100 + i: "*** ".join(prose(i)) for i in range(6)}
    texts |= {200 + i: " ".join(prose(i) + prose(i)[:60]).upper().replace(".", "") for i in range(6)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row.doc_id: row.kept for row in judge_texts(docs).collect()} == {i: i < 100 for i in texts}
