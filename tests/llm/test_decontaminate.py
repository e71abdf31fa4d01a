import random

import numpy as np

from ratingflow.llm import decontaminate as d


def test_common_subsequence():
    rng = random.Random(4)
    for _ in range(50):
        a, b = [[rng.randint(0, 4) for _ in range(rng.randint(1, 20))] for _ in range(2)]
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert d.common_subsequence(a, b) == table[-1][-1]


def test_copied_and_reworded_passages_are_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(3, 8)))
    common = [word() for _ in range(30)]
    prose = lambda n: [rng.choice(common) if rng.random() < 0.5 else word() for _ in range(n)]
    items = [(i, " ".join(prose(30)) + ". " + " ".join(prose(4)) + ".") for i in range(20)]
    docs, expected = [(i, " ".join(prose(300))) for i in range(60)], set()
    for i, text in items:
        copied = text.upper() if i % 2 else text
        words = text.split()
        reworded = [w if k % 4 or k > 28 else "other" for k, w in enumerate(words)]
        docs += [(100 + i, " ".join(prose(37 * i % 200) + [copied] + prose(90))), (200 + i, " ".join(prose(50) + reworded + prose(20)))]
        expected |= {(100 + i, i), (200 + i, i)}
    docs += [(300, None), (301, ""), (302, ". . ."), (None, items[3][1]), (303, "long " * 100_000 + items[4][1])]
    expected |= {(None, 3), (303, 4)}
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items + [(50, None), (51, ""), (None, "no id here"), items[0]], "item_id long, text string")
    found = d.find_passages(table, d.build_finder(table, benchmark)).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected
    assert d.find_passages(table, d.build_finder(table, benchmark.limit(0))).collect() == []
    assert d.find_passages(table.limit(0), d.build_finder(table.limit(0), benchmark)).collect() == []


def test_every_copy_is_found_with_a_large_benchmark(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(3, 8))) for _ in range(5000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, prose(rng.randint(20, 59))) for i in range(1200)]
    docs = [(i, f"{prose(rng.randint(0, 90))} {text} {prose(80)}") for i, text in items]
    docs += [(2000 + i, prose(300)) for i in range(100)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = d.find_passages(table, d.build_finder(table, spark.createDataFrame(items, "item_id long, text string"))).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(i, i) for i, _ in items}


def test_long_items_are_found_whole(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(3, 8))) for _ in range(5000)]
    prose = lambda n: rng.choices(words, k=n)
    items = [(i, prose(n)) for i, n in enumerate([65, 300, 600, 1200, 1200, 5000] * 4)]
    docs = [(i, prose(rng.randint(0, 90)) + text + prose(80)) for i, text in items]
    docs += [(100 + i, prose(50) + text[:len(text) // 2] + prose(50)) for i, text in items]  # half is not enough
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(text), "not there") for i, text in items], "item_id long, text string, answer string")
    found = d.find_passages(table, d.build_finder(table, benchmark)).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(i, i) for i, _ in items}
    assert all(row.matched == 1 for row in found)


def test_copies_of_short_items_are_found_and_not_their_words_elsewhere(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(3, 8))) for _ in range(400)]
    prose = lambda n: rng.choices(words, weights=range(1, 401), k=n)
    items = [(i, prose(4 + i % 9)) for i in range(1200)]
    docs = [(i, prose(rng.randint(0, 90)) + text + prose(80)) for i, text in items] + [(2000 + i, prose(300)) for i in range(100)]
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(text), "not there") for i, text in items], "item_id long, text string, answer string")
    found = {(row.doc_id, row.item_id) for row in d.find_passages(table, d.build_finder(table, benchmark)).collect()}
    expected = {(i, j) for i, text in docs for j, item in items if len(item) < d.REWORDED_WORDS and d._contains(text, item)}
    missed = expected - found
    assert len(missed) <= len(expected) // 100
    assert {pair for pair in found if len(items[pair[1]][1]) < d.REWORDED_WORDS} <= expected


def test_main_directions_are_those_of_an_exact_decomposition(spark):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(60, 5)) * [9, 7, 5, 3, 2]) @ rng.normal(size=(5, 2000)) + rng.normal(size=(60, 2000)) * 0.01
    rows = [(list(range(2000)), row.tolist()) for row in matrix]
    passages = spark.createDataFrame(rows, "ids array<int>, values array<double>").repartition(3)
    found = d.main_directions(passages, 60, 2000, rank=5)
    exact = np.linalg.svd(matrix, full_matrices=False)[2][:5]
    assert found.shape == (2000, 5) and np.allclose(np.linalg.norm(exact @ found, axis=1), 1, atol=1e-3)
