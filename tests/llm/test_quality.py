import random

from ratingflow.llm import quality


def made_up_texts(n):
    """Invented prose, and junk of symbols or repetitions."""
    rng = random.Random(5)
    parts = ["lo", "ma", "ter", "vi", "sen", "da", "ru", "pe"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    for i in range(n):
        words = [word() for _ in range(rng.randint(30, 200))]
        good = int(i % 4 != 0)
        if not good:
            words = [w + "$$$ ###" for w in words] if i % 8 else words[:2] * 60
        yield i, " ".join(words), good


def test_held_out_accuracy(spark):
    rows = list(made_up_texts(600))
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()
    right = [(row.score >= 0.5) == rows[row.doc_id][2] for row in scored if row.doc_id >= 400]
    assert len(right) == 200 and sum(right) >= 195


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x " * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    untrained = quality.learn_quality(docs, labels)
    assert {row.score for row in quality.score_quality(docs, untrained).collect()} == {0.5}
    model = quality.fit_quality([(text.encode(), good) for _, text, good in made_up_texts(200)])
    scores = [row.score for row in quality.score_quality(docs, model).collect()]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_long_texts_score_like_their_parts():
    rng = random.Random(3)
    words = {good: ["".join(rng.choices("aeioubdgklmnprst", k=rng.randint(3, 9))) for _ in range(1500)] for good in (0, 1)}
    # Invented texts: three in four words are from the list of their own class.
    text = lambda good, n: " ".join(rng.choice(words[good if rng.random() < 0.75 else 1 - good]) for _ in range(n)).encode()
    model = quality.fit_quality([(text(good, rng.randint(50, 800) * (1 + good)), good) for _ in range(300) for good in (0, 1)])
    for n in (1000, 20_000, 400_000):
        assert model.scores([text(0, n)])[0] < 0.3 and model.scores([text(1, n)])[0] > 0.7
