import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import ngrams

WEIGHTS = np.linspace(0.2, 0.9, ngrams.CONTEXT_SIZES)


@pytest.mark.parametrize("fan_out", [ngrams.FAN_OUT, 2])
def test_scores_match_plain_python(spark, monkeypatch, fan_out):
    monkeypatch.setattr(ngrams, "BLOCK_TOKENS", 400)  # so that counts come from many blocks
    monkeypatch.setattr(ngrams, "FAN_OUT", fan_out)  # with 2, they are added up over several levels
    monkeypatch.setattr(ngrams, "mixture_weights", lambda cells: WEIGHTS)
    texts = [None, "", "The the THE\tend", "É x"] + [" ".join(f"w{(i * k) % 23}" for k in range(1, 60)) for i in range(120)]
    rows = [(str(i), text) for i, text in enumerate(texts)] + [(None, "w1 w2"), ("5", texts[5]), ("1\n2", "w1 w9 new")]
    docs = spark.createDataFrame(rows, "doc_id string, text string").repartition(3)
    number = F.expr("try_cast(doc_id AS INT)")
    learn = F.coalesce(number % 5 != 0, F.lit(False))
    got = ngrams.score_texts(docs, learn, F.coalesce(number % 5 == 1, F.lit(False))).collect()

    tokens = lambda text: (text or "").lower().split() + [None]
    pairs_of = lambda text: list(zip([None] + tokens(text), tokens(text)))
    learned = [text for i, text in rows if i and i.isdigit() and int(i) % 5]
    counts = Counter(t for text in learned for t in tokens(text))
    pairs = Counter(pair for text in learned for pair in pairs_of(text))
    n, distinct = sum(counts.values()), len(counts)
    alone = lambda t: (counts[t] + 0.1) / (n + 0.1 * (distinct + 1))

    def mixed(before, t):
        if not counts[before]:
            return alone(t)
        weight = WEIGHTS[int(math.log2(counts[before]))]
        return weight * pairs[before, t] / counts[before] + (1 - weight) * alone(t)

    expected = sorted((
        i or "", len(tokens(t)), sum(counts[x] > 0 for x in tokens(t)), n, round(sum(math.log10(alone(x)) for x in tokens(t)), 6),
        round(sum(math.log10(mixed(*pair)) for pair in pairs_of(t)), 6)) for i, t in rows)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in got) == expected


def test_messages_grow_with_the_blocks_only(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK_TOKENS", 100)
    docs = spark.createDataFrame([(i, " ".join(f"w{i * k % 97}" for k in range(99))) for i in range(640)], "doc_id long, text string")
    blocks = ngrams._blocks(docs.select("*", F.lit(True).alias("learn"), F.lit(False).alias("tuning")).coalesce(1))
    sent = ngrams._requests(blocks, 4).groupBy("block", "kind").count().collect()
    assert len(sent) == 2 * 640 and max(row["count"] for row in sent) <= 4


def test_learned_weights_help_on_unseen_texts(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 80), k -> concat('w', k * (id % 3 + 2) % 23)), ' ') AS text")
    got = ngrams.score_texts(docs, F.col("doc_id") % 5 != 0, F.col("doc_id") % 5 == 1).collect()
    unseen = [r for r in got if int(r.doc_id) % 5 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert ngrams.score_texts(docs.limit(0), F.lit(True), F.lit(False)).collect() == []


def test_mixture_weight_is_the_likeliest():
    cells = [(3, (6 + 64) * 8, 70), (3, -1, 30)]  # ratio 2 ** 6, or the pair was never seen
    weight = ngrams.mixture_weights(cells)[3]
    likelihood = lambda w: 70 * math.log(w * 2 ** (6 + 1 / 16) + 1 - w) + 30 * math.log(1 - w)
    assert likelihood(weight) >= max(likelihood(k / 1000) for k in range(1, 1000)) - 1e-3
