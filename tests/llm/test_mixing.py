import pytest
from pyspark.sql import functions as F

from ratingflow.llm.mixing import leaf_budgets, mix_to_weights


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 20.0), ("b", "y", 30.0), ("c", "x", 1000.0), ("d", "x", 500.0)],
        "domain string, lang string, tokens double")
    got = {(r.domain, r.lang): r.budget for r in leaf_budgets(
        leaves, ["domain", "lang"], {("c",): 2, ("d",): 0}, total_tokens=400, max_epochs=1).collect()}
    # b can't use its 100: it is full at 50, and a and c share the rest 1 to 2.
    # Within a, x is full at 10 and y takes what is left of a's share.
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 350 / 3 - 10, ("b", "x"): 20, ("b", "y"): 30,
                                 ("c", "x"): 700 / 3, ("d", "x"): 0})


def test_leaves_without_weight_hold_nothing_for_their_branch(spark):
    leaves = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 900.0), ("b", "x", 1500.0)], "domain string, lang string, tokens double")
    got = {(r.domain, r.lang): r.budget for r in leaf_budgets(leaves, ["domain", "lang"], {("a", "y"): 0}, total_tokens=1000, max_epochs=1).collect()}
    assert got == pytest.approx({("a", "x"): 100, ("a", "y"): 0, ("b", "x"): 900})


def mix(docs, **options):
    return mix_to_weights(docs, {"kind": F.col("kind")}, {("p",): 3}, F.col("n"), **options)


def test_budgets_are_met_by_prefixes_of_epochs(spark):
    rows = [(i, "p" if i % 10 == 0 else "q", 1 + i % 7, "x") for i in range(5000)] + [(9000, None, 50, "x"), (None, "q", 3, "x"), (1, "p", 0, "x"), (2, "p", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, n long, mix_tokens string")
    got = mix(docs, total_tokens=6000, max_epochs=2).collect()
    tokens = {kind: sum(r.mix_tokens for r in got if r.kind == kind) for kind in ("p", "q", None)}
    has = {kind: sum(r[2] or 0 for r in rows if r[1] == kind) for kind in ("p", "q", None)}
    assert tokens[None] == 100 and tokens["p"] == 2 * has["p"]
    assert abs(tokens["q"] - (6000 - 100 - 2 * has["p"])) <= 1
    assert sum(r.mix_tokens < r.n * r.mix_repeats for r in got) <= 1  # only the last document counts in part
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix(docs.repartition(5), total_tokens=6000, max_epochs=2).collect()), key=str)
    assert mix(docs.limit(0)).collect() == []
