import random

from ratingflow.llm import pii

# All personal data here is made up for the test.


def test_strict_patterns():
    text = "é a.b@c.example.org, x@y 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111, 4111111111111112, +1 (415) 555-0100 +12 a@b@c.d"
    assert [(kind, text[a:b]) for kind, a, b in pii.strict_spans(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0100"), ("email", "b@c.d")]
    for sample in (text, "a@b.c@d.e", "..@a.b", "@a.b", "a@b..c", "x" * 1000 + "@", "a@b.c-@d.e"):
        assert [(a, b) for k, a, b in pii.strict_spans(sample) if k == "email"] == [m.span() for m in pii.STRICT["email"].finditer(sample)]


def test_learned_candidates_are_added(spark):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    phone = lambda: f"({rng.randint(200, 999)}) 555-{digits(4)}"
    rows = [(i, f"some words {digits(rng.randint(3, 12))} then +1 {phone()} and mail{i}@example.com id={digits(16)}x") for i in range(400)]
    rows += [(900, f"call me at {phone()} today"), (901, None), (902, ""), (None, "a@b.example " * 20_000), (903, "version 3.0 of 2020")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, found string")
    found = pii.find_personal_data(docs, pii.learn_personal_data(docs))
    spans = {row.doc_id: row for row in found.collect()}
    assert [s.kind for s in spans[900].found] == ["phone"] and not spans[900].strict
    assert all(set(row.strict) <= set(row.found) for row in spans.values())
    assert not (spans[901].found or spans[902].found or spans[903].found) and len(spans[None].found) == 20_000
    hidden = {row.doc_id: row.text for row in pii.redact(found).collect()}
    assert hidden[900] == "call me at <phone> today" and hidden[901] is None
    assert pii.find_personal_data(docs.limit(0), pii.learn_personal_data(docs.limit(0))).collect() == []


def test_overlapping_candidates_are_proposed():
    proposed = lambda text: {(kind, text[a:b]) for kind, a, b in pii.candidates(text)}
    assert {("phone", "555-123-4567"), ("phone", "555-987-6543")} <= proposed("555-123-4567 555-987-6543")
    assert ("phone", "(415) 555-0100") in proposed("2019 (415) 555-0100")
    assert ("card", "4111.1111.1111.1111") in proposed("12 4111.1111.1111.1111")
    assert ("email", "john at example.com") in proposed("write to john at example.com today")
    assert {("ip", "10[.]0[.]0[.]1"), ("ip", "10 dot 0 dot 0 dot 2")} <= proposed("10[.]0[.]0[.]1 or 10 dot 0 dot 0 dot 2")


def test_trees_choose_among_overlapping_candidates():
    rng = random.Random(2)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    names = ["ann", "john.d", "mary7", "info", "r2d"]
    rows = [row for i in range(400) for row in pii.examples_of(
        f"in {number(4)} some {number(rng.randint(3, 12))} then +1 ({rng.randint(200, 999)}) 555-{number(4)} and {rng.choice(names)}@example.com from 10.{i % 256}.0.7 look at home. The end")]
    model = pii.fit_trees(*(pii.np.array(x, float) for x in zip(*rng.sample(rows, len(rows)))))
    chosen = lambda text: sorted(text[a:b] for _, a, b in pii.further_spans(text, [], model))
    assert chosen("call 555-123-4567 555-987-6543 now") == ["555-123-4567", "555-987-6543"]
    assert chosen("in 2019 (415) 555-0100 was new") == ["(415) 555-0100"]
    assert chosen("write to john at example.com today") == ["john at example.com"]
    assert chosen("host 10[.]0[.]0[.]1 is down") == ["10[.]0[.]0[.]1"]


def test_very_long_texts_take_time_in_proportion():
    model = pii.BoostedTrees([([(0, 0.5)] * 3, [0.0] * 4)], start=5.0)  # takes every candidate
    assert pii.strict_spans("7" * 1_000_000) == []
    text = " ".join(f"+1 415 555 {i:04d} or 415-555-{i:04d}," for i in range(9_999))
    strict = pii.strict_spans(text)
    assert len(strict) == 9_999 and len(pii.further_spans(text, strict, model)) == 9_999
