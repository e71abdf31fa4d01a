import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ratingflow.llm import infill


def plain_example(doc_id, text):
    """The example and its cuts, worked out on Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    start, end = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", None, None, text
    if h4 % 100 < 20:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_slicing_and_can_be_undone(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab <>PSM\né中😀", k=rng.choice([1, 2, 5, 40, 9000]))) for _ in range(200)]
    texts += [None, "", "one <S> marker", "<<P", "<P", "x" * 300_000 + "é" * 300_000, texts[0], texts[0]]
    rows = [(i if i % 50 else None, text, "kept", -1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = infill.fill_in_middle(docs).withColumn("back", infill.restored_text(F.col("output"), F.col("form")))
    found = made.collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == plain_example(row.doc_id, row.text)
        assert row.back == (row.text or "") and row.n == len(row.text or "")
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_no_rows_give_no_examples(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("unit", [None, re.compile(rb"\s*\S+")])
def test_cuts_fall_between_units_in_blocks_of_any_size(unit):
    text = " zwei  Wörter, dann中 noch 😀😀 drei \n"
    begins = [m.start() for m in re.finditer(r"\s*\S+" if unit else r"(?s).", text)]
    for size in (1, 2, 3, 7, 64):
        blocks = infill.TextBlocks(text.encode(), unit, size)
        assert blocks.n_units == len(begins)
        for units in range(len(begins) + 1):
            place = 0 if units == 0 else [*begins, len(text)][units]
            assert blocks.cut(units) == (len(text[:place].encode()), place)


def test_words_stay_whole(spark):
    docs = spark.createDataFrame([(i, "alpha beta gamma delta") for i in range(40)], "doc_id long, text string")
    for row in infill.fill_in_middle(docs, unit=r"\s*\S+").collect():
        parts = re.split("<.>", row.output)
        assert row.n == 4 and all(part in "alpha beta gamma delta" for part in parts)
        assert all(word in ("alpha", "beta", "gamma", "delta") for part in parts for word in part.split())
