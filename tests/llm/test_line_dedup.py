import re
from collections import Counter

from ratingflow.llm.line_dedup import LineRuns, drop_common_lines


def expected(rows, least):
    """The same by plain Python: (doc_id, text, n_lines, n_dropped) per row."""
    def key(line):
        stripped = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), stripped)

    found = Counter()
    for _, text, _ in rows:
        found.update({key(line) for line in (text or "").split("\n")})
    out = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or found[key(line)] < least]
        out.append((doc_id, "\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_plain_python(spark):
    rows = [(i, f"own line {i}\n  Shared LINE\t\nÉcole\n\nown {i % 3}", i) for i in range(12)]
    rows += [
        (12, None, 0), (13, "", 0), (14, "\n", 0), (15, "shared line\nshared line", 0),
        (16, "ends with a feed\n", 0), (None, "shared line\r\nrest", 0), (17, "école", 0),
        (18, "a\n" * 3000 + "shared line", 0), (18, "a\n" * 3000 + "shared line", 0), (12, "other text", 0),
        (19, "shared line " * 3, 0), (20, "\x00odd\nshared line", 0), (21, "own 1\nown 2", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    for least in (2, 5, 12):
        got = drop_common_lines(docs, least, batches=3).select("doc_id", "text", "n_lines", "n_dropped").collect()
        assert sorted(map(tuple, got), key=str) == expected(rows, least)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(docs).collect() == []


def test_runs_are_compacted_and_settled_lines_left_out(spark, scratch):
    runs = LineRuns(spark, scratch, min_documents=5, fan_in=2)
    for number in range(4):
        batch = [(b"often", 5), (b"sometimes", 1), (b"once %d" % number, 1)]
        runs.add(spark.createDataFrame(batch, "line binary, documents long"))
    assert [level for level, _ in runs.runs] == [2]
    assert runs.common().collect() == [(b"often",)]
    stored = {bytes(row.line): row.documents for row in spark.read.parquet(runs.runs[0][1]).collect()}
    assert stored[b"often"] < 20 and stored[b"sometimes"] == 4


def test_saved_index_is_continued_in_its_folder(spark, scratch):
    counts = lambda *rows: spark.createDataFrame([(bytearray(line), n) for line, n in rows], "line binary, documents long")
    first = LineRuns(spark, scratch, min_documents=3, fan_in=2)
    for _ in range(3):
        first.add(counts((b"a", 1), (b"b", 1)))
    later = LineRuns(spark, scratch, min_documents=5, fan_in=2, runs=first.runs)
    for _ in range(2):
        later.add(counts((b"a", 1), (b"c", 1)))
    assert [bytes(row.line) for row in later.common().collect()] == [b"a"]
