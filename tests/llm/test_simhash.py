import random
import re

import pyarrow as pa
import xxhash

from ratingflow.llm import simhash as sh


def plain_simhash(text, size=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Least index reachable over links of at most three bits, by all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


TEXTS = [None, "", " \t\n", "One", "one", "two words", "A b C", "É é a b", "x " * 900, "a b c d e f g", "A  B\tc D\ne f g"]


def test_fingerprints_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {row.doc_id: row.fingerprint % 2**64 for row in sh.with_fingerprints(docs).collect()}
    assert got == {i: plain_simhash(text) for i, text in enumerate(TEXTS)}


def random_prints():
    rng = random.Random(7)
    prints = [0, 2**64 - 1]
    for _ in range(25):
        prints.append(rng.getrandbits(64))
        for _ in range(6):
            flipped = prints[-1]
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                flipped ^= 1 << bit
            prints.append(flipped)
    return prints


def all_links(prints):
    distinct = sorted(set(prints))
    return {frozenset((a, b)) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= 3}


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def test_links_equal_all_pairs(spark, monkeypatch):
    prints = random_prints()
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long").repartition(3)
    found = lambda: {frozenset((r.a % 2**64, r.b % 2**64)) for r in sh.fingerprint_links(table).collect()}
    assert found() == all_links(prints)
    monkeypatch.setattr(sh, "MAX_RUN", 3)  # so that common keys are refined
    assert found() == all_links(prints)


def test_long_runs_are_refined_whole_across_batches(monkeypatch):
    monkeypatch.setattr(sh, "MAX_RUN", 3)
    runs = {1: 2, 2: 6, 3: 5, 4: 3, 5: 9, 6: 4, 7: 1}
    keys = [key for key, size in runs.items() for _ in range(size)]
    columns = [pa.array(x, pa.int64()) for x in (range(len(keys)), [-1] * len(keys), keys)]
    table = pa.RecordBatch.from_arrays(columns, names=["fingerprint", "free", "key"])
    for size in range(1, len(keys) + 1):
        batches = (table.slice(at, size) for at in range(0, len(keys), size))
        found = [row for batch in sh._compare(batches, 3, False) for row in batch.to_pylist()]
        handed_on = sorted(row["a"] for row in found if row["b"] is None)
        assert handed_on == [i for i, key in enumerate(keys) if runs[key] > 3]


def test_groups_and_survivors(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    rows += [(100, base, "x"), (101, base + " end", "x"), (101, base + " end", "x"), (99, base.replace("w7 ", "q "), "x"),
             (None, base, "x"), (None, "only text without id here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sh.near_duplicate_groups(docs)
    assert got.count() == len(rows)
    prints = [plain_simhash(text) for _, text, _ in rows]
    groups = plain_groups(prints)
    least = {}
    for (doc_id, _, _), group in zip(rows, groups):
        if doc_id is not None:
            least[group] = min(doc_id, least.get(group, doc_id))
    expected = {(doc_id, least.get(group)) for (doc_id, _, _), group in zip(rows, groups)}
    assert {(row.doc_id, row.component_id) for row in got.collect()} == expected
    kept = sh.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == sorted(str(least.get(g)) for g in set(groups))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sh.near_duplicate_groups(docs).collect() == []
    assert sh.drop_near_duplicates(docs).collect() == []
