"""All corpus queries and the pipeline, on whole tables and on empty ones."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratingflow.llm import queries

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
#: Columns that the operators use for their own values.
CLASHING = ("score", "n_lines", "n_dropped", "component_id", "fingerprint", "n_words")
COLUMNS = {
    queries.common_line_removal: "doc_id n_lines n_dropped kept_sha256",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.near_duplicate_groups: "doc_id fingerprint component_id",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.rule_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.page_archive: "page_id payload_bytes payload_digest record_type refers_to",
    queries.infill_examples: "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
    queries.nearest_vectors: "query_id rank vec_id score",
}
PARTIAL = (queries.source_mixture, queries.benchmark_leaks)


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    """The smallest tables, with more columns in the documents; and the same without rows."""
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        if name == "documents":
            table = table.select("*", *[F.concat(F.lit(f"{extra} "), "doc_id").alias(extra) for extra in CLASHING])
        table.write.parquet(os.path.join(full, f"{name}.parquet"))
        table.limit(0).write.parquet(os.path.join(empty, f"{name}.parquet"))
    return full, empty


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_a_query_covers_its_whole_table(spark, tables, query):
    found = query(spark, tables[0])
    assert found.columns[:len(COLUMNS[query].split())] == COLUMNS[query].split()
    rows = found.collect()
    if query is queries.nearest_vectors:
        ids = [r.vec_id for r in spark.read.parquet(f"{tables[0]}/embeddings.parquet").collect()]
        assert Counter(r.query_id for r in rows) == {i: 10 for i in ids if i % 100 == 0}
        return
    source, key = ("pages", "page_id") if query is queries.page_archive else ("documents", "doc_id")
    wanted = [r[0] for r in spark.read.parquet(f"{tables[0]}/{source}.parquet").select(key).collect()]
    assert Counter(r[0] for r in rows) == Counter(wanted)


@pytest.mark.parametrize("query", [*COLUMNS, *PARTIAL], ids=lambda query: query.__name__)
def test_a_query_of_empty_tables_is_empty(spark, tables, query):
    assert query(spark, tables[1]).collect() == []


def test_digests_of_what_is_left_without_shared_lines(spark, tables):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables[0]}/documents.parquet").collect()}
    upper, lower = (bytes(range(start, start + 26)).decode() for start in (65, 97))
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(str.maketrans(upper, lower))
    found_in = Counter(k for text in docs.values() for k in {key(line) for line in text.split("\n")} if k)
    for row in queries.common_line_removal(spark, tables[0]).collect():
        lines = docs[row.doc_id].split("\n")
        kept = [line for line in lines if found_in[key(line)] < 10]
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(kept))
        assert row.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_personal_data_counts_are_of_plain_matches(spark, tmp_path):
    # All personal data here is made up for the test.
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    phone = lambda: f"({rng.randint(200, 999)}) 555-{digits(4)}"
    rows = [(i, f"some words {digits(rng.randint(3, 12))} then +1 {phone()} and mail{i}@example.com id={digits(16)}x") for i in range(400)]
    rows.append((900, f"call me at {phone()} today, or write to a@b.example"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in queries.personal_data_spans(spark, str(tmp_path)).collect()}[900]
    assert [span.split(":")[0] for span in found.spans.split(",")] == ["phone", "email"]
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 0, 0, 0)
    assert found.base_sha256 == hashlib.sha256(found.spans.split(",")[1].encode()).hexdigest()


def test_pipeline_keeps_the_columns_of_its_documents(spark, tables):
    names = spark.read.parquet(f"{tables[0]}/documents.parquet").columns
    found = corpus_pipeline.run(spark, tables[0])
    assert found.columns[:len(names)] == names
    rows = found.collect()
    assert 0 < len({r.doc_id for r in rows}) == len(rows)
    assert all(r[extra] == f"{extra} {r.doc_id}" for r in rows for extra in CLASHING)


def test_pipeline_of_empty_tables_is_empty(spark, tables):
    assert corpus_pipeline.run(spark, tables[1]).collect() == []
