"""The corpus operators applied to the tables of one folder.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) are Parquet
tables. Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import decontaminate, infill, language, line_dedup, mixing, nearest, ngrams, pii, quality, rules, simhash, warc
from ratingflow.llm.common import in_fold, stage, word_count
from ratingflow.sources.tables import read_table


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines found in 10 documents or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_common_lines(docs, min_documents=10)
    text = F.coalesce(F.col("text"), F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = quality.learn_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    records = warc.read_archives(warc.archive_pages(pages, min_bytes=1000), with_payload=False)
    header = F.col("headers")
    number = lambda name: F.regexp_extract(header[name], r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return records.where(F.col("type") != "gap").select(
        number("warc-record-id").alias("page_id"),
        header["x-payload-length"].cast("long").alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        number("warc-refers-to").alias("refers_to"))


#: Target weights of the training mixture: by domain, by language within a domain;
#: sources of a language weigh the same.
MIXTURE = {
    ("crawl",): 0.4, ("curated",): 0.6,
    **{(domain, lang): weight for domain in ("crawl", "curated")
       for lang, weight in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))},
}
CRAWLED = ("src0",)


def mix_documents(docs: DataFrame, n_words: Column) -> DataFrame:
    """``docs`` mixed to the weights of MIXTURE; a token is a word."""
    domain = F.when(F.col("source").isin(*CRAWLED), "crawl").otherwise("curated")
    return mixing.mix_to_weights(
        docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIXTURE, n_words, max_epochs=4, seed=1)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mixture and how often each is read."""
    docs = read_table(spark, folder, "documents")
    counted = stage(docs.select("doc_id", "lang", "source", word_count(F.col("text")).alias("n_words")), "word-counts")
    return mix_documents(counted, F.col("n_words"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return rules.judge_texts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language.learn_languages(docs.where(~held_out), language.read_pieces())
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much is written plainly, and all places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.learn_personal_data(docs))
    listed = lambda name: F.array_join(F.transform(
        name, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.KINDS),
        F.sha2(listed("strict").cast("binary"), 256).alias("base_sha256"), listed("found").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    finder = decontaminate.build_finder(docs, read_table(spark, folder, "benchmark"))
    return decontaminate.find_passages(docs, finder)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    scored = ngrams.score_texts(docs, ~held_out, in_fold(F.col("doc_id"), 10, 1))
    doc_id = F.when(F.col("doc_id") != "", F.col("doc_id")).cast("long")
    return scored.select(
        doc_id.alias("doc_id"), in_fold(doc_id, 10, 0).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and
    of the text put together again from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return infill.fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(infill.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.top_k(vectors, F.col("vec_id") % 100 == 0, k=10)
