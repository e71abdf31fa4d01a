"""Preparing a training corpus: drop poor texts, shared lines, near duplicates and
benchmark passages, then mix what is left to target weights.

    run(spark, folder)

reads the table ``documents`` of a folder (with ``labels`` and ``benchmark`` beside
it) and returns the mixture. Every stage is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import decontaminate, line_dedup, quality, queries, simhash
from ratingflow.llm.common import row_key, stage, word_count
from ratingflow.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least 0.7."""
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    kept = quality.score_quality(docs, model, "__quality")
    return kept.where(F.col("__quality") >= 0.7).drop("__quality")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that 10 or more of them share."""
    return line_dedup.drop_common_lines(docs, min_documents=10, with_counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    finder = decontaminate.build_finder(docs, read_table(spark, folder, "benchmark"))
    keyed = docs.withColumn("__row", row_key(F.col("doc_id"), F.col("text")))
    leaks = decontaminate.find_passages(keyed.select("__row", "text"), finder).select("__row").distinct()
    return keyed.join(leaks, "__row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mixture: its documents, with how often each is read."""
    return queries.mix_documents(docs, word_count(F.col("text")))


STAGES = [
    ("quality", drop_poor_quality),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages in order to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
