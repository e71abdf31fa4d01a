"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.session import keep_batches_small, new_run_folder

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def row_key(doc_id: Column, text: Column) -> Column:
    """A never-null binary key of a document: equal only for rows that repeat
    both id and text, so that repeated or missing ids don't mix up texts."""
    parts = F.concat(
        F.coalesce(doc_id.cast("string"), F.lit("null")),
        F.when(text.isNull(), F.lit(" null ")).otherwise(F.lit(" text ")),
        F.coalesce(text, F.lit("")),
    )
    return F.unhex(F.md5(parts))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose id falls into ``fold`` of ``folds``; a missing id
    falls into none."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body``
    uses it inside a lambda (Spark would otherwise compute it per element)."""
    return F.transform(F.array(value), body)[0]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder on shared storage and read it back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
