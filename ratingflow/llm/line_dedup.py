"""Removal of lines that many documents share.

The line index is a set of sorted runs. Each batch of documents is reduced to
one row per distinct line with the number of documents that have it; lines that
the runs already know to be common are merge-anti-joined away, and the rest is
added as a new run. Runs of a level are merged into one run of the next level as
soon as there are enough of them, so that the number of runs stays small.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.common import WHITE_SPACE, let, lower_ascii, row_key, stage
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.session import new_run_folder


class LineRuns:
    """Levelled sorted runs of (line key, documents that have the line).

    ``runs`` lists (level, path) of each run; pass a saved list to go on with an
    index from an earlier session.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int,
                 fan_in: int = 4, runs: list[tuple[int, str]] | None = None):
        self.spark, self.folder = spark, folder
        self.min_documents, self.fan_in = min_documents, fan_in
        self.runs = list(runs or [])

    def add(self, counts: DataFrame) -> None:
        """Add a batch's (line, documents) rows, then compact full levels."""
        if self.runs:
            settled = self._read(self.runs).where(F.col("documents") >= self.min_documents)
            counts = counts.join(settled.select("line"), "line", "left_anti")
        self._write(0, counts)
        level = 0
        while Counter(at for at, _ in self.runs)[level] >= self.fan_in:
            full = [run for run in self.runs if run[0] == level]
            self.runs = [run for run in self.runs if run[0] != level]
            self._write(level + 1, _summed(self._read(full)))
            level += 1

    def common(self) -> DataFrame:
        """Keys of the lines found in at least ``min_documents`` documents."""
        found = _summed(self._read(self.runs))
        return found.where(F.col("documents") >= self.min_documents).select("line")

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.schema("line binary, documents long").parquet(*(path for _, path in runs))

    def _write(self, level: int, counts: DataFrame) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        counts.select("line", "documents").sort("line").write.parquet(path)
        self.runs.append((level, path))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("line").agg(F.sum("documents").alias("documents"))


def line_key(line: Column) -> Column:
    """What lines are compared by: ASCII white space stripped at both ends and
    A-Z lower-cased, as a 128-bit digest; null for a line that is then empty."""
    key = lower_ascii(F.trim(line, F.lit(WHITE_SPACE)))
    return F.when(key != "", F.unhex(F.md5(key)))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, batches: int = 4,
                      with_counts: bool = True) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` rows have.

    Such a line is dropped in every document, with all its repetitions. The other
    lines stay in order, joined by line feeds. ``n_lines`` (before) and
    ``n_dropped`` are added, replacing columns of those names, unless ``with_counts``
    is false: then all columns but the text stay as they are. A null or empty text
    is one empty line, which is never dropped, and stays null or empty. Each row
    counts as a document, also one that repeats another.
    """
    spark = docs.sparkSession
    key = row_key(F.col("doc_id"), F.col("text"))
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    keys = stage(docs.select(key.alias("row"), F.transform(lines, line_key).alias("keys")), "line-keys")
    folder = new_run_folder(spark, "line-runs")
    batch = F.pmod(F.xxhash64("row"), F.lit(batches)).cast("int")
    (
        keys.select(batch.alias("batch"), F.explode(F.array_distinct("keys")).alias("line"))
        .where(F.col("line").isNotNull())
        .groupBy("batch", "line").agg(F.count("*").alias("documents"))
        .write.partitionBy("batch").parquet(f"{folder}/batches")
    )
    counts = spark.read.schema("line binary, documents long, batch int").parquet(f"{folder}/batches")
    runs = LineRuns(spark, folder, min_documents)
    for number in range(batches):
        runs.add(counts.where(F.col("batch") == number))
    common = broadcast_if_small(runs.common())

    dropped = (
        keys.select("row", F.posexplode("keys").alias("at", "line"))
        .join(common, "line", "left_semi")
        .groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("at"))
    )
    joined = docs.withColumn("__row", key).join(
        dropped.select(F.col("row").alias("__row"), F.col("at").alias("__at")), "__row", "left")
    text = F.when(F.col("__at").isNull(), F.col("text")).otherwise(
        F.array_join(_without(lines, F.col("__at")), "\n")).alias("text")
    if not with_counts:
        return joined.select(*[text if name == "text" else F.col(name) for name in docs.columns])
    columns = [F.col(name) for name in docs.columns if name not in ("text", "n_lines", "n_dropped")]
    n_dropped = F.coalesce(F.size("__at"), F.lit(0))
    return joined.select(
        *columns,
        text,
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("__at").isNull(), 0).otherwise(n_dropped).cast("long").alias("n_dropped"),
    )


def _without(lines: Column, at: Column) -> Column:
    """``lines`` without those at the ascending positions ``at``: the stretches
    between them, put together in one pass."""
    bounds = F.concat(F.array(F.lit(-1)), at, F.array(F.size(lines)))
    return let(
        F.struct(lines.alias("lines"), bounds.alias("bounds")),
        lambda x: F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(x["bounds"]) - 2),
            lambda i: F.slice(x["lines"], x["bounds"][i] + 2, x["bounds"][i + 1] - x["bounds"][i] - 1),
        )),
    )
