"""Keyed tables that micro-batches update, kept as folders of Parquet files.

The rows of batch N go to ``batch_id=N`` with overwrite, so replaying a batch after a
failure rewrites the same rows instead of adding copies. The table is the newest row per
key: an upsert whose writes cost no more than the batch, and no row passes through the
driver.

A live job adds a folder at every trigger. Every ``snapshot_every`` batches the newest rows
so far are written as a snapshot. Readers start from the newest one and add the batches
after it, so they never read more folders than that. A snapshot removes nothing:
:meth:`BatchLog.superseded` lists the folders that no new reader needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.session import existing_paths

BATCH_COLUMN = "batch_id"
SNAPSHOTS = "_snapshots"
SNAPSHOT_COLUMN = "upto"


def _numbers(paths: list[str], column: str) -> list[int]:
    return sorted(int(path.rpartition(f"{column}=")[2].split("/")[0]) for path in paths)


class BatchLog:
    """The keyed table in ``path``. ``schema`` has its columns, the batch number included."""

    def __init__(self, path: str, schema: T.StructType, key: list[str], snapshot_every: int = 100):
        self.path = path
        self.schema = schema
        self.key = key
        self.snapshot_every = snapshot_every

    def batch_path(self, batch_id: int | str) -> str:
        return os.path.join(self.path, f"{BATCH_COLUMN}={batch_id}")

    def _snapshot_path(self, upto: int | str) -> str:
        return os.path.join(self.path, SNAPSHOTS, f"{SNAPSHOT_COLUMN}={upto}")

    def write_batch(self, rows: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Write the rows of one micro-batch; replaying it replaces what an earlier attempt
        wrote. Earlier batches are committed by then, so only these go into a snapshot.
        Rows that don't meet ``keep`` have expired and are left out of it."""
        rows.write.mode("overwrite").parquet(self.batch_path(batch_id))
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self.compact(rows.sparkSession, batch_id, keep)

    def log(self, spark: SparkSession) -> DataFrame:
        """Every row each micro-batch wrote, with its ``batch_id``; empty before the first."""
        return self._read(spark, [self.path] if existing_paths(spark, self.batch_path("*")) else [])

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one micro-batch wrote."""
        return self._read(spark, [self.batch_path(batch_id)])

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)

    def newest_snapshot(self, spark: SparkSession) -> int | None:
        """The last batch that the newest finished snapshot covers, or None without any."""
        done = _numbers(existing_paths(spark, os.path.join(self._snapshot_path("*"), "_SUCCESS")), SNAPSHOT_COLUMN)
        return done[-1] if done else None

    def _batches_after(self, spark: SparkSession, snapshot: int | None) -> list[int]:
        batches = _numbers(existing_paths(spark, self.batch_path("*")), BATCH_COLUMN)
        return [batch for batch in batches if snapshot is None or batch > snapshot]

    def newest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest row per key, with the batch that wrote it; with ``before``, of the
        batches before that one."""
        snapshot = self.newest_snapshot(spark)
        batches = [batch for batch in self._batches_after(spark, snapshot) if before is None or batch < before]
        rows = self._read(spark, [self.batch_path(batch) for batch in batches])
        if snapshot is not None:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(self._snapshot_path(snapshot)))
        return self.newest_rows(rows)

    def newest_rows(self, rows: DataFrame) -> DataFrame:
        """Of rows of the log, the newest per key."""
        values = [name for name in rows.columns if name not in self.key]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("row"))
        return newest.select(*self.key, "row.*")

    def compact(self, spark: SparkSession, before: int | None = None, keep: Column | None = None) -> int:
        """Write a snapshot up to the newest batch before which every batch is written
        completely, and return that batch (-1 if there is none). It never changes what
        readers get; with ``before``, only earlier batches are taken."""
        snapshot = self.newest_snapshot(spark)
        upto = snapshot
        for batch in self._batches_after(spark, snapshot):
            if before is not None and batch >= before:
                break
            if not existing_paths(spark, os.path.join(self.batch_path(batch), "_SUCCESS")):
                break
            upto = batch
        if upto is None:
            return -1
        if upto != snapshot:
            rows = self.newest(spark, before=upto + 1)
            (rows if keep is None else rows.where(keep)).write.mode("overwrite").parquet(self._snapshot_path(upto))
        return upto

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that readers who start now don't need: all that the snapshot before the
        newest one covers. Those since then may still be in use and are left out."""
        done = _numbers(existing_paths(spark, os.path.join(self._snapshot_path("*"), "_SUCCESS")), SNAPSHOT_COLUMN)
        if len(done) < 2:
            return []
        return [self.batch_path(batch) for batch in self._batches_after(spark, None) if batch <= done[-2]] + [
            self._snapshot_path(upto) for upto in done[:-2]]
