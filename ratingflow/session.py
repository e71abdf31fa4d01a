"""Session settings the library relies on.

All event times are calendar days in UTC, and windows start at UTC midnights,
so every job pins the session time zone to UTC before it builds a plan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates parse and print in UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(master: str = "local[*]", app_name: str = "ratingflow",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session tuned for this workload; clusters pass their own master and sizes.

    Adaptive execution stays on so that shuffle partitions coalesce on small
    inputs and skewed join partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def use_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Keep streaming aggregation state in RocksDB, off the JVM heap.

    Sliding-window alerts hold one state row per window and item, D times the
    daily totals; on the heap-backed store that runs executors out of memory
    long before the disk fills. A micro-batch stores what it changed in the state;
    whole copies follow in the background, not with every batch. Applies to queries
    started afterwards; a checkpoint keeps the provider it was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only when
    that setting is missing (a local session) does the library make a private
    scratch folder and register it as the checkpoint folder. On a cluster such a
    folder would be spread over the machines' own disks, so there the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ratingflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def existing_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [found.getPath().toString() for found in store.globStatus(path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, in whatever file system its path names, unless it exists."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def keep_all_progress(spark: SparkSession) -> None:
    """Keep the progress report of every micro-batch of a run, not only the last
    hundred; a report is a few kilobytes on the driver."""
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1000000")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one job run."""
    root = work_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def keep_batches_small(spark: SparkSession, max_bytes: int = 16 * 1024 * 1024) -> None:
    """Bound the size of the batches that Python workers get, as a few very long
    texts would otherwise make a batch of many rows too large for their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))
