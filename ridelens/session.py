"""Session settings and the shared work folder for staged tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Keeps streaming state (31 days of unmatched or seen records) in RocksDB on
# executor disk instead of on the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The setting that names the folder of stored results.
STORE = "spark.ridelens.store"

# Settings every job benefits from; none changes a result.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "ridelens", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Start (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, stream progress and checkpoints.

    It is ``spark.checkpoint.dir``, which a cluster points at storage every
    executor can reach.  Only a local-mode session without that setting gets a
    fresh folder on this machine; anywhere else the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ridelens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), "ridelens", purpose, uuid.uuid4().hex)


def stored_folder(spark: SparkSession, purpose: str) -> str:
    """Where a job keeps what later jobs or later runs of it need.

    With ``spark.ridelens.store`` set, that is a folder named after the purpose
    in it: joined tables, models, the licence register and the progress of
    streams are then found again, also by other sessions.  Without it, each
    run has a folder of its own.
    """
    store = spark.conf.get(STORE, None)
    return os.path.join(store, purpose) if store else fresh_folder(spark, purpose)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared work root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "rdd-checkpoints"))
