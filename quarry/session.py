"""Session construction and the shared working folder.

Jobs that write tables, checkpoints or stream state put them under one shared root.
On a cluster that root is ``spark.checkpoint.dir``, which must name a folder that every
executor can reach (HDFS, object store, NFS).  Only a local-mode session with no
checkpoint folder configured gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (coalescing, skew splits,
# runtime broadcast), UTC session time, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing, and of a scan split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams keep the ids of all rows seen; this store holds them on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoints of finished iterations are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry", **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf`` overrides.

    Keys in ``conf`` use underscores for dots, e.g. ``spark_sql_shuffle_partitions="64"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


# Session setting that pins the shared folder once it has been chosen.
ROOT_KEY = "spark.quarry.sharedRoot"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).  If none
    is set and the session runs in local mode, a fresh temporary folder is taken and set
    as the checkpoint folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the other executors.  The choice is pinned
    in the session, so every job of the session uses the same folder.
    """
    root = spark.conf.get(ROOT_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(ROOT_KEY, root)
    return root.rstrip("/")


# Version of the on-disk layout of written tables; a new layout gets a new folder so it
# never mixes with files written in an older one.
LAYOUT_VERSION = 3


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Per-input-folder output area under the shared root.

    Jobs over different input folders never overwrite each other's tables; rerunning a
    job over the same folder replaces its own output.
    """
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(tables_dir.rstrip("/")) or "tables")
    digest = hashlib.sha1(tables_dir.encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/quarry/layout{LAYOUT_VERSION}/{tag}-{digest}"


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of the written table ``name`` derived from ``tables_dir``."""
    return f"{output_root(spark, tables_dir)}/{name}"
