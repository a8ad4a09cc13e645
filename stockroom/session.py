"""Spark session settings and the shared work folder.

Jobs that must write intermediate or final tables (loads, streams, lineage
cuts) put them under the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach.  Only when the
session names none, as in a local test run, is a fresh local folder chosen.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and partition counts from runtime sizes:
    small dimension sides are broadcast only once their measured size is known
    to be under the threshold, skewed join partitions are split, and shuffle
    partitions are coalesced toward the advisory size.  On a cluster, streaming
    state (order versions, de-duplication keys) lives in RocksDB, which keeps
    large state on local disk with checkpointed changes instead of in executor
    memory; local runs keep the lighter in-memory state store.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("stockroom")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if not master.startswith("local"):
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh local folder; a cluster session
    must name one that all executors share.
    """
    context = spark.sparkContext
    root = context.getConf().get(CHECKPOINT_DIR_KEY) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="stockroom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
