"""Session helpers: a local session for scripts and tests, and work folders.

Jobs that write intermediate or output data (stream checkpoints, round trips,
exports) put it in a fresh folder under the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage. Without that setting they use the folder
chosen with ``setCheckpointDir``, else one under ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "16g") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, UTC, no UI.

    Streaming state lives in RocksDB (off the JVM heap, spilled to local
    disk and checkpointed incrementally), as a large deployment would use.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("loomkit")
        .config("spark.driver.memory", memory)
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data: the session's checkpoint folder, else one in the warehouse.

    The setting itself is fixed when a session starts and is never changed here.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job run.

    The folder itself is not created, so writers that must fail on an
    existing target can still do so.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "loomkit", f"{name}-{uuid.uuid4().hex[:12]}")
