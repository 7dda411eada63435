"""Session settings and the shared work folder.

Jobs that write snapshots, ledgers or stream checkpoints need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``);
this module reads it from the session and only falls back to a fresh local
folder when Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time zone (timestamps in the data
# are UTC instants), adaptive execution for runtime join and skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "idweave", driver_memory: str = "8g",
                  extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a local-mode session with the package defaults."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions",
                       str(shuffle_partitions or cores)))
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_conf(total_cores: int, input_bytes: int,
                 target_partition_bytes: int = 256 * 1024 * 1024,
                 max_shuffle_partitions: int = 100_000) -> dict[str, str]:
    """Settings for a cluster run sized from the cores and the input volume.

    * Scan splits and post-shuffle partitions aim at ``target_partition_bytes``
      so a task's share fits executor memory; the initial shuffle width is
      at least two waves of tasks and grows with the input up to a ceiling,
      and adaptive execution coalesces what turns out small.
    * Skewed join partitions (five times the median and above the target
      size) are split at run time.
    * Broadcast joins are left to run-time statistics with a fixed ceiling;
      no plan broadcasts an unchecked side.
    * Streaming state uses the RocksDB provider, so per-key state (hourly
      person counts, seen record ids) lives on local disk instead of the
      executor heap.
    """
    # Shuffles carry a fraction of the scanned bytes (pruned columns, partial
    # aggregates), so one partition per four target sizes of input, within
    # two task waves and a ceiling that keeps map-output tracking small.
    partitions = min(max(2 * total_cores, -(-int(input_bytes) // (4 * target_partition_bytes))),
                     max_shuffle_partitions)
    return {
        **DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for snapshots, ledgers and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode
    session without that setting gets a new folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never reused sub-folder of the shared folder for one run."""
    base = shared_folder(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
