"""Where jobs keep their intermediate and stored tables.

On a cluster the shared folder comes from the session's
``spark.checkpoint.dir`` setting; jobs write staged tables, stream
checkpoints and report tables below it and never to a machine-local folder.
Only when the setting is absent (a local session) is a fresh local folder
created and set as the context's checkpoint folder; the setting itself
cannot change on a running session and is never written.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only if none is set.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so when
    it is absent the context's checkpoint folder is set instead and used.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelkit-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


def cluster_settings(input_bytes: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Spark settings sized for an input of ``input_bytes``.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    of the largest input (pageviews dominate), adaptive execution merges small
    partitions and splits skewed join partitions, and streaming state lives
    in RocksDB on local disk with checkpoints in the shared folder.  Apply
    them when building the session; nothing in the library sets them.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
