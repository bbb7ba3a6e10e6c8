"""Session settings and shared-storage locations.

Iterative jobs (shortest paths, clusters) and streaming sinks write to the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage (HDFS, S3,
a network file system) so that work survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (skew splits, runtime broadcast
# choice, partition coalescing) and UTC so that dates and months do not drift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Target bytes per shuffle partition: large enough to keep task overhead small, small enough
# for a partition of the widest shuffle (contract pairs) to fit an executor core's memory.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 65536


def scale_conf(input_bytes: int, partition_bytes: int = SHUFFLE_PARTITION_BYTES) -> dict[str, str]:
    """Shuffle sizing for an input of ``input_bytes`` (the Parquet size of the extract).

    Shuffles start with one partition per ``partition_bytes`` of input (at least 200, at
    most 65,536: shuffles carry pruned columns, far fewer bytes than the input, and the
    Spark driver tracks every map-reduce block), and adaptive execution coalesces them
    toward ``partition_bytes`` once real sizes are known. Skewed partitions over five times
    the median are split.
    """
    initial = min(MAX_SHUFFLE_PARTITIONS, max(200, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "procnet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A session on a ``local`` master without it (a
    notebook, a test) gets a fresh folder of its own, recorded in the session so that
    every job of the session uses the same one.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: iterative and streaming jobs need a shared "
                "folder to cut lineage and keep their state")
        root = tempfile.mkdtemp(prefix="procnet-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
