"""Session settings for running the jobs on a large cluster.

The jobs declare their plans and leave strategy to Spark; these settings
let adaptive execution size partitions from run-time statistics, split
skewed join partitions, and keep broadcasts to sizes that were measured.
``apply_runtime_settings`` sets only SQL options that can change on a live
session; the static ones belong in the cluster's defaults or ``spark-submit``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Options that can be set on a running session.
RUNTIME_SETTINGS = {
    # Re-plan each stage from the sizes of the shuffles before it.
    "spark.sql.adaptive.enabled": "true",
    # Merge small shuffle partitions up to the advisory size, and split skewed
    # join partitions (a department or gate holding a large share of rows).
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Start wide enough that ~100 TB of input gives shuffle partitions of a
    # few hundred MB; adaptive execution merges them for smaller inputs.
    "spark.sql.shuffle.partitions": "20000",
    # Scan splits: 256 MB of Parquet per task.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only what statistics show to be small.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Clocks are wall-clock values; a fixed zone keeps any zoned conversion stable.
    "spark.sql.session.timeZone": "UTC",
    # Arrow batches for the streams' per-key state functions.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}

# Options fixed when the application starts (spark-submit --conf ...).
STARTUP_SETTINGS = {
    # Shared storage for checkpoints and job outputs, reachable by every executor.
    "spark.checkpoint.dir": "<shared folder, e.g. an object-store or HDFS path>",
    # State for the streams' per-key decisions lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Lost executors' shuffle files are served by the external shuffle service.
    "spark.shuffle.service.enabled": "true",
    "spark.dynamicAllocation.enabled": "true",
}


def apply_runtime_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set the runtime options above (plus ``overrides``) on ``spark``."""
    for key, value in {**RUNTIME_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)
