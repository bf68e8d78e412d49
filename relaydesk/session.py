"""Session settings the jobs read: the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Folder under the warehouse used when the session names no checkpoint folder.
WAREHOUSE_WORK_FOLDER = "_relaydesk_work"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediates.

    Jobs cut long lineages and stage loads there, never in a machine-local
    temporary folder, so an executor lost mid-job does not lose finished work.
    The folder is ``spark.checkpoint.dir``; a session that leaves it unset
    uses a folder under the SQL warehouse, which a cluster keeps on shared
    storage as well.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/{WAREHOUSE_WORK_FOLDER}"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD checkpoints at the work folder when the session has not set one."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


# Settings for large inputs, applied when the session is built (spark-submit
# --conf or SparkSession.builder.config).  Shuffle partitions are left to AQE:
# it starts from a high count and coalesces to the advisory size, and splits
# skewed join partitions.  Scan splits of 256 MiB keep one task's JSON parsing
# in the order of seconds.  The streams with unbounded state keep it in RocksDB
# instead of the executor heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def with_scale_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``SCALE_SETTINGS`` to a session builder."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def apply_scale_settings(spark: SparkSession) -> None:
    """Set those of ``SCALE_SETTINGS`` that the application was started without."""
    given = spark.sparkContext.getConf()
    for key, value in SCALE_SETTINGS.items():
        if not given.contains(key):
            spark.conf.set(key, value)
