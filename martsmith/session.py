"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for: adaptive execution re-plans joins and shuffle sizes at
#: run time and splits skewed join partitions; times are formatted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (deduplication keys, running sums) kept on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "martsmith",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``; when that is unset, the folder the
    SparkContext already checkpoints to, and failing that the SQL warehouse folder. All three
    are locations every executor can reach, unlike a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/martsmith/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared root when no checkpoint folder is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/martsmith/checkpoints")
