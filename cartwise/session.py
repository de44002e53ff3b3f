"""Session helpers: a tuned local session for tests and tools, and the
shared working folder taken from ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Settings for a large cluster reading the log at full size.  Adaptive execution
# starts from many shuffle partitions and coalesces them to ~256 MB each at run
# time, splits skewed join partitions, and broadcasts a side only after
# measuring it; streaming state lives in RocksDB on local disk, checkpointed to
# the shared folder, so the dedup and count state can outgrow memory.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "cartwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    For a cluster, pass ``extra=CLUSTER_SETTINGS`` (and the cluster's master).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session: the SparkContext checkpoint directory if one was
    set, else the ``spark.checkpoint.dir`` setting, else the warehouse folder,
    which a cluster shares as well.  A temporary folder of one machine would not
    do, as other executors cannot read it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
            "spark.checkpoint.dir", None)
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def shared_workdir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def in_all_tasks(df, *keys: str):
    """The rows with equal keys together, dealt to all ``spark.sql.shuffle.partitions`` tasks.

    For steps that hold most of the log's rows in hash tables or sort them.  Left alone, adaptive execution
    makes few tasks of such a step: it goes by the compressed size, and in memory the rows take many times that.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df):
    """Cut a DataFrame's lineage before it is reused by many jobs.

    With a shared checkpoint folder the rows are written there
    (``checkpoint``), so losing an executor costs a re-read, not a recompute
    of the whole plan; without one they are persisted in memory and on disk.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    has_folder = bool(spark.sparkContext.getCheckpointDir())
    if not has_folder:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            has_folder = True
    if has_folder:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
