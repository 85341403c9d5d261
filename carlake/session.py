"""Session settings and the shared folder that jobs write into.

Stored tables, batch snapshots, streaming checkpoints and lineage cuts all
live under the folder the cluster names in ``spark.checkpoint.dir``: it is the
one location every executor and the driver can see. Only a local-mode session
without that setting gets a folder of its own (a fresh temporary directory),
so tests and laptop runs work; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "carlake",
                  extra: dict[str, str] | None = None, rocksdb_state: bool = False) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the session time zone is pinned because every
    timestamp in the warehouse is zone-less. The number of shuffle partitions is
    the cluster's unless ``shuffle_partitions`` is given. ``rocksdb_state`` keeps streaming
    state (seen keys, running aggregates) in RocksDB on local disk instead of
    executor memory, for streams with many keys.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF, None)
        except Exception:  # not a SQL conf on every version
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster (for example on HDFS or object storage)"
        )
    folder = tempfile.mkdtemp(prefix="carlake-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/carlake-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
