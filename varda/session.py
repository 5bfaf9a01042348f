"""Session defaults and the shared storage root used for tables, staging and checkpoints.

Jobs never write to a machine-local temporary folder. Outputs go under the folder the
cluster names in ``spark.checkpoint.dir``; when that is unset (a bare local session), the
session's warehouse folder is used and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (message ids seen) kept on local disk by RocksDB, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Remove checkpoint files once no DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "varda",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and Arrow transfer."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.checkpoint.dir`` if the cluster names one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_varda"
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def run_directory(spark: SparkSession, label: str) -> str:
    """A fresh folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` eagerly to the shared folder, so later uses do not recompute it."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
