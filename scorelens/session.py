"""Spark session construction and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every scorelens job relies on: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes; skew-join splitting keeps a
# hot school or term from landing in one task; ANSI mode turns bad casts and
# division by zero into errors instead of silent NULLs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (seen lines and sittings, latest line per sitting)
    # grows with the data, so it lives in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpointed derived tables are removed once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "scorelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured with DEFAULT_CONF plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and staged tables.

    It is the cluster's `spark.checkpoint.dir`.  When that is unset and Spark
    runs in local mode, a fresh folder is made and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="scorelens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
