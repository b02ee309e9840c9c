"""Spark session settings the jobs are designed for, and shared folders.

The jobs rely on adaptive query execution (runtime re-planning, partition
coalescing and skew-join splitting) and on a shared checkpoint folder that the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job expects; a cluster may override sizes, never semantics.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_DIR_CONF = "marginlens.output.dir"
# Checkpoint folder chosen by the caller when the cluster names none.
FALLBACK_CHECKPOINT_CONF = "marginlens.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "marginlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the fallback set by
    ``ensure_checkpoint_dir`` when the cluster names none). Jobs that cut
    lineage or keep streaming progress write below it. Raises when neither is
    set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(FALLBACK_CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set(FALLBACK_CHECKPOINT_CONF, fallback)
    return checkpoint_dir(spark)


def output_dir(spark: SparkSession) -> str:
    """Root folder for stored marts, landed copies and streaming results.

    ``marginlens.output.dir`` when set, else a ``marginlens`` folder in the
    session's warehouse directory.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "marginlens")
