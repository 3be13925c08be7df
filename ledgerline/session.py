"""Session helpers: the shared work folder and a local session for the CLI."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints, streaming progress and tables written by the jobs
    live under it.  When the setting is absent and Spark runs in local mode
    (tests, a laptop), a fresh local folder is made and registered; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder before running these jobs")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused sub-folder name under the checkpoint root."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + "/" + f"{prefix}-{uuid.uuid4().hex}"


def local_session(app: str = "ledgerline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, UTC and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("LEDGERLINE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
