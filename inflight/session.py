"""Shared storage for materialized tables and checkpoints.

Jobs that must not repeat slow calls write their results once and read them
back. They write under the folder that the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), which is
also where reliable checkpoints go. Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_workspace(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one only when unset.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a machine-local folder would be lost with its executor. A ``local``
    master without the setting gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "so that checkpoints and result tables survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="inflight-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named table in the workspace (reused across runs)."""
    return f"{ensure_workspace(spark)}/tables/{name}"


def new_table_path(spark: SparkSession, name: str) -> str:
    """Fresh, never used location for one run's output table."""
    return f"{ensure_workspace(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"
