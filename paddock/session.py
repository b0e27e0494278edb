"""Where jobs keep run-scoped files.

Jobs that stage rows or build a fresh warehouse write under the shared folder
the cluster names in ``spark.checkpoint.dir`` (a path every executor can
reach).  Only a local-mode session without that setting gets a private
temporary folder, set as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs stage their rows there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name unique to this run under the shared root (not created yet)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
