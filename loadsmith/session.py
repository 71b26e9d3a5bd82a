"""Shared work folder of a job run.

Jobs that write intermediate or final tables put them below the folder the
cluster names in ``spark.checkpoint.dir`` (a reliable, shared file system),
in a fresh sub-folder per run.  The library never sets that folder on a
cluster; only in local mode, where it is unset, does it fall back to a new
temporary folder on this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
