"""Where jobs keep the lake, checkpoints and stream state.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting (a test or
a laptop run) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="larder-")
    sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A folder of its own under the shared folder for one run."""
    return f"{shared_dir(spark)}/larder/{purpose}-{uuid.uuid4().hex[:12]}"
