"""Where jobs keep what they write: a folder under the cluster's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor can
reach; jobs write marts, staged rows and stream checkpoints below it. Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new temporary one for a local session without it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="loadwise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A folder path, unused so far, for one run's output named ``name``."""
    return f"{shared_root(spark)}/loadwise/{name}-{uuid.uuid4().hex[:12]}"
