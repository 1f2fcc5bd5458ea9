"""Where jobs write their tables.

Jobs that materialise tables, checkpoint streams or cut lineage write under
the shared folder the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session; only a local session without it gets a fresh
temporary folder (as in tests), because a machine-local folder would be
invisible to other executors of a real cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one only on a
    local session that has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="recallspark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/recallspark/{job}/{uuid.uuid4().hex}"
