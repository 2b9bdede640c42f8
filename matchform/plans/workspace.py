"""Where jobs put the tables they store when the caller gives no folder.

The root is the cluster's shared checkpoint folder, read from the session
setting ``spark.checkpoint.dir``; every run gets its own sub-folder, so a run
never touches files of another.  When the setting is missing the session
is given a fresh local folder only in local mode; a cluster must name a
shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, making one only in local mode."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="matchform-")
        spark.conf.set(_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/matchform/{job}/run-{uuid.uuid4().hex}"
