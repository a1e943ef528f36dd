"""Where the library keeps materialised intermediate tables.

Layer tables, checkpoints and commit logs go under the session's
``spark.checkpoint.dir``, which on a cluster must be a shared, fault-tolerant
folder (HDFS, object store). When it is unset the library only picks a folder
of its own for local sessions; on a cluster it refuses to guess.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder every executor can reach"
    )


def new_work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one warehouse or job run."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/strata/{purpose}-{uuid.uuid4().hex[:12]}"
