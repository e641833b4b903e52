"""Where a job keeps what it writes.

Jobs write models, run tables, merged tables and stream checkpoints to a
shared folder.  On a cluster that folder is the one named by the session's
checkpoint directory (``spark.checkpoint.dir`` or ``setCheckpointDir``), so
that every executor sees it and work survives a lost executor.  Only a local
session without such a setting gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write results need a shared folder on the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitlane-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/pitlane/{name}-{uuid.uuid4().hex[:12]}"
