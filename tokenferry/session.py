"""Run identity and shared working folders.

Staging folders live under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage every executor can reach), so a lost
executor never takes staged data with it.  A machine-local temporary folder is
only used when that setting is missing and the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def run_millis() -> int:
    """A run id: the current time in epoch milliseconds."""
    return int(time.time() * 1000)


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} must name a folder on shared storage for cluster runs"
        )
    root = tempfile.mkdtemp(prefix="tokenferry-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CHECKPOINT_KEY, root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run's staging data; nothing is created yet."""
    return f"{shared_root(spark)}/tokenferry/{label}-{run_millis()}-{uuid.uuid4().hex[:8]}"
