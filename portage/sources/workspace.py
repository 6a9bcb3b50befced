"""Where jobs write: a fresh folder under the cluster's shared checkpoint folder.

Targets, marks, load results and reports are written below
``spark.checkpoint.dir``, the folder every executor can reach.  Each job run
takes its own subfolder, so concurrent or repeated runs never overwrite one
another.  Only when the setting is absent on a local master (a test or a
laptop) does the workspace fall back to a new folder under the system
temporary directory, and records it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set on local masters only."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_KEY} is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="portage-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "portage", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def use_utc(spark: SparkSession) -> None:
    """Rules, marks and text forms are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_session_defaults(spark: SparkSession) -> None:
    """UTC, and JSON objects that repeat a key keep its last value (as most
    JSON readers do) instead of failing to parse."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
