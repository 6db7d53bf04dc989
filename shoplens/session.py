"""Session helpers: a local session for development, and the shared work folder.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``, read from the running session. Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "shoplens") -> SparkSession:
    """A ``local[cores]`` session with adaptive execution, UTC and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one is given a fresh folder."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir works inside a random subfolder of the folder it was given.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """``<checkpoint folder>/shoplens/<parts...>``: where a job keeps its stored tables."""
    return os.path.join(checkpoint_root(spark), "shoplens", *parts)
