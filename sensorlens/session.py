"""Session helpers: the shared work folder and a local session for command-line use.

Jobs that persist intermediate tables (the scored table, model folders, stream
sinks and checkpoints) write below the cluster's shared checkpoint folder,
`spark.checkpoint.dir`.  The setting is read from the session; only a local
session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        chosen = spark.sparkContext.getCheckpointDir()
        if chosen:  # by an earlier call, or by the user
            return chosen.rstrip("/")
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for their tables and checkpoints"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlens-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no other run uses, for the outputs of one run of `job`."""
    return f"{work_root(spark)}/sensorlens/{job}/{uuid.uuid4().hex}"


def local_session(app_name: str = "sensorlens", cores: str | int = "*") -> SparkSession:
    """A local session for trying the library; on a cluster use the session you are given."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
        .config("spark.sql.session.timeZone", "UTC")
    )
    return builder.getOrCreate()
