"""Spark session settings and the shared work folder.

Every job writes its tables (bronze, silver, gold, checkpoints, models)
under a work root.  On a cluster that root must be a shared, durable
folder, so it is taken from the session's ``spark.checkpoint.dir``.  Only
when that setting is missing on a local master is a private folder made,
which is what unit tests and laptop runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: UTC for every date derived from a timestamp,
# adaptive execution for runtime join selection, partition coalescing and
# splitting of skewed join partitions (one account may hold a large share
# of all transactions).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Where the private folder of a local session is kept; Spark's own setting is fixed once the session runs.
WORK_SETTING = "vaultline.work.dir"


def build_session(master: str = "local[*]", app_name: str = "vaultline", shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the session settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for the tables and checkpoints jobs write.

    Read from ``spark.checkpoint.dir``.  When it is unset and the master is
    local, a fresh private folder is created and registered as the
    checkpoint folder; on a cluster a missing setting is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_SETTING, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="vaultline-")
        spark.conf.set(WORK_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    path = os.path.join(work_root(spark), "vaultline-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
