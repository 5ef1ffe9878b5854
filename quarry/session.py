"""Session settings and working folders.

Reports compute times and days in UTC, so every job switches the session time zone
to UTC. Jobs that must write intermediate or exported files take a fresh folder
below the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster session for these jobs should carry; ``build_session`` applies
# them and jobs re-apply the runtime ones.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "quarry") -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RUNTIME_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make timestamps, days and parsed times refer to UTC in this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session (a single machine, as in tests) may
    fall back to a private folder of its own; a cluster session without
    ``spark.checkpoint.dir`` is an error, because a machine-local folder would not
    survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of one job."""
    return f"{checkpoint_root(spark)}/quarry-work/{name}-{uuid.uuid4().hex}"
