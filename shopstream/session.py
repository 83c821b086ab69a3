"""Where jobs keep their state: checkpoints, stored tables and lineage cuts.

Everything durable lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private folder, so the library also runs on a laptop or in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; on a local-mode session where it is unset
    a private folder is created and registered.  A cluster session without
    the setting is an error: machine-local folders do not survive the loss of
    an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running stateful jobs"
        )
    root = tempfile.mkdtemp(prefix="shopstream-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
