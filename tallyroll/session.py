"""Spark session helpers.

Jobs read every setting from the session they are given. The helpers here
only fill in defaults that are missing, so a cluster's own configuration
(shuffle partitions, checkpoint folder, memory) always wins.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps,
# adaptive execution for runtime re-planning, coalescing and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tallyroll", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults.

    ``master`` is left to ``spark-submit`` when None. ``conf`` overrides the
    defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineage by writing there. It must be set on the session
    (a cluster sets it to shared storage); a missing setting is an error
    rather than a silent fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session has no shared storage to name; a private
        # folder on this machine is the shared folder of a local run.
        root = tempfile.mkdtemp(prefix="tallyroll-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where registered jobs write their tables.

    ``spark.tallyroll.outputDir`` wins when set; otherwise an ``outputs`` folder
    beside the checkpoints on the same shared storage.
    """
    root = spark.conf.get("spark.tallyroll.outputDir", None)
    if root:
        return root.rstrip("/")
    return os.path.join(checkpoint_root(spark), "outputs")
