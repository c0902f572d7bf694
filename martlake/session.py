"""Session settings and the shared work folder.

All dates in the feeds are business dates in UTC, so every job pins the
session time zone to UTC before it reads anything.  Persistent state
(merged tables, stream checkpoints, saved models) lives under the folder
the cluster names in ``spark.checkpoint.dir``; that folder must be on
shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_DIR = None


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and make sure adaptive execution is on (runtime re-planning,
    skew-join splitting and partition coalescing)."""
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    if conf.get("spark.sql.adaptive.enabled", "true") != "true":
        conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persistent state, from ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # a single-machine session has no shared storage; a private
        # temporary folder of this process stands in for it
        global _LOCAL_DIR
        if _LOCAL_DIR is None:
            _LOCAL_DIR = tempfile.mkdtemp(prefix="martlake-")
        path = _LOCAL_DIR
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that keep state"
        )
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder.  ``fresh`` adds a unique run folder so
    a job never reuses state it did not make itself."""
    base = shared_dir(spark) + "/martlake"
    if fresh:
        base += "/run-" + uuid.uuid4().hex[:12]
    return "/".join([base, *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark)
    sc.setCheckpointDir(path + "/martlake/checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and continue from
    there, so iterative jobs keep short plans and survive lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
