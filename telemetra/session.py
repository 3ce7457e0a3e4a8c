"""Session settings the transforms rely on, and the shared work folder for stores and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# JSON objects with a repeated key are valid input: the last value wins.  Without this
# setting Spark's JSON-to-variant parser returns null for such objects.
_REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the parsing expressions need; call before building a plan."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for stores, checkpoints and cut files.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (it must be visible to all
    executors).  Only when the session names none and runs on this machine alone, as in local tests, a
    fresh folder is made; a cluster without the setting is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="telemetra-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run used, below the shared work folder."""
    path = os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared work folder, cut off from how it was made."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder below the shared work folder, exactly once, and return what was written."""
    path = os.path.join(new_run_dir(frame.sparkSession, name), "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
