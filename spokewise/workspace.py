"""The shared folder jobs use for their outputs and for cutting lineage.

It is the folder the cluster names in ``spark.checkpoint.dir``, read from the session.
Only when the session has none (a local run or a test) is a fresh folder made and set.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only if unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="spokewise-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A path, unique to this call, under the shared folder; nothing is created."""
    return os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")
