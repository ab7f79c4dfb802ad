"""Session settings the jobs rely on: the shared checkpoint folder."""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can reach.  A
    session that runs in one process may leave it unset and gets a new local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if not current:
        if not root and not sc.master.startswith("local["):
            raise ValueError(f"Set {CHECKPOINT_CONF} to a folder that the driver and all executors share.")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="termweave-"))
        current = sc.getCheckpointDir()
    return root or (os.path.dirname(current.rstrip("/")) if _is_context_subdir(current) else current)


def _is_context_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the path it is given.
    name = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(name)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    checkpoint_root(spark)


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder under the shared checkpoint root, unique to this call."""
    path = os.path.join(checkpoint_root(spark), *parts, uuid.uuid4().hex)
    return path
