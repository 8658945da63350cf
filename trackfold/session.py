"""Session helpers: the shared folder for checkpoints and written tables.

On a cluster the shared folder is the one the deployment names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
(a test or a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_FOLDERS: dict[int, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also registered with the SparkContext.

    Raises on a cluster session that names no folder: a machine-local
    temporary folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = _LOCAL_FOLDERS.get(id(sc))
    if not folder:
        if sc.getCheckpointDir():
            folder = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
        elif sc.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="trackfold-")
        else:
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach before running this job"
            )
        _LOCAL_FOLDERS[id(sc)] = folder
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, purpose: str, *keys: str) -> str:
    """A stable sub-folder of the shared folder for one job and one input.

    The same job over the same input always maps to the same folder, so a
    restarted streaming job finds its checkpoint and a rerun overwrites the
    table it wrote before.
    """
    digest = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:16]
    root = shared_folder(spark)
    return os.path.join(root, "trackfold", purpose, digest)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run and no longer needs."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
