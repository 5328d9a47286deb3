"""Session-level helpers: where to cut lineage and write intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session with neither gets a fresh scratch folder; on a
    cluster a machine-local folder would not survive the loss of an executor,
    so an unset directory is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        scratch = tempfile.mkdtemp(prefix="plateful-checkpoints-")
        sc.setCheckpointDir(scratch)
        return sc.getCheckpointDir() or scratch
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for an intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path of any store that Spark reads."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Removes an intermediate table once it is read; only for paths that ``scratch_path`` gave in this run."""
    files, hadoop_path = _file_system(spark, path)
    files.delete(hadoop_path, True)
