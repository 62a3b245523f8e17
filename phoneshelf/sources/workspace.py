"""Filesystem helpers and shared scratch storage that survives executor failures."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Prevents concurrent steps from each setting a different checkpoint directory.
_CHECKPOINT_DIR_LOCK = threading.Lock()

# The marker file for a fully written directory, and the writer option that ensures it is created.
COMMIT_MARKER = "_SUCCESS"
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join_path(base_dir: str, *parts: str) -> str:
    """Join ``parts`` onto the path or URI ``base_dir``."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not configured_dir and sc.master.split("[")[0] != "local":
                raise ValueError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="phoneshelf-")
            )
    return spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if out_dir:
        return str(out_dir)
    return join_path(_get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame's partitions to the shared checkpoint directory."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location with any URI scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, as resolved by Spark's readers and writers."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a newly written file to its final path."""
    fs, path = _get_fs_and_path(spark, source)
    if not fs.rename(path, _get_fs_and_path(spark, destination)[1]):
        raise OSError(f"Could not rename {source} to {destination}.")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create the commit marker in a directory populated by multiple writes."""
    fs, marker_path = _get_fs_and_path(spark, join_path(directory, COMMIT_MARKER))
    fs.create(marker_path).close()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory contains the commit marker."""
    return bool(find_paths(spark, join_path(directory, COMMIT_MARKER)))
