"""Shared storage helpers for scratch directories, persisted tables and atomic writes.

Paths are resolved through the Hadoop FileSystem API, so any URI Spark can write to is supported.
"""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobforecast.session import is_local


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobforecast-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path under the shared root."""
    return posixpath.join(
        get_shared_root(spark), "jobforecast", f"{name}-{uuid.uuid4().hex}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the catalog and readers resolve the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


class OwnedFolder:
    """A directory path that must not exist yet, which makes its contents safe to delete later."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")
        self.spark, self.path = spark, path

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def first_data_file(spark: SparkSession, path: str) -> str:
    """Return the name of any non-hidden entry at ``path``, or an empty string if there is none.

    ``path`` may be a directory or a single file.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return ""


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def publishing(
    spark: SparkSession, path: str, overwrite: bool = False
) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` only after the block succeeds.

    Any published directory is therefore complete, which makes job restarts safe. An existing
    ``path`` raises an error unless ``overwrite`` is set. Overwriting never deletes data: the
    previous output stays in place until the new one is ready, and is then moved to a sibling
    path prefixed with ``_replaced``.
    """
    if not overwrite and exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    parent, name = posixpath.split(path.rstrip("/"))
    suffix = f"{name}-{uuid.uuid4().hex}"
    staging_path = posixpath.join(parent, f"_draft-{suffix}")
    yield staging_path
    if overwrite and exists(spark, path):
        move(spark, path, posixpath.join(parent, f"_replaced-{suffix}"))
    move(spark, staging_path, path)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, such as a report or a linear model, to a new file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to Parquet so it is computed once and survives executor loss.

    The table is written to its own directory under the shared root and is deleted when the
    application exits.
    """
    with scratch_folder(rows.sparkSession, "intermediate") as path:
        return store(rows, path)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique path. Data the block writes there is deleted when the application exits."""
    path = new_folder_path(spark, name)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
