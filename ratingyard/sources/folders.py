"""Directory operations for any Hadoop-compatible file system.

Outputs are published with a single directory rename, so they require a file system with atomic
renames (HDFS, a POSIX file system, or an object store with a hierarchical namespace). Each output
is assumed to have one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark's readers skip files and directories whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class DirectoryEntry(NamedTuple):
    """An entry in a directory listing. ``size`` is in bytes and is only meaningful for files."""

    name: str
    path: str
    size: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` resolves to the local file system."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def entries(spark: SparkSession, path: str, prefix: str = "") -> list[DirectoryEntry]:
    """List a directory's non-hidden direct children in name order; empty if it does not exist.

    If ``prefix`` is given, list the entries whose names start with it, including hidden ones.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    matches = []
    for status in fs.listStatus(hadoop_path):
        child_path = status.getPath().toString()
        name = child_path.rsplit("/", 1)[-1]
        if name.startswith(prefix) if prefix else not name.startswith(HIDDEN_PREFIXES):
            matches.append(DirectoryEntry(name, child_path, status.getLen()))
    return sorted(matches)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if they do not exist, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, raising ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


class ManagedFolder:
    """A directory with a unique random name. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory's path, which may not exist until the first write."""
        return self._path

    def discard(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def create_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = _get_fs_and_path(
            self._spark, make_folder(self._spark, self._path)
        )
        fs.deleteOnExit(hadoop_path)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block exits without error.

    Raises ``FileExistsError`` before any work is done if ``path`` already exists. An interrupted
    run leaves no partial output at ``path``.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    staging_dir = ManagedFolder(
        spark, fs.makeQualified(hadoop_path).getParent().toString(), "_draft"
    )
    try:
        yield staging_dir.path
        move(spark, staging_dir.path, path)
    except Exception:
        staging_dir.discard()
        raise
