"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ratingyard.session import is_local_mode
from ratingyard.sources.folders import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# This process's working directories, keyed by the shared directory that contains each.
_work_folders: dict[str, ManagedFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    In local mode it defaults to a temporary directory that is deleted on process exit. On a
    cluster it must be configured, since other nodes cannot read a local directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _get_temp_folder()
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="ratingyard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _new_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _work_folders:
        work_folder = ManagedFolder(spark, shared_dir, "ratingyard")
        work_folder.create_until_exit()
        _work_folders[shared_dir] = work_folder
    return ManagedFolder(spark, _work_folders[shared_dir].path, label)


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory. Its contents are deleted on process exit."""
    return _new_managed_folder(spark, label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path like ``new_temp_path``, deleting it when the context exits."""
    folder = _new_managed_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows``, preserving partitions and the row order within each."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage and give the optimizer its true size."""
    return _materialize(rows, new_temp_path(rows.sparkSession, "stash"))


@contextmanager
def stashed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stash``, but delete the files on context exit so long-running jobs don't leak them."""
    with scratch_folder(rows.sparkSession, "stash") as path:
        yield _materialize(rows, path)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint of an iterative job's DataFrame between iterations.

    Only the latest iteration is kept on disk. ``metric`` is an aggregate observed during each
    write, so that checking the stop condition needs no extra pass over the data.
    """

    def __init__(self, rows: DataFrame, metric: Column):
        self._measure = metric.alias("value")
        self._folder: ManagedFolder | None = None
        self.rows = rows
        self.measured: Any = None
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Checkpoint the next iteration, invalidating DataFrames that read the previous one."""
        folder = _new_managed_folder(rows.sparkSession, "step")
        observation = Observation()
        self.rows = _materialize(rows.observe(observation, self._measure), folder.path)
        self.measured = observation.get["value"]
        if self._folder:
            self._folder.discard()
        self._folder = folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. An already cached DataFrame stays cached."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
