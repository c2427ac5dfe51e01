"""Cell storage: a table that supports upserts, and sorted files for row key lookups."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit, octet_length

from ratingyard.operators.cells import (
    CELL_KEY,
    get_latest_entries,
    filter_visible_cells,
)
from ratingyard.sources import folders
from ratingyard.sources.merged import FileTooLargeError, MergedTable, check_file_sizes
from ratingyard.sources.tables import CELL_LOG_SCHEMA
from ratingyard.sources.workspace import cached

MAX_FILE_BYTES = 256 * 2**20
# A point lookup reads about one file per bucket. Large stores have many more files per bucket.
FILES_PER_BUCKET = 8
# Accounts for a cell's version and string length fields.
_CELL_OVERHEAD_BYTES = 24
# Files smaller than this do not justify a separate task.
_MIN_FILE_BYTES = 4 * 2**20


class CellStore:
    """Stores the latest entry per cell, retaining tombstones to mask late-arriving older puts."""

    def __init__(
        self, spark: SparkSession, path: str, max_file_bytes: int = MAX_FILE_BYTES
    ):
        self.table = MergedTable(
            spark,
            path,
            f"{CELL_LOG_SCHEMA}, feed_no int",
            lambda entries: get_latest_entries(entries, ("feed_no", "seq_id")),
            keys=CELL_KEY,
            max_file_bytes=max_file_bytes,
            files_per_bucket=FILES_PER_BUCKET,
        )

    def start(self, cell_log: DataFrame) -> None:
        """Initialize version 0 from a cell log, unless the store is already initialized."""
        self.table.update(0, cell_log.withColumn("feed_no", lit(0)))

    def upsert(self, version: int, changes: DataFrame, feed_no: int = 1) -> None:
        """Merge puts and deletes as ``version``, unless the store is already at or past it.

        ``seq_id`` is scoped to a feed, so ties on cell version go to the higher ``feed_no`` first.
        """
        self.table.update(version, changes.withColumn("feed_no", lit(feed_no)))

    def read(self, version: int | None = None) -> DataFrame:
        """Return the value of every visible cell. Filters on ``rowkey`` enable data skipping."""
        return filter_visible_cells(self.table.read(version))


def write_sorted_cells(
    cells: DataFrame, output_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Write cells in key order to a new directory, splitting very wide rows across files."""

    def partition_and_sort(n_files: int) -> DataFrame:
        return cells.repartitionByRange(n_files, *CELL_KEY).sortWithinPartitions(
            *CELL_KEY
        )

    with cached(cells):
        return write_cell_files(partition_and_sort, cells, output_dir, max_file_bytes)


def write_cell_files(
    partition_fn: Callable[[int], DataFrame],
    sizing_df: DataFrame,
    path: str,
    max_file_bytes: int,
) -> DataFrame:
    """Write the cells that ``partition_fn(n)`` splits into n partitions, enforcing a file size limit.

    The file count is estimated from ``sizing_df``, targeting half the limit before compression. If
    large values still push a file over the limit, the write is retried with more files.
    """
    spark = sizing_df.sparkSession
    cell_bytes = (
        octet_length(concat_ws("", *CELL_KEY, "cell_value")) + _CELL_OVERHEAD_BYTES
    )
    n_cells, n_bytes = sizing_df.agg(
        count("*"), coalesce(F.sum(cell_bytes), lit(0))
    ).first()
    parallelism = min(n_bytes // _MIN_FILE_BYTES, spark.sparkContext.defaultParallelism)
    n_files = max(math.ceil(2 * n_bytes / max_file_bytes), parallelism, 1)
    while True:
        try:
            return _write_within_limit(partition_fn(n_files), path, max_file_bytes)
        except FileTooLargeError:
            if n_files >= n_cells:
                raise
            n_files *= 4


def _write_within_limit(cells: DataFrame, path: str, max_file_bytes: int) -> DataFrame:
    spark = cells.sparkSession
    with folders.publishing(spark, path) as staging_path:
        cells.write.parquet(staging_path)
        check_file_sizes(spark, staging_path, max_file_bytes)
    return spark.read.schema(cells.schema).parquet(path)
