"""Updatable tables stored as numbered versions, each a full snapshot."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratingyard.session import overriding, estimate_size_bytes
from ratingyard.sources import folders
from ratingyard.sources.catalog import quoted
from ratingyard.sources.workspace import stashed

# Each bucket is merged by one task. Smaller buckets are used only to keep all cores busy.
BUCKET_BYTES = 2 * 2**30
MIN_BUCKET_BYTES = 512 * 2**10
ROWS_PER_FILE = 2**20
MIN_ROWS_PER_FILE = 2**10

_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1),
    "spark.sql.unionOutputPartitioning": "true",
}


class FileTooLargeError(ValueError):
    """Raised when an output file exceeds the size limit."""


def check_file_sizes(spark: SparkSession, path: str, max_file_bytes: int) -> None:
    """Raise ``FileTooLargeError`` if any file directly under ``path`` exceeds the size limit."""
    if any(file.size > max_file_bytes for file in folders.entries(spark, path)):
        raise FileTooLargeError(
            f"rows that must share a file exceed {max_file_bytes} bytes"
        )


class _TableVersion(NamedTuple):
    number: int
    n_buckets: int
    path: str


@dataclass(frozen=True)
class MergedTable:
    """A versioned table that is updated by merging rows into it.

    ``merge`` reduces rows with the table's schema to their final state, such as the latest row or
    the sum per key. Its result must not depend on how the rows are batched across calls.

    Each version is an immutable directory of plain Parquet files, so reads are simple scans with
    snapshot isolation. Tables that grow with the data should set ``keys`` to the columns that
    ``merge`` groups by. The table is then bucketed by those keys, so an update shuffles only the
    incoming rows, and sorted by them within each bucket, so filters on the first key skip files
    and pages. Raising ``files_per_bucket`` enables file skipping even for small tables. Every
    update still rewrites all files, so use large batches for large tables.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    max_file_bytes: int | None = None
    files_per_bucket: int = 1

    def version(self) -> int:
        """Return the latest version number, or -1 if the table has never been written."""
        return max((version.number for version in self._versions()), default=-1)

    def update(self, version: int, rows: DataFrame) -> None:
        """Merge ``rows`` and publish ``version``, unless the table is already at or past it."""
        latest = self._as_of(None)
        if latest and latest.number >= version:
            return
        current_df = self._scan(latest)
        rows = current_df.limit(0).unionByName(rows.select(current_df.columns))
        if not self.keys:
            with folders.publishing(
                self.spark, f"{self.path}/v{version}"
            ) as staging_path:
                self.merge(current_df.union(rows)).write.parquet(staging_path)
            return
        # Pre-aggregate the incoming rows so that hot keys cannot skew the buckets.
        with stashed(self.merge(rows)) as changes, self.by_key() as bucketed_df:
            n_bytes = estimate_size_bytes(current_df) + estimate_size_bytes(changes)
            n_buckets = self._n_buckets(n_bytes, latest.n_buckets if latest else 0)
            merged_df = changes.repartition(n_buckets, *self.keys)
            if latest:
                if latest.n_buckets != n_buckets:
                    bucketed_df = bucketed_df.repartition(n_buckets, *self.keys)
                merged_df = self.merge(bucketed_df.unionByName(merged_df))
            path = f"{self.path}/v{version}-buckets-{n_buckets}"
            rows_per_file = self._file_rows(current_df.unionByName(changes), n_buckets)
            self._publish(
                merged_df.select(current_df.columns), n_buckets, path, rows_per_file
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._scan(self._as_of(version))

    @contextmanager
    def by_key(self, version: int | None = None) -> Iterator[DataFrame]:
        """Yield a bucketed read, valid within the block, that joins on ``keys`` do not shuffle."""
        snapshot = self._as_of(version)
        if not (snapshot and self.keys):
            yield self._scan(snapshot)
            return
        with self._catalog_name() as name, overriding(
            self.spark, _BUCKETED_SCAN_SETTINGS
        ):
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema}) USING parquet LOCATION {quoted(snapshot.path)} "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {snapshot.n_buckets} BUCKETS"
            )
            yield self.spark.table(name)

    def superseded_folders(self) -> list[str]:
        """Return the directories of older versions, which a retention policy may delete."""
        return [version.path for version in sorted(self._versions())[:-1]]

    def _n_buckets(self, n_bytes: int, current_buckets: int) -> int:
        """Return the bucket count, keeping the current one until four times as many are needed."""
        parallelism = min(
            n_bytes // MIN_BUCKET_BYTES, self.spark.sparkContext.defaultParallelism
        )
        target_buckets = max(math.ceil(n_bytes / BUCKET_BYTES), parallelism, 2)
        return (
            target_buckets if target_buckets >= 4 * current_buckets else current_buckets
        )

    def _file_rows(self, rows: DataFrame, n_buckets: int) -> int:
        if self.files_per_bucket == 1:
            return ROWS_PER_FILE
        rows_per_file = math.ceil(rows.count() / n_buckets / self.files_per_bucket)
        return min(max(rows_per_file, MIN_ROWS_PER_FILE), ROWS_PER_FILE)

    def _publish(
        self, rows: DataFrame, n_buckets: int, path: str, rows_per_file: int
    ) -> None:
        writer = rows.write.bucketBy(n_buckets, *self.keys).sortBy(*self.keys)
        try:
            with folders.publishing(
                self.spark, path
            ) as staging_path, self._catalog_name() as name:
                writer.saveAsTable(
                    name, "parquet", path=staging_path, maxRecordsPerFile=rows_per_file
                )
                if self.max_file_bytes:
                    check_file_sizes(self.spark, staging_path, self.max_file_bytes)
        except FileTooLargeError:
            if rows_per_file == 1:
                raise
            self._publish(rows, n_buckets, path, max(rows_per_file // 8, 1))

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark tracks bucketing only in its catalog.

        The catalog entry is dropped on exit, which leaves the data files in place.
        """
        name = f"ratingyard_buckets_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _versions(self) -> Iterator[_TableVersion]:
        for entry in folders.entries(self.spark, self.path):
            number, _, n_buckets = entry.name.removeprefix("v").partition("-buckets-")
            yield _TableVersion(int(number), int(n_buckets or 0), entry.path)

    def _as_of(self, version: int | None) -> _TableVersion | None:
        candidates = (
            v for v in self._versions() if version is None or v.number <= version
        )
        return max(candidates, default=None)

    def _scan(self, version: _TableVersion | None) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *([version.path] if version else [])
        )
