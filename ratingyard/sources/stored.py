"""Atomic Parquet writes and idempotent batch appends."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ratingyard.session import overriding, estimate_size_bytes
from ratingyard.sources import folders

# By Spark's own estimate, a smaller file costs more to open than to read.
MIN_FILE_BYTES = 4 * 2**20


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically write a new table and read it back. Fails if ``path`` already exists."""
    spark = df.sparkSession
    with folders.publishing(spark, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], path: str) -> list[DataFrame]:
    """Atomically write related tables as subdirectories of a new directory and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with folders.publishing(spark, path) as staging_path:
        for name, df in tables.items():
            df.write.parquet(f"{staging_path}/{name}")
    return [
        spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in tables.items()
    ]


def write_by_route(
    df: DataFrame, route: Column, route_names: Sequence[str], path: str
) -> list[DataFrame]:
    """Split rows by ``route`` into subdirectories of a new directory and read each one back.

    Each task keeps one file open per route, so the rows are computed once without being cached or
    sorted.
    """
    spark = df.sparkSession
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(len(route_names) + 1)
    }
    with folders.publishing(spark, path) as staging_path, overriding(
        spark, writer_settings
    ):
        df.withColumn("route", route).write.partitionBy("route").parquet(staging_path)
        for name in route_names:
            if folders.exists(spark, f"{staging_path}/route={name}"):
                folders.move(
                    spark, f"{staging_path}/route={name}", f"{staging_path}/{name}"
                )
            else:
                df.limit(0).write.parquet(f"{staging_path}/{name}")
    return [
        spark.read.schema(df.schema).parquet(f"{path}/{name}") for name in route_names
    ]


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one ``batch=N`` directory per streaming micro-batch."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, batch_id: int, df: DataFrame, shuffle: bool = True) -> None:
        """Append a batch, unless a previous attempt already committed it.

        With ``shuffle=False``, rows are not redistributed and small partitions are only coalesced.
        Use this for cached, evenly distributed data in a table without partition columns.
        """
        batch_path = self._folder(batch_id)
        if folders.exists(self.spark, batch_path):
            return
        if shuffle:
            # Rebalancing produces few files per partition while still splitting large partitions.
            output_df = df.hint("rebalance", *self.partition_by)
        else:
            max_files = estimate_size_bytes(df) // MIN_FILE_BYTES + 1
            output_df = df.coalesce(min(max_files, 2**31 - 1))
        with folders.publishing(self.spark, batch_path) as staging_path:
            output_df.write.partitionBy(*self.partition_by).parquet(staging_path)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._read(self.path).drop("batch")

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the batches before ``batch_id``, whether or not that batch is already committed."""
        df = self._read(self.path)
        has_files = "batch" in df.columns
        return df.filter(col("batch") < batch_id).drop("batch") if has_files else df

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it was never written."""
        return self._read(self._folder(batch_id))

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        names = (entry.name for entry in folders.entries(self.spark, self.path))
        return max((int(name.removeprefix("batch=")) for name in names), default=-1)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _read(self, path: str) -> DataFrame:
        paths = [path] if folders.exists(self.spark, path) else []
        return self.spark.read.schema(self.schema).parquet(*paths)
