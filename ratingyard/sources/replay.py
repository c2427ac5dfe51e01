"""Replay stored tables as the input files and deliveries that the jobs ingest.

Use a replay to backfill a new job from historical data or to test it before it goes live. Every
row is delivered exactly once, unmodified.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    percentile_approx,
    sha2,
    when,
)

from ratingyard.operators.joins import lookup_join
from ratingyard.session import estimate_size_bytes
from ratingyard.sources import folders
from ratingyard.sources.tables import stream_parquet
from ratingyard.sources.workspace import new_temp_path

DELIVERIES_SETTING = "spark.ratingyard.replayDeliveries"
DEFAULT_DELIVERIES = 2
# Use one delivery per TiB of input, capped so that the boundaries stay cheap to evaluate.
DELIVERY_BYTES = 2**40
MAX_DELIVERIES = 128

# File names that are valid on any file system and that Spark does not treat as hidden or compressed.
_SAFE_FILE_NAME_PATTERN = (
    r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,200}(\.(json|jsonl|ndjson|txt|log))?\z"
)
_ALIAS_MARKER = "~"


def compute_delivery_boundaries(
    rows: DataFrame, order: Column, n_deliveries: int
) -> list[int]:
    """Return approximate quantiles of the integer ``order`` that give evenly sized deliveries."""
    percentiles = [index / n_deliveries for index in range(1, n_deliveries)]
    boundaries = (
        rows.agg(percentile_approx(order, percentiles, 1_000)).first()[0]
        if percentiles
        else None
    )
    return boundaries or [0] * len(percentiles)


def split_deliveries(
    rows: DataFrame, order: Column, n_deliveries: int
) -> list[DataFrame]:
    """Split the rows into deliveries covering consecutive ranges of ``order``."""
    delivery_index = _get_delivery_index(
        order, compute_delivery_boundaries(rows, order, n_deliveries)
    )
    return [rows.filter(delivery_index == index) for index in range(n_deliveries)]


def _get_delivery_index(order: Column, boundaries: list[int]) -> Column:
    """Return each row's delivery index. Ties in ``order`` share a delivery; nulls go in the first."""
    delivery_index = when(order.isNull(), 0)
    for index, boundary in enumerate(boundaries):
        delivery_index = delivery_index.when(order <= boundary, index)
    return delivery_index.otherwise(len(boundaries))


class TableReplay:
    """Replays a table into an inbox directory as Parquet deliveries in ascending ``order``.

    Each iteration publishes the next delivery.
    """

    def __init__(self, rows: DataFrame, order: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema.toDDL()
        n_by_size = min(
            math.ceil(estimate_size_bytes(rows) / DELIVERY_BYTES), MAX_DELIVERIES
        )
        n_configured = int(
            self._spark.conf.get(DELIVERIES_SETTING, str(DEFAULT_DELIVERIES))
        )
        self._n_deliveries = max(n_configured, n_by_size)
        base_path = new_temp_path(self._spark, "replay")
        self._waiting = f"{base_path}/waiting"
        self.inbox = folders.make_folder(self._spark, f"{base_path}/inbox")
        delivery_index = _get_delivery_index(
            order, compute_delivery_boundaries(rows, order, self._n_deliveries)
        )
        rows.withColumn("delivery", delivery_index).write.partitionBy(
            "delivery"
        ).parquet(self._waiting)

    def stream(self) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        return stream_parquet(self._spark, self.inbox, self._schema)

    def __iter__(self) -> Iterator[int]:
        for index in range(self._n_deliveries):
            delivery_path = f"{self._waiting}/delivery={index}"
            if folders.exists(self._spark, delivery_path):
                folders.move(self._spark, delivery_path, f"{self.inbox}/{index:010d}")
            yield index


def restore_text_files(lines: DataFrame) -> str:
    """Write the ``line`` column as text files in a temporary directory and return its path."""
    path = new_temp_path(lines.sparkSession, "lines")
    lines.select("line").write.text(path)
    return path


class FileReplay:
    """Replays ``file_name`` and ``line`` rows into an inbox as text files with those names.

    Each iteration publishes the next batch of files. A file whose lines span several input splits
    is written as one part per split, under the same name in numbered subdirectories, so no single
    task has to write a huge file. Unsafe file names are replaced with a hashed alias.
    """

    def __init__(self, lines: DataFrame, n_batches: int = 2):
        self._spark = lines.sparkSession
        self._n_waves = n_batches
        base_path = new_temp_path(self._spark, "replay")
        self.inbox = folders.make_folder(self._spark, f"{base_path}/inbox")
        name = col("file_name")
        alias = concat(lit(_ALIAS_MARKER), sha2(name, 256))
        aliased_df = lines.withColumn(
            "landed", when(name.rlike(_SAFE_FILE_NAME_PATTERN), name).otherwise(alias)
        )
        aliased_df.select("landed", "line").write.partitionBy("landed").text(
            f"{base_path}/waiting"
        )
        self._files = folders.entries(self._spark, f"{base_path}/waiting")
        self._aliases = (
            aliased_df.filter(col("landed") != name).select("landed", name).distinct()
        )

    def __iter__(self) -> Iterator[int]:
        for batch_index in range(self._n_waves):
            for file in self._files[batch_index :: self._n_waves]:
                name = file.name.removeprefix("landed=")
                for index, part_file in enumerate(
                    folders.entries(self._spark, file.path)
                ):
                    folders.move(
                        self._spark, part_file.path, f"{self.inbox}/{index}/{name}"
                    )
            yield batch_index

    def with_original_names(self, rows: DataFrame) -> DataFrame:
        """Replace aliases in ``file_name`` with the original file names."""
        if not any(_ALIAS_MARKER in file.name for file in self._files):
            return rows
        aliases = self._aliases.toDF("file_name", "original")
        joined_df = lookup_join(rows, aliases, ["file_name"], "left")
        original_name = coalesce("original", "file_name")
        return joined_df.withColumn("file_name", original_name).select(rows.columns)
