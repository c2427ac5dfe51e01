"""Topics: partitioned logs of binary messages, backed by Kafka or a directory of Parquet files.

Both implementations return the columns of ``MESSAGE_SCHEMA``, so every job runs on either.
"""

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from ratingyard.sources import folders
from ratingyard.sources.tables import (
    MESSAGE_SCHEMA,
    get_backlog_batch_bytes,
    get_file_stream_options,
)

# The limits that the review topics are provisioned with.
DEFAULT_NUM_PARTITIONS = 3
MAX_MESSAGE_BYTES = 209_715_200
RETENTION_HOURS = 168
RETENTION_BYTES = 1_073_741_824

BATCH_MESSAGES_PER_CORE = 1_000_000
# The Kafka connector's sentinel values for a partition's earliest and latest offsets.
EARLIEST_OFFSET, LATEST_OFFSET = -2, -1

# The Kafka connector's name for each message column.
KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "topic": "topic",
    "partition_no": "partition",
    "msg_key": "key",
    "msg_value": "value",
    "msg_ts": "timestamp",
    "ts_type": "timestampType",
}


class OffsetRange(NamedTuple):
    """A partition's offsets from ``start`` (inclusive) to ``end`` (exclusive); None is unbounded."""

    partition_no: int
    start: int | None = None
    end: int | None = None

    def condition(self) -> Column:
        """Return a predicate that can be pushed down to Parquet to skip data outside the range."""
        condition = col("partition_no") == self.partition_no
        if self.start is not None:
            condition &= col("msg_offset") >= self.start
        if self.end is not None:
            condition &= col("msg_offset") < self.end
        return condition


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, as a balanced tree so that Spark can plan thousands of them."""
    level = list(conditions) or [lit(False)]
    while len(level) > 1:
        level = [
            reduce(lambda a, b: a | b, level[i : i + 2])
            for i in range(0, len(level), 2)
        ]
    return level[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    max_message_bytes: int = MAX_MESSAGE_BYTES
    partitions: int = DEFAULT_NUM_PARTITIONS

    def extents(self, spark: SparkSession) -> list[OffsetRange]:
        """Return an unbounded range per partition. The brokers resolve the offsets at read time."""
        return [OffsetRange(partition_no) for partition_no in range(self.partitions)]

    def read(
        self, spark: SparkSession, ranges: Sequence[OffsetRange] | None = None
    ) -> DataFrame:
        """Read all current messages, or only those in ``ranges``, which must not overlap.

        Only the ranges are fetched. Their partitions must exist, but their offsets need not.
        """
        if ranges is None:
            return self._load(spark, spark.read, self._whole_topic())
        by_partition: dict[int, list[OffsetRange]] = {}
        for offset_range in ranges:
            if offset_range.end is None or offset_range.end > max(
                offset_range.start or 0, 0
            ):
                by_partition.setdefault(offset_range.partition_no, []).append(
                    offset_range
                )
        # The connector accepts only one range per partition in each read.
        range_groups = (
            list(filter(None, group)) for group in zip_longest(*by_partition.values())
        )
        dfs = (
            self._load(spark, spark.read, self._bounds(group)) for group in range_groups
        )
        return reduce(DataFrame.union, dfs, spark.createDataFrame([], MESSAGE_SCHEMA))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest offsets, in micro-batches of bounded size."""
        max_offsets = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        rate_limit = {"maxOffsetsPerTrigger": str(max_offsets)}
        return self._load(spark, spark.readStream, rate_limit | self._whole_topic())

    def publish(self, messages: DataFrame, delivery: str) -> None:
        """Publish ``msg_key`` and ``msg_value`` to the topic.

        The connector delivers at least once. Each message has a header with the hash of
        ``delivery``, so that consumers can trace duplicates to their source.
        """
        delivery_hash = lit(_hash_delivery_id(delivery)).cast("binary")
        header = struct(lit("delivery").alias("key"), delivery_hash.alias("value"))
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.max.request.size": str(self.max_message_bytes),
            "kafka.buffer.memory": str(self.max_message_bytes),
            **self.options,
        }
        messages.select(
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            array(header).alias("headers"),
        ).write.format("kafka").options(**options).mode("append").save()

    def _whole_topic(self) -> dict[str, str]:
        return {"subscribe": self.name, "startingOffsets": "earliest", **self.options}

    def _bounds(self, ranges: Sequence[OffsetRange]) -> dict[str, str]:
        starts = {
            p: start if start and start > 0 else EARLIEST_OFFSET
            for p, start, _ in ranges
        }
        ends = {p: LATEST_OFFSET if end is None else end for p, _, end in ranges}
        bounds = {
            "assign": list(starts),
            "startingOffsets": starts,
            "endingOffsets": ends,
        }
        json_bounds = {
            option: json.dumps({self.name: value}) for option, value in bounds.items()
        }
        return {"failOnDataLoss": "false", **self.options, **json_bounds}

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        read_options: dict[str, str],
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            # Without this, each of the topic's few partitions would be read by a single task.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **read_options,
        }
        df = reader.format("kafka").options(**options).load()
        return df.select(
            [col(source).alias(target) for target, source in KAFKA_COLUMNS.items()]
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used to archive a live topic or to run without Kafka brokers.

    ``options`` are passed to the file stream source, e.g. ``maxBytesPerTrigger``.
    """

    name: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    max_message_bytes: int = MAX_MESSAGE_BYTES
    partitions: int = DEFAULT_NUM_PARTITIONS

    def extents(self, spark: SparkSession) -> list[OffsetRange]:
        """Return the full offset range of each partition, without reading message payloads."""
        offset_bounds = (
            self.read(spark)
            .groupBy("partition_no")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
        )
        return [
            OffsetRange(
                partition_no,
                min_offset,
                max_offset + 1 if max_offset < 2**63 - 1 else None,
            )
            for partition_no, min_offset, max_offset in offset_bounds.collect()
        ]

    def read(
        self, spark: SparkSession, ranges: Sequence[OffsetRange] | None = None
    ) -> DataFrame:
        """Read all current messages, or only those in ``ranges``. A missing topic reads as empty."""
        paths = [self.path] if folders.exists(spark, self.path) else []
        messages = self._load(spark.read, *paths)
        if ranges is None:
            return messages
        return messages.filter(any_of(map(OffsetRange.condition, ranges)))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, creating its directory if it does not exist."""
        options = {
            **get_file_stream_options(get_backlog_batch_bytes(spark)),
            **self.options,
        }
        reader = spark.readStream.options(**options)
        return self._load(reader, folders.make_folder(spark, self.path))

    def publish(self, messages: DataFrame, delivery: str) -> None:
        """Atomically append ``msg_key`` and ``msg_value``, unless ``delivery`` is already published.

        Messages with the same key go to the same partition. Offsets increase across deliveries but
        have gaps, which lets each task assign its own offsets without a shuffle.
        """
        spark = messages.sparkSession
        delivery_hash = _hash_delivery_id(delivery)
        deliveries = folders.entries(spark, self.path)
        if any(entry.name.endswith(delivery_hash) for entry in deliveries):
            return
        first_offset = self._next_offset(spark, deliveries)
        partition_hash = F.hash(coalesce("msg_key", "msg_value"))
        output_df = messages.select(
            (monotonically_increasing_id() + first_offset).alias("msg_offset"),
            lit(self.name).alias("topic"),
            pmod(partition_hash, lit(self.partitions)).alias("partition_no"),
            "msg_key",
            "msg_value",
            current_timestamp().alias("msg_ts"),
            lit(0).alias("ts_type"),
        )
        with folders.publishing(
            spark, f"{self.path}/{len(deliveries):010d}-{delivery_hash}"
        ) as staging_dir:
            output_df.write.parquet(staging_dir)

    def _next_offset(
        self, spark: SparkSession, deliveries: list[folders.DirectoryEntry]
    ) -> int:
        for entry in reversed(deliveries):
            max_offset = (
                self._load(spark.read, entry.path).agg(F.max("msg_offset")).first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0

    def _load(
        self, reader: DataFrameReader | DataStreamReader, *paths: str
    ) -> DataFrame:
        df = (
            reader.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )
        return df.filter(col("topic") == self.name)


Topic = KafkaTopic | FolderTopic


def _hash_delivery_id(delivery: str) -> str:
    return hashlib.sha256(delivery.encode()).hexdigest()[:32]
