"""Operators over stored messages.

A topic has only a few partitions, so these operators avoid sorting a whole partition in one task.
Offsets are unique within a partition, so a block of consecutive offsets has a bounded row count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    length,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    shiftright,
    split,
    try_add,
    unhex,
    unix_micros,
    when,
)

from ratingyard.functions.dates import to_micros
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.records import (
    RECORD_FIELDS,
    is_valid,
    parse_records,
    decode_error_reason,
)
from ratingyard.operators.rows import filter_not_null, get_latest_per_key, top_per_group
from ratingyard.sources.topics import OffsetRange, any_of
from ratingyard.sources.workspace import stash

PARTITION_KEYS = ("topic", "partition_no")

_MIN_OFFSET = -(2**63)
_MAX_OFFSET = 2**63 - 1
# 64 offsets fit in one bigint bitmap; blocks of 65,536 offsets keep window partitions small.
_WORD_BITS = 6
_BLOCK_BITS = 16


def value_bytes() -> Column:
    """Return the size of ``msg_value`` in bytes, or 0 if it is null."""
    return coalesce(length("msg_value"), lit(0)).cast("bigint")


def _get_cutoff_micros(messages: DataFrame, span: timedelta) -> Column:
    """Return the latest message timestamp minus ``span``, in epoch microseconds."""
    latest_micros = unix_micros(F.max("msg_ts"))
    return messages.select(latest_micros - to_micros(span)).scalar()


def get_bounding_ranges(ranges: DataFrame) -> dict[str, list[OffsetRange]]:
    """Map each topic to one range per partition that covers all its ``[lo_offset, hi_offset)``."""
    lo, hi = col("lo_offset"), col("hi_offset")
    bounds = (
        filter_not_null(ranges, *PARTITION_KEYS)
        .filter(coalesce(lo < hi, lit(True)))
        .groupBy(*PARTITION_KEYS)
        .agg(
            when(every(lo.isNotNull()), F.min(lo)),
            when(every(hi.isNotNull()), F.max(hi)),
        )
    )
    ranges_by_topic: dict[str, list[OffsetRange]] = {}
    for topic, *range_fields in bounds.collect():
        ranges_by_topic.setdefault(topic, []).append(OffsetRange(*range_fields))
    return ranges_by_topic


def _filter_by_bounding_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter messages to the ranges from ``get_bounding_ranges``, using predicate pushdown."""
    return messages.filter(
        any_of(
            (col("topic") == topic) & any_of(map(OffsetRange.condition, topic_ranges))
            for topic, topic_ranges in get_bounding_ranges(ranges).items()
        )
    )


def slice_offsets(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each message once per ``consumer`` whose ``[lo_offset, hi_offset)`` ranges contain it.

    Each consumer's ranges are first trimmed to remove overlaps. A message then matches at most
    once per consumer, so the payloads need no deduplication.
    """
    inclusive_ranges = ranges.filter(
        col("hi_offset").isNull() | (col("hi_offset") > _MIN_OFFSET)
    ).select(
        "consumer",
        *PARTITION_KEYS,
        coalesce("lo_offset", lit(_MIN_OFFSET)).alias("first"),
        coalesce(col("hi_offset") - 1, lit(_MAX_OFFSET)).alias("last"),
    )
    preceding_ranges_window = (
        Window.partitionBy("consumer", *PARTITION_KEYS)
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_ranges = inclusive_ranges.withColumn(
        "covered", F.max("last").over(preceding_ranges_window)
    )
    offset = col("msg_offset")
    is_uncovered = col("covered").isNull() | (offset > col("covered"))
    return (
        lookup_join(
            _filter_by_bounding_ranges(messages, ranges), trimmed_ranges, PARTITION_KEYS
        )
        .filter(offset.between(col("first"), col("last")) & is_uncovered)
        .select("consumer", *messages.columns)
    )


def retain_recent(messages: DataFrame, hours: int, max_bytes: int) -> DataFrame:
    """Apply a time- and size-based retention policy and return the retained messages.

    Adds ``tail_bytes``, the cumulative size from each message to the end of its partition. A
    message is retained if it is less than ``hours`` older than the latest message and its
    ``tail_bytes`` is at most ``max_bytes``. Retention is evaluated on metadata only; payloads are
    then re-read just for the tail of each partition.
    """
    block = shiftright("msg_offset", _BLOCK_BITS).alias("block")
    join_keys = [*PARTITION_KEYS, "msg_offset"]
    metadata = stash(
        messages.select(*join_keys, "msg_ts", block, value_bytes().alias("size"))
    )
    later_blocks_window = (
        Window.partitionBy(*PARTITION_KEYS)
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_blocks = (
        metadata.groupBy(*PARTITION_KEYS, "block")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "later_bytes", coalesce(F.sum("size").over(later_blocks_window), lit(0))
        )
        .filter(col("later_bytes") <= max_bytes)
        .drop("size")
    )
    block_tail_window = (
        Window.partitionBy(*PARTITION_KEYS, "block")
        .orderBy(desc("msg_offset"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    retained = stash(
        metadata.join(candidate_blocks, [*PARTITION_KEYS, "block"])
        .withColumn(
            "tail_bytes", col("later_bytes") + F.sum("size").over(block_tail_window)
        )
        .filter(col("tail_bytes") <= max_bytes)
        .filter(
            unix_micros("msg_ts") > _get_cutoff_micros(metadata, timedelta(hours=hours))
        )
        .select(*join_keys, "tail_bytes")
    )
    tail_ranges = retained.withColumns(
        {"lo_offset": col("msg_offset"), "hi_offset": lit(None)}
    )
    return (
        _filter_by_bounding_ranges(messages, tail_ranges)
        .join(retained, join_keys)
        .select(*messages.columns, "tail_bytes")
    )


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Compute the message count, offset range, gaps, size and time range of each partition.

    Gaps are counted without sorting. Each block of 64 offsets has two bitmaps: offsets that hold a
    message, and offsets that directly follow one. A contiguous run starts where only the first is set.
    """
    offset = col("msg_offset")
    word_index = shiftright(offset, _WORD_BITS)
    successor_word_index = shiftright(try_add(offset, lit(1)), _WORD_BITS)
    is_in_word = col("word") == word_index

    def get_bitmask(position: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
        )

    word_stats = (
        messages.select(
            *PARTITION_KEYS,
            "msg_offset",
            "msg_ts",
            value_bytes().alias("size"),
            col("msg_value").isNull().alias("is_null"),
        )
        .withColumn(
            "word",
            explode(sequence(word_index, coalesce(successor_word_index, word_index))),
        )
        .groupBy(*PARTITION_KEYS, "word")
        .agg(
            bit_or(when(is_in_word, get_bitmask(offset)).otherwise(0)).alias("held"),
            bit_or(
                when(
                    col("word") == successor_word_index, get_bitmask(offset + 1)
                ).otherwise(0)
            ).alias("led"),
            F.min(offset).alias("min_offset"),
            F.max(offset).alias("max_offset"),
            F.sum(when(is_in_word, col("size"))).alias("value_bytes"),
            F.max("size").alias("max_value_bytes"),
            count_if(is_in_word & col("is_null")).alias("n_null_values"),
            F.min("msg_ts").alias("min_ts"),
            F.max("msg_ts").alias("max_ts"),
        )
    )
    n_messages = F.sum(bit_count("held"))
    n_runs = F.sum(bit_count(col("held").bitwiseAND(bitwise_not("led"))))
    return word_stats.groupBy(*PARTITION_KEYS).agg(
        n_messages.alias("n_messages"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        (F.max("max_offset") - F.min("min_offset") - (n_messages - 1)).alias(
            "n_missing"
        ),
        (n_runs - 1).alias("n_gaps"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("max_value_bytes").alias("max_value_bytes"),
        F.sum("n_null_values").alias("n_null_values"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def get_top_keys(messages: DataFrame, n_keys: int) -> DataFrame:
    """Return the most frequent keys in each partition, with their share of its messages."""
    key_stats = messages.groupBy(*PARTITION_KEYS, "msg_key").agg(
        count("*").alias("n_messages"), F.sum(value_bytes()).alias("value_bytes")
    )
    partition_totals = messages.groupBy(*PARTITION_KEYS).agg(
        count("*").alias("n_in_partition")
    )
    order = [desc("n_messages"), "msg_key"]
    share = (col("n_messages") / col("n_in_partition")).alias("partition_share")
    return (
        top_per_group(
            filter_not_null(key_stats, "msg_key"),
            PARTITION_KEYS,
            order,
            n_keys,
            "key_rank",
        )
        .join(partition_totals, list(PARTITION_KEYS))
        .select(
            *PARTITION_KEYS, "key_rank", "msg_key", "n_messages", "value_bytes", share
        )
    )


def count_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Count the messages in each partition that duplicate the key and value at a lower offset.

    Values are compared by SHA-256 hash to avoid shuffling payloads. ``max_offset_gap`` is the
    largest offset distance between duplicates, i.e. the lookback a consumer needs to deduplicate.
    """
    n_duplicates = col("n_sent") - 1
    return (
        messages.groupBy(*PARTITION_KEYS, "msg_key", unhex(sha2("msg_value", 256)))
        .agg(
            count("*").alias("n_sent"),
            F.max(value_bytes()).alias("size"),
            (F.max("msg_offset") - F.min("msg_offset")).alias("gap"),
        )
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.sum("n_sent").alias("n_messages"),
            F.sum(n_duplicates).alias("n_redelivered"),
            F.sum(n_duplicates * col("size")).alias("redelivered_bytes"),
            F.max("gap").alias("max_offset_gap"),
        )
    )


def consumer_lag(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute each consumer's lag per partition, measured from its highest ``hi_offset``."""
    consumer_offsets = ranges.groupBy("consumer", *PARTITION_KEYS).agg(
        F.max("hi_offset").alias("next_offset")
    )
    metadata = messages.select(
        *PARTITION_KEYS, "msg_offset", "msg_ts", value_bytes().alias("size")
    )
    unread = (
        lookup_join(metadata, consumer_offsets, PARTITION_KEYS)
        .filter(col("next_offset").isNull() | (col("msg_offset") >= col("next_offset")))
        .unionByName(consumer_offsets, allowMissingColumns=True)
    )
    return unread.groupBy("consumer", *PARTITION_KEYS, "next_offset").agg(
        count("msg_offset").alias("n_unread"),
        coalesce(F.sum("size"), lit(0)).alias("unread_bytes"),
        F.min("msg_ts").alias("oldest_unread_ts"),
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per key and partition, unless it is a tombstone (null value)."""
    keyed = messages.filter(col("msg_key").isNotNull())
    latest = get_latest_per_key(keyed, [*PARTITION_KEYS, "msg_key"], ["msg_offset"])
    return latest.filter(col("msg_value").isNotNull()).select(messages.columns)


def replay_offsets(messages: DataFrame, span: timedelta) -> DataFrame:
    """Find each partition's start offset for replaying the last ``span`` of the log.

    Producer timestamps can be out of order, so ``n_older`` of the ``n_replayed`` messages
    predate the span.
    """
    is_recent = unix_micros("msg_ts") >= _get_cutoff_micros(messages, span)
    flagged = messages.select(
        *PARTITION_KEYS, "msg_offset", is_recent.alias("is_recent")
    )
    start_offsets = flagged.groupBy(*PARTITION_KEYS).agg(
        F.min(when(col("is_recent"), col("msg_offset"))).alias("start_offset")
    )
    is_replayed = col("msg_offset") >= col("start_offset")
    return (
        lookup_join(flagged, stash(start_offsets), PARTITION_KEYS)
        .groupBy(*PARTITION_KEYS, "start_offset")
        .agg(
            count_if(is_replayed).alias("n_replayed"),
            count_if(is_replayed & ~col("is_recent")).alias("n_older"),
        )
    )


def explode_records(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per line, with ``line_no``, ``status`` and the record fields.

    A message that cannot be decoded as text yields one row with a null ``line_no``. Invalid rows
    keep their original bytes in ``raw_value``.
    """
    reason = col("reason")
    line_array = when(reason.isNull(), split(col("msg_value").cast("string"), "\n"))
    lines = (
        messages.withColumn("reason", decode_error_reason())
        .select(
            "partition_no",
            "msg_offset",
            "reason",
            when(reason.isNotNull(), col("msg_value")).alias("whole_value"),
            line_array.alias("pieces"),
        )
        .select("*", posexplode_outer("pieces").alias("index", "line"))
        .drop("pieces")
    )
    rejected_line = when(~is_valid(), col("line").cast("binary"))
    return parse_records(lines, "line").select(
        "partition_no",
        "msg_offset",
        (col("index") + 1).alias("line_no"),
        coalesce("reason", "status").alias("status"),
        coalesce("whole_value", rejected_line).alias("raw_value"),
        *RECORD_FIELDS,
    )
