"""Backfill a consumer's table from the topic offset ranges it never consumed."""

import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.records import (
    DEAD_LETTER_SCHEMA,
    RECORD_FIELDS,
    TOPIC_RECORDS_SQL,
    dead_letters,
    decode_messages,
    is_valid,
)
from ratingyard.operators.rows import repartition_small_input
from ratingyard.sources.stored import BatchTable
from ratingyard.sources.tables import RECORD_SCHEMA, load_table, get_table_path
from ratingyard.sources.topics import FolderTopic, OffsetRange, Topic
from ratingyard.sources.workspace import cached, new_temp_path

_RANGE_SCHEMA = "partition_no int, lo_offset bigint, hi_offset bigint"
_LOADED_SCHEMA = (
    f"partition_no int, msg_offset bigint, loaded_by string, {RECORD_SCHEMA}"
)


def find_offset_gaps(
    extents: Iterable[OffsetRange], covered: Sequence[OffsetRange]
) -> list[OffsetRange]:
    """Return ``extents`` minus the ``covered`` ranges, which may overlap or be reversed (empty)."""

    def get_bounds(offset_range: OffsetRange) -> tuple[float, float]:
        _, start, end = offset_range
        return -math.inf if start is None else start, math.inf if end is None else end

    def iter_gaps(extent: OffsetRange) -> Iterator[tuple[float, float]]:
        cursor, extent_end = get_bounds(extent)
        intervals = (
            get_bounds(r) for r in covered if r.partition_no == extent.partition_no
        )
        for start, end in sorted(
            (start, end) for start, end in intervals if start < end
        ):
            yield cursor, min(start, extent_end)
            cursor = max(cursor, end)
        yield cursor, extent_end

    return [
        OffsetRange(
            extent.partition_no, *(None if math.isinf(n) else n for n in (start, end))
        )
        for extent in extents
        for start, end in iter_gaps(extent)
        if start < end
    ]


def backfill_gaps(
    topic: Topic, claims: DataFrame, table_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Load the ranges in ``claims`` into ``reviews`` if not yet loaded, then backfill the gaps.

    Each batch records its offset ranges in ``ranges`` before it starts and reads only those from
    the topic. A rerun completes an interrupted batch and picks up new messages in a folder topic.
    Messages without a valid record go to ``dead_letters``.
    """
    spark = claims.sparkSession
    ranges = BatchTable(spark, f"{table_dir}/ranges", _RANGE_SCHEMA)
    dead_letter_table = BatchTable(
        spark, f"{table_dir}/dead_letters", DEAD_LETTER_SCHEMA
    )
    reviews = BatchTable(spark, f"{table_dir}/reviews", _LOADED_SCHEMA)

    extents = topic.extents(spark)
    unclaimed = find_offset_gaps(
        extents, _collect_offset_ranges(claims.filter(col("topic") == topic.name))
    )
    ranges.append(
        0, spark.createDataFrame(find_offset_gaps(extents, unclaimed), _RANGE_SCHEMA)
    )
    if missing := find_offset_gaps(extents, _collect_offset_ranges(ranges.read())):
        ranges.append(
            ranges.last_batch() + 1, spark.createDataFrame(missing, _RANGE_SCHEMA)
        )

    for batch_id in range(reviews.last_batch() + 1, ranges.last_batch() + 1):
        messages = repartition_small_input(
            topic.read(spark, _collect_offset_ranges(ranges.read_batch(batch_id)))
        )
        loaded_by = lit("backfill" if batch_id else "claim").alias("loaded_by")
        with cached(decode_messages(messages, layout)) as decoded:
            dead_letter_table.append(batch_id, dead_letters(decoded))
            valid = decoded.filter(is_valid())
            reviews.append(
                batch_id,
                valid.select("partition_no", "msg_offset", loaded_by, *RECORD_FIELDS),
            )
    return reviews.read()


def _collect_offset_ranges(ranges: DataFrame) -> list[OffsetRange]:
    """Collect distinct offset ranges for use as read options; they are few enough to collect."""
    distinct_ranges = ranges.select("partition_no", "lo_offset", "hi_offset").distinct()
    return [OffsetRange(*row) for row in distinct_ranges.collect()]


def topic_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gaps between the ``ratings`` consumer's claimed ranges and return its table."""
    topic = FolderTopic("reviews", get_table_path(data_dir, "topic_messages"))
    claims = load_table(spark, data_dir, "offset_ranges").filter(
        col("consumer") == "ratings"
    )
    return backfill_gaps(topic, claims, new_temp_path(spark, "backfilled"))


BACKFILLED_REVIEWS_SQL = f"""
    SELECT partition_no, msg_offset,
           CASE WHEN EXISTS (
               SELECT * FROM offset_ranges c
               WHERE c.consumer = 'ratings' AND c.topic = m.topic
                 AND c.partition_no = m.partition_no
                 AND coalesce(c.lo_offset <= m.msg_offset, true)
                 AND coalesce(m.msg_offset < c.hi_offset, true)
           ) THEN 'claim' ELSE 'backfill' END AS loaded_by,
           review_id, category, rating, reviewer, item, ts, text
    FROM ({TOPIC_RECORDS_SQL}) m WHERE status = 'valid'
"""
